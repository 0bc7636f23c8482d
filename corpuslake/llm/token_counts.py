"""Per-text token counts for a unigram tokenizer, computed without materializing the tokens.

An Aho-Corasick automaton finds the vocabulary pieces that occur in a text. A Viterbi search over
these matches stores only the best score and its token count at each position.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from corpuslake.llm.ragged import Ragged
from corpuslake.llm.texts import chunked_udf, sanitize_text

# Subtracted from the lowest piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10.0
SPACE_MARK = "▁"

_MAX_CACHED_SPANS = 1 << 18
_MAX_CACHED_SPAN_LENGTH = 64
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces with their log-probabilities, plus settings for out-of-vocabulary characters.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte; otherwise, consecutive unknown
    characters count as one token. ``normalizer`` is a SentencePiece model used to normalize texts first; if it
    is omitted, a space is prepended to each non-empty text. Spaces are then treated as ``▁``.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalizer: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, model_proto: bytes) -> UnigramVocabulary:
        """Load the normal pieces and scores of a ``.model`` file, treating it as unigram regardless of model type."""
        model = SentencePieceProcessor(model_proto=model_proto)
        ids = range(len(model))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in normal_ids
        }
        return cls(scores, any(map(model.is_byte, ids)), model_proto)


class PieceCounter:
    """Counts tokens within a task. The automaton and lookup tables are built lazily on the worker."""

    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        self._scores = {
            piece.replace(SPACE_MARK, " "): score
            for piece, score in vocabulary.scores.items()
            if " " not in piece
        }
        if not self._scores or "" in self._scores:
            raise ValueError("a vocabulary needs pieces, and none may be empty")
        self._unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = vocabulary.byte_fallback
        self._normalizer = vocabulary.normalizer

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _safe_cuts(self) -> np.ndarray:
        """Mask of byte pairs that no piece or run of unknown characters spans, indexed by ``first << 8 | second``."""
        is_safe = np.zeros((256, 256), bool)
        is_safe[:, [byte for byte in range(128) if chr(byte) in self._scores]] = True
        for pair in {
            pair for piece in self._scores for pair in pairwise(piece.encode())
        }:
            is_safe[pair] = False
        return is_safe.ravel()

    @cached_property
    def _normalize(self) -> Callable[[bytes], bytes]:
        if self._normalizer is None:
            return lambda text: text and b" " + text
        return SentencePieceProcessor(model_proto=self._normalizer).normalize

    @cached_property
    def _characters(self) -> frozenset[str]:
        return frozenset(piece for piece in self._scores if len(piece) == 1)

    @cached_property
    def _remembered(self) -> Callable[[str], int]:
        return lru_cache(_MAX_CACHED_SPANS)(self.viterbi)

    def viterbi(self, span: str) -> int:
        """Return the number of tokens in the highest-scoring segmentation of a normalized string.

        Matches are ordered by end position, longest first, and only a strictly higher score replaces an
        earlier one. Ties therefore favor the longer final piece, as in the ``tokenizers`` library.
        """
        matches = self._automaton.iter(span)
        if not self._characters.issuperset(span):
            unknown = [
                (pos, (0, 0.0))
                for pos, character in enumerate(span)
                if character not in self._characters
            ]
            matches = sorted([*matches, *unknown], key=lambda match: match[0])
        scores = [0.0] + [-math.inf] * len(span)
        counts = [0] * (len(span) + 1)
        unknown_end = -1
        for pos, (length, score) in matches:
            end = pos + 1
            if length:
                score += scores[end - length]
                if score > scores[end]:
                    scores[end], counts[end] = score, counts[end - length] + 1
            elif scores[pos] + self._unknown_score > scores[end]:
                n_tokens = (
                    len(span[pos].encode())
                    if self._byte_fallback
                    else int(unknown_end != pos)
                )
                scores[end], counts[end], unknown_end = (
                    scores[pos] + self._unknown_score,
                    counts[pos] + n_tokens,
                    end,
                )
        return counts[-1]

    def __call__(self, column: pa.Array) -> pa.Array:
        """Return the token count of each text.

        Texts are split at boundaries shared by every possible segmentation, so the resulting spans can be
        deduplicated and searched independently.
        """
        normalized = pa.array(
            map(self._normalize, column.cast(pa.binary()).to_pylist()), pa.binary()
        )
        texts = Ragged.of_bytes(pc.replace_substring(normalized, SPACE_MARK, " "))
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        is_boundary[1:-1] = self._safe_cuts.take(
            texts.values[:-1].astype(np.uint16) << 8 | texts.values[1:]
        )
        is_boundary[texts.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        spans = Ragged(texts.values, bounds).to_binary().dictionary_encode()
        cached_viterbi = self._remembered
        distinct = spans.dictionary.cast(pa.string()).to_pylist()
        counts = [
            (
                cached_viterbi(span)
                if len(span) <= _MAX_CACHED_SPAN_LENGTH
                else self.viterbi(span)
            )
            for span in distinct
        ]
        by_text = Ragged(
            np.array(counts, np.int64)[spans.indices.to_numpy()],
            np.searchsorted(bounds, texts.offsets),
        )
        return pa.array(by_text.sums())


def count_tokens(
    documents_df: DataFrame, vocabulary: UnigramVocabulary, *, text: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of each text, without a shuffle.

    Null or empty texts have zero tokens. Rows are processed independently, so duplicates are preserved and empty
    input yields empty output. An existing ``n_tokens`` column is replaced; all other columns pass through.
    """
    count_udf = chunked_udf(PieceCounter(vocabulary), "bigint", _CHUNK_BYTES)
    return documents_df.withColumn("n_tokens", count_udf(sanitize_text(text)))
