"""Encoding of the same texts with a byte-level BPE tokenizer (A) and a SentencePiece model (B).

Neither tokenizer has tokens that span a word and the following space. Texts can therefore be split before
those spaces, and a worker encodes each distinct word only once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from corpuslake.functions.arrays import to_numpy
from corpuslake.llm.merges import MergeTable
from corpuslake.llm.pretokenize import split_words
from corpuslake.llm.ragged import Ragged
from corpuslake.llm.texts import (
    CharacterClasses,
    chunked_udf,
    chunks,
    to_struct_array,
    sanitize_text,
    with_struct_fields,
)
from corpuslake.sources import filesystem

_SPACE_MARK = "▁"
_CHUNK_BYTES = 8 << 20
_MAX_CACHE_BYTES = 16 << 20
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ENCODED_SCHEMA = pa.schema(
    {
        "word": pa.binary(),
        "a_ids": _TOKEN_IDS_TYPE,
        "b_ids": _TOKEN_IDS_TYPE,
        "lossless": pa.bool_(),
    }
)

_word_end_classes = CharacterClasses(
    lambda character: character.isprintable() and character not in (" ", _SPACE_MARK)
)


def _piece_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    return (
        bytes([int(piece[1:-1], 16)])
        if model.is_byte(piece_id)
        else piece.replace(_SPACE_MARK, " ").encode()
    )


def _split_space_prefixed_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prepend a space to each non-empty text and split it into space-prefixed words.

    Return the words and each text's offset into them. Every word has at least one byte after its leading space.
    """
    prefixed = Ragged.of_bytes(
        pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
    )
    is_word_start = np.zeros(len(prefixed.values) + 1, bool)
    is_word_start[1:-1] = (prefixed.values[1:] == ord(" ")) & _word_end_classes(
        prefixed.values
    )[:-1]
    is_word_start[prefixed.offsets - 1] = False
    is_word_start[prefixed.offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    return Ragged(prefixed.values, word_offsets).to_binary(), np.searchsorted(
        word_offsets, prefixed.offsets
    )


def _is_lossless(words: pa.Array, ids: pa.Array, tokens: pa.Array) -> pa.Array:
    return pc.equal(
        pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values)), b""
        ),
        words,
    )


@dataclass(frozen=True)
class TokenizerPair:
    """Tokenizers A and B. Token ID ``i`` maps to the bytes ``a.tokens[i]`` in A and ``b_tokens[i]`` in B."""

    a: MergeTable
    b: SentencePieceProcessor
    b_tokens: pa.Array

    @classmethod
    def load(
        cls, spark: SparkSession, bpe_path: str, sentencepiece_path: str
    ) -> TokenizerPair:
        """Load A from a ``tokenizers`` JSON file and B from a SentencePiece model that adds a leading space."""
        model = SentencePieceProcessor(
            model_proto=filesystem.read_bytes(spark, sentencepiece_path)
        )
        tokens = [_piece_bytes(model, piece_id) for piece_id in range(len(model))]
        if any(b" " in token.lstrip(b" ") for token in tokens):
            raise ValueError(
                f"{sentencepiece_path} has pieces that reach from a word over the space after it"
            )
        return cls(
            MergeTable.from_json(filesystem.read_bytes(spark, bpe_path)),
            model,
            pa.array(tokens, pa.binary()),
        )

    @property
    def token_lengths(self) -> tuple[np.ndarray, np.ndarray]:
        """Token byte lengths for A and B, indexed by token ID."""
        return to_numpy(pc.binary_length(self.a.tokens)), to_numpy(
            pc.binary_length(self.b_tokens)
        )

    def encode_words(self, words: pa.Array) -> pa.RecordBatch:
        """Encode each ``word`` into ``a_ids`` and ``b_ids``, setting ``lossless`` if both encodings round-trip."""
        pretokens, offsets = split_words(words, [])
        merged = self.a.merge(Ragged.of_bytes(pretokens))
        a_ids = (
            Ragged(merged.values, merged.offsets[offsets])
            .to_lists()
            .cast(_TOKEN_IDS_TYPE)
        )
        b_ids = pa.array(
            self.b.encode(
                [word[1:].decode() for word in words.to_pylist()], num_threads=1
            ),
            _TOKEN_IDS_TYPE,
        )
        lossless = pc.and_(
            _is_lossless(words, a_ids, self.a.tokens),
            _is_lossless(words, b_ids, self.b_tokens),
        )
        return pa.record_batch([words, a_ids, b_ids, lossless], schema=_ENCODED_SCHEMA)

    def encode(self, documents_df: DataFrame, *, text: str = "text") -> DataFrame:
        """Encode each text with both tokenizers, adding the ``a_ids`` and ``b_ids`` columns.

        A space is prepended for A, and B adds its own, so both encodings represent the same bytes. Special token
        strings are treated as plain text. Texts that are null, empty or fail to round-trip through either tokenizer
        get empty ID arrays. Rows are encoded independently, so duplicates are preserved and empty input yields
        empty output. The two new columns replace any of the same name; others pass through.
        """
        encoder = documents_df.sparkSession.sparkContext.broadcast(
            _CachingEncoder(self)
        )
        schema = "a_ids array<int>, b_ids array<int>"
        encode_udf = chunked_udf(
            lambda texts: encoder.value(texts), schema, _CHUNK_BYTES
        )
        return with_struct_fields(documents_df, encode_udf(sanitize_text(text)))


class _CachingEncoder:
    """Per-worker encoder that caches words occurring more than once in a batch, until the cache is full."""

    def __init__(self, pair: TokenizerPair) -> None:
        self._pair = pair
        self._remembered = pa.RecordBatch.from_pylist([], _ENCODED_SCHEMA)

    def _encoded(
        self, distinct_words: pa.Array, word_counts: np.ndarray
    ) -> pa.RecordBatch:
        indices = to_numpy(
            pc.index_in(distinct_words, self._remembered["word"]).fill_null(-1)
        ).copy()
        misses = distinct_words.filter(indices < 0)
        should_cache = word_counts[indices < 0] > 1
        indices[indices < 0] = len(self._remembered) + np.arange(len(misses))
        lookup = pa.concat_batches(
            [
                self._remembered,
                *(self._pair.encode_words(misses[chunk]) for chunk in chunks(misses)),
            ]
        )
        if self._remembered.nbytes < _MAX_CACHE_BYTES:
            self._remembered = lookup.filter(
                np.append(np.ones(len(self._remembered), bool), should_cache)
            )
        return lookup.take(indices)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, offsets = _split_space_prefixed_words(texts)
        words = words.dictionary_encode()
        word_indices = Ragged(to_numpy(words.indices), offsets)
        encoded = self._encoded(words.dictionary, np.bincount(word_indices.values))
        is_lossy = (
            Ragged(~to_numpy(encoded["lossless"])[word_indices.values], offsets).sums()
            > 0
        )
        if is_lossy.any():
            word_indices = word_indices.keep(np.repeat(~is_lossy, word_indices.lengths))

        def gather_ids_by_text(column_name: str) -> pa.Array:
            ids = encoded[column_name].take(word_indices.values)
            return pa.ListArray.from_arrays(
                ids.offsets.take(word_indices.offsets), ids.values
            )

        return to_struct_array(
            a_ids=gather_ids_by_text("a_ids"), b_ids=gather_ids_by_text("b_ids")
        )
