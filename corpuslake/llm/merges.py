"""Vocabulary and merge rules of a byte-level BPE tokenizer, vectorized over batches of words."""

from __future__ import annotations

import heapq
import json
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from corpuslake.llm.ragged import Ragged

# Bytes that map to their own code point in a vocabulary file; the rest map to U+0100, U+0101 and so on.
_PRINTABLE_BYTES = [
    *range(ord("!"), ord("~") + 1),
    *range(ord("¡"), ord("¬") + 1),
    *range(ord("®"), ord("ÿ") + 1),
]

_NO_MERGE = np.iinfo(np.int32).max
_MAX_VECTORIZED_WORD_LENGTH = 48


def _build_char_to_byte_map() -> dict[str, int]:
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    return {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += (
        token.get(name)
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    )
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, dropout or affixes"
        )


@dataclass(frozen=True)
class MergeTable:
    """BPE lookup tables.

    Token ID ``i`` maps to ``tokens[i]``. Pair ``pairs[j]`` has rank ``ranks[j]`` and merges into ``results[rank]``.
    """

    tokens: pa.Array
    special_tokens: dict[bytes, int]
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def from_json(cls, content: bytes) -> MergeTable:
        """Build a merge table from the contents of a Hugging Face ``tokenizers`` JSON file."""
        config = json.loads(content)
        _check_supported(config)
        vocab = config["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        tokens = {token_id: token for token, token_id in special_tokens.items()}
        tokens |= {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
            if token_id not in tokens
        }
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        ]
        pair_to_rank = {
            vocab[left] << 32 | vocab[right]: rank
            for rank, (left, right) in enumerate(rules)
        }
        pairs, ranks = np.array(
            sorted([*pair_to_rank.items(), (np.iinfo(np.int64).max, _NO_MERGE)])
        ).T.copy()
        return cls(
            tokens=pa.array(
                [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
                pa.binary(),
            ),
            special_tokens=special_tokens,
            byte_ids=np.array(
                [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
                np.int32,
            ),
            pairs=pairs,
            ranks=ranks,
            results=np.array([vocab[left + right] for left, right in rules], np.int32),
        )

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.ranks.tolist()))

    def _merge_by_queue(self, word: np.ndarray) -> list[int]:
        """Apply merges to one long word in O(n log n) using a priority queue.

        The token at ``pos`` spans ``sizes[pos]`` bytes; its remaining positions in ``ids`` are set to -1.
        """
        ids = self.byte_ids[word].tolist()
        sizes = [1] * len(word)
        prev_pos = list(range(-1, len(word)))

        def get_pair_rank(pos: int) -> int | None:
            next_pos = pos + sizes[pos]
            return (
                self._rank_of.get(ids[pos] << 32 | ids[next_pos])
                if 0 <= pos < next_pos < len(ids)
                else None
            )

        heap = sorted(
            (rank, pos)
            for pos in range(len(ids))
            if (rank := get_pair_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) != rank:
                continue
            next_pos = pos + sizes[pos]
            ids[pos], ids[next_pos] = int(self.results[rank]), -1
            sizes[pos] += sizes[next_pos]
            prev_pos[pos + sizes[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := get_pair_rank(changed_pos)) is not None:
                    heapq.heappush(heap, (rank, changed_pos))
        return [token_id for token_id in ids if token_id >= 0]

    def _merge_in_rounds(self, words: Ragged) -> Ragged:
        """Apply merges to short words in vectorized rounds.

        Each round merges the lowest-rank pair of every unfinished word, choosing the leftmost on ties.
        """
        ids = self.byte_ids[words.values]
        word_idx = words.owners
        ranks = np.full(len(ids), _NO_MERGE)
        keep_mask = np.ones(len(ids), bool)
        active = stale = np.arange(len(ids))
        while len(active):
            is_word_end = np.append(word_idx[active[1:]] != word_idx[active[:-1]], True)
            stale = stale[~is_word_end[stale]]
            pairs = ids[active[stale]].astype(np.int64) << 32 | ids[active[stale + 1]]
            pair_idx = np.searchsorted(self.pairs, pairs)
            ranks[active[stale]] = np.where(
                self.pairs[pair_idx] == pairs, self.ranks[pair_idx], _NO_MERGE
            )
            ranks[active[is_word_end]] = _NO_MERGE

            offsets = np.append(0, np.flatnonzero(is_word_end) + 1)
            best = np.minimum.reduceat(
                ranks[active] << 32 | np.arange(len(active)), offsets[:-1]
            )
            has_merge = best >> 32 < _NO_MERGE
            left = best[has_merge] & 0xFFFFFFFF
            ids[active[left]], keep_mask[active[left + 1]] = (
                self.results[best[has_merge] >> 32],
                False,
            )
            changed = np.zeros(len(active), bool)
            changed[left] = changed[left - 1] = True
            still_active = np.repeat(has_merge, np.diff(offsets)) & keep_mask[active]
            active = active[still_active]
            stale = np.flatnonzero(changed[still_active])
        return Ragged(ids, words.offsets).keep(keep_mask)

    def merge(self, words: Ragged) -> Ragged:
        """Encode each word's bytes as token IDs by applying the merge rules in rank order."""
        long_idx = np.flatnonzero(words.lengths > _MAX_VECTORIZED_WORD_LENGTH)
        short_words = words.keep(
            np.repeat(words.lengths <= _MAX_VECTORIZED_WORD_LENGTH, words.lengths)
        )
        long_word_tokens = pa.array(
            [self._merge_by_queue(word) for word in words.take(long_idx)],
            pa.list_(pa.int32()),
        )
        return self._merge_in_rounds(short_words).replaced(
            long_idx, Ragged.of_lists(long_word_tokens)
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each array of token IDs. Null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = Ragged.of_lists(token_ids)
        ids = ids.keep((ids.values >= 0) & (ids.values < len(self.tokens)))
        token_bytes = Ragged.of_bytes(
            self.tokens.take(ids.values.astype(np.int32, copy=False))
        )
        text_bytes = Ragged(
            token_bytes.values, token_bytes.offsets[ids.offsets]
        ).to_binary()
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in text_bytes.to_pylist()],
                pa.string(),
            )
