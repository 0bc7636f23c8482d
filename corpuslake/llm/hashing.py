"""Platform-independent 64-bit hashes of words and sequences, and a bounded-size membership filter for them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, shiftright

from corpuslake.llm.ragged import lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_FILTER_BITS_PER_HASH = 1024
_MAX_FILTER_BITS = 1 << 28


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * _FIRST_FACTOR
    values = (values ^ (values >> 27)) * _SECOND_FACTOR
    return values ^ (values >> 31)


def hash_to_buckets(values: np.ndarray, bits: int) -> np.ndarray:
    """Assign uint64 values to ``2 ** bits`` buckets using multiplicative hashing."""
    return (values * _GOLDEN >> (64 - bits)).view(np.int64)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty byte span in eight-byte blocks."""
    blocks = uint64_windows(data)
    lengths = ends - starts
    hashes = (
        mix64(blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _GOLDEN
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        counts = (lengths[long_spans] - 1) >> 3
        block_ids = concat_ranges(np.ones_like(counts), counts)
        offsets = np.repeat(starts[long_spans], counts) + 8 * block_ids
        tail = (
            blocks[offsets]
            & LOW_BYTE_MASKS[
                np.minimum(np.repeat(ends[long_spans], counts) - offsets, 8)
            ]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(mix64(tail) + block_ids.astype(np.uint64)),
            lengths_to_offsets(counts)[:-1],
        )
    return mix64(hashes)


@lru_cache(maxsize=6)
def _power_table(base: int, bits: int) -> np.ndarray:
    return np.cumprod(np.full(1 << bits, base, np.uint64))


def _powers(base: int, count: int) -> np.ndarray:
    return _power_table(base, max(count.bit_length(), 20))[:count]


class PrefixHashes:
    """Polynomial prefix hashes of a sequence, used to hash any span in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_GOLDEN, len(values)), out=self.sums[1:])
        self.shifts = _powers(pow(_GOLDEN, -1, 1 << 64), len(self.sums))

    def of_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the position-independent hash of each span."""
        return (self.sums[ends] - self.sums[starts]) * self.shifts[starts]

    def of_windows(self, width: int) -> np.ndarray:
        """Return the hash of each sliding window of ``width`` values."""
        return (self.sums[width:] - self.sums[:-width]) * self.shifts[:-width]


@dataclass(frozen=True)
class HashFilter:
    """An approximate membership filter for hashes with no false negatives, stored as a bitmap of at most 32 MiB.

    The false positive rate is at most 0.1% for up to about 250,000 hashes, and increases beyond that.
    """

    words: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> HashFilter:
        """Build a filter from a materialized single-column DataFrame of hashes."""
        bits = min(
            1 << (_FILTER_BITS_PER_HASH * (hashes.count() + 1)).bit_length(),
            _MAX_FILTER_BITS,
        )
        slots = hashes.toDF("hash").select(
            col("hash").bitwiseAND(bits - 1).alias("slot")
        )
        masks = (
            slots.groupBy(shiftright("slot", 6))
            .agg(expr("bit_or(shiftleft(1L, int(slot & 63)))"))
            .toArrow()
        )
        bitmap = np.zeros(bits >> 6, "<i8")
        bitmap[masks[0].to_numpy()] = masks[1].to_numpy()
        return cls(bitmap)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership; False means it is definitely not in the set."""
        slots = hashes.view(np.int64) & (64 * len(self.words) - 1)
        return (self.words[slots >> 6] >> (slots & 63) & 1).astype(bool)
