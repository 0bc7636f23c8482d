"""Lossless counting quotient filters (Pandey et al., 2017) with vectorized build and merge operations.

A key of several ids is packed into the minimum number of 64-bit *limbs* and permuted into a *fingerprint* of
the same width. The high bits are the *quotient*, which is encoded implicitly in two bit vectors. All other
bits are stored as the *remainder*, so keys are recoverable and no two keys share a counter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from corpuslake.llm.hashing import mix64
from corpuslake.llm.ragged import run_offsets

# MurmurHash3 finalizer multipliers. Both are odd, so they are invertible modulo any power of two.
_HASH_MULTIPLIERS = (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)


def _low_bits(values: np.ndarray, bits: int) -> np.ndarray:
    return values & np.uint64((1 << bits) - 1)


def _xor_fold(values: np.ndarray, bits: int) -> np.ndarray:
    """XOR the upper half of each ``bits``-wide value into its lower half. This operation is its own inverse."""
    return values ^ values >> (bits + 1) // 2


@dataclass(frozen=True)
class FingerprintCodec:
    """Invertible encoding of ``length`` ids of ``id_bits`` bits each as a fingerprint of at least ``min_bits`` bits."""

    length: int
    id_bits: int
    min_bits: int = 0

    @property
    def _limbs(self) -> list[range]:
        ids_per_limb = 64 // self.id_bits
        return [
            range(start, min(start + ids_per_limb, self.length))
            for start in range(0, self.length, ids_per_limb)
        ]

    @property
    def widths(self) -> list[int]:
        """The bit width of each limb."""
        first_width, *other_widths = (
            len(positions) * self.id_bits for positions in self._limbs
        )
        return [max(first_width, self.min_bits), *other_widths]

    def _with_others(self, first_limb: np.ndarray, limbs: np.ndarray) -> np.ndarray:
        """XOR the first limb with a hash of the others so that it depends on every id. This is its own inverse."""
        mask = np.zeros_like(first_limb)
        for limb in limbs[1:]:
            mask = mix64(mask + limb)
        return first_limb ^ _low_bits(mask, self.widths[0])

    def fingerprints(self, ids: Sequence[np.ndarray]) -> np.ndarray:
        """Encode keys, given as one id array per key position, into fingerprints with one row per limb."""
        limbs = np.zeros((len(self._limbs), len(ids[0])), np.uint64)
        bits = self.widths[0]
        for limb, positions in zip(limbs, self._limbs):
            for shift, position in enumerate(positions):
                limb |= ids[position].astype(np.uint64) << shift * self.id_bits
        limbs[0] = self._with_others(limbs[0], limbs)
        for multiplier in _HASH_MULTIPLIERS:
            limbs[0] = _low_bits(_xor_fold(limbs[0], bits) * multiplier, bits)
        return limbs

    def keys(self, fingerprints: np.ndarray) -> np.ndarray:
        """Decode fingerprints into keys, with one row of ids per fingerprint."""
        first_limb, bits = fingerprints[0], self.widths[0]
        for multiplier in reversed(_HASH_MULTIPLIERS):
            first_limb = _xor_fold(
                _low_bits(first_limb * pow(multiplier, -1, 1 << 64), bits), bits
            )
        limbs = zip(
            [self._with_others(first_limb, fingerprints), *fingerprints[1:]],
            self._limbs,
        )
        ids = [
            limb >> shift * self.id_bits
            for limb, positions in limbs
            for shift in range(len(positions))
        ]
        return _low_bits(np.column_stack(ids), self.id_bits).astype(np.int64)


@dataclass(frozen=True)
class FingerprintCounts:
    """Sorted, distinct ``fingerprints`` (one row per limb, with the given bit ``widths``) and their ``counts``."""

    widths: list[int]
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        widths: list[int],
        fingerprints: np.ndarray,
        counts: np.ndarray | None = None,
    ) -> FingerprintCounts:
        """Sum ``counts`` by fingerprint, or count occurrences if ``counts`` is omitted."""
        if counts is None and len(widths) == 1:
            distinct, counts = np.unique(fingerprints[0], return_counts=True)
            return cls(widths, distinct[None], counts)
        # The stable sort detects and merges runs that are already sorted.
        order = np.argsort(fingerprints[0], kind=None if counts is None else "stable")
        sorted_fingerprints = fingerprints.take(order, axis=1)
        offsets = run_offsets(*sorted_fingerprints)
        if len(offsets) > len(run_offsets(sorted_fingerprints[0])):
            order = np.lexsort(fingerprints[::-1])
            sorted_fingerprints = fingerprints.take(order, axis=1)
            offsets = run_offsets(*sorted_fingerprints)
        totals = (
            np.diff(offsets)
            if counts is None
            else np.add.reduceat(counts[order], offsets[:-1])
        )
        return cls(widths, sorted_fingerprints.take(offsets[:-1], axis=1), totals)

    @classmethod
    def merged(cls, filters: Iterable[CountingFilter]) -> FingerprintCounts:
        """Sum the counts of one or more filters. They must have the same limb widths but may differ in size."""
        parts = [counting_filter.entries() for counting_filter in filters]
        counts = np.concatenate([part.counts for part in parts])
        return cls.of(
            parts[0].widths, np.hstack([part.fingerprints for part in parts]), counts
        )

    def split(self, bits: int) -> Iterator[tuple[int, CountingFilter]]:
        """Partition by the top ``bits`` bits, yielding each prefix with a filter of the remaining bits."""
        suffix_bits = self.widths[0] - bits
        prefixes = self.fingerprints[0] >> suffix_bits
        for start, end in pairwise(run_offsets(prefixes)):
            part = self.fingerprints[:, start:end].copy()
            part[0] = _low_bits(part[0], suffix_bits)
            yield int(prefixes[start]), CountingFilter.of(
                FingerprintCounts(
                    [suffix_bits, *self.widths[1:]], part, self.counts[start:end]
                )
            )


def _pack_integers(values: np.ndarray, bits: int) -> bytes:
    """Serialize ``bits``-wide integers using the minimum number of whole bytes per value."""
    return (
        values.astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, : (bits + 7) // 8]
        .tobytes()
    )


def _unpack_integers(data: bytes, count: int) -> np.ndarray:
    values = np.zeros((count, 8), np.uint8)
    item_size = len(data) // max(count, 1)
    values[:, :item_size] = np.frombuffer(data, np.uint8).reshape(count, item_size)
    return values.view("<u8")[:, 0]


def _pack_bit_vector(positions: np.ndarray, size: int) -> bytes:
    bits = np.zeros(size, bool)
    bits[positions] = True
    return np.packbits(bits).tobytes()


def _find_set_bits(bit_vector: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bit_vector, np.uint8)).view(bool))


@dataclass(frozen=True)
class CountingFilter:
    """Counting quotient filter with remainders in fingerprint order. Building from sorted counts avoids empty slots.

    ``occupieds`` has one bit per possible quotient and ``run_ends`` has one per slot: the run of the k-th
    occupied quotient stops at the k-th run end. Only slots flagged in ``repeated`` have an entry in
    ``counters``, so a key that occurs once costs its remainder plus about three bits.
    """

    ARROW_TYPE = pa.struct(
        {"widths": pa.list_(pa.int32()), "quotient_bits": pa.int32()}
        | dict.fromkeys(
            ("occupieds", "run_ends", "remainders", "repeated", "counters"), pa.binary()
        )
    )

    widths: list[int]
    quotient_bits: int
    occupieds: bytes
    run_ends: bytes
    remainders: bytes
    repeated: bytes
    counters: bytes

    @classmethod
    def of(cls, entries: FingerprintCounts) -> CountingFilter:
        """Build a filter with about as many possible quotients as slots. ``entries`` must not be empty."""
        (first_limb, *other_limbs), counts = entries.fingerprints, entries.counts
        quotient_bits = min(len(counts).bit_length(), entries.widths[0])
        remainder_bits = entries.widths[0] - quotient_bits
        quotients = (first_limb >> remainder_bits).view(np.int64)
        repeated_slots = np.flatnonzero(counts > 1)
        return cls(
            widths=entries.widths,
            quotient_bits=quotient_bits,
            occupieds=_pack_bit_vector(quotients, 1 << quotient_bits),
            run_ends=_pack_bit_vector(run_offsets(quotients)[1:] - 1, len(counts)),
            remainders=b"".join(
                map(
                    _pack_integers,
                    [_low_bits(first_limb, remainder_bits), *other_limbs],
                    [remainder_bits, *entries.widths[1:]],
                )
            ),
            repeated=_pack_bit_vector(repeated_slots, len(counts)),
            counters=_pack_integers(
                counts[repeated_slots], int(counts.max()).bit_length()
            ),
        )

    def entries(self) -> FingerprintCounts:
        """Decode the filter into sorted fingerprints and their counts."""
        run_lengths = np.diff(_find_set_bits(self.run_ends), prepend=-1)
        num_slots = int(run_lengths.sum())
        remainder_bits = self.widths[0] - self.quotient_bits
        offsets = accumulate(
            (
                (bits + 7) // 8 * num_slots
                for bits in (remainder_bits, *self.widths[1:])
            ),
            initial=0,
        )
        fingerprints = np.array(
            [
                _unpack_integers(self.remainders[start:end], num_slots)
                for start, end in pairwise(offsets)
            ]
        )
        fingerprints[0] |= np.repeat(
            _find_set_bits(self.occupieds).astype(np.uint64) << remainder_bits,
            run_lengths,
        )
        counts = np.ones(num_slots, np.int64)
        repeated_slots = _find_set_bits(self.repeated)
        counts[repeated_slots] = _unpack_integers(self.counters, len(repeated_slots))
        return FingerprintCounts(self.widths, fingerprints, counts)
