"""Ragged arrays: variable-length sequences stored in one flat array for vectorized processing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from corpuslake.functions.arrays import to_numpy


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def slices_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return one or more consecutive slices, each with a total size of at most ``limit`` plus its last item."""
    chunk_ids = lengths_to_offsets(sizes)[:-1] // limit
    return [
        slice(start, end)
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(sizes)]
        )
    ]


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Ragged:
        """Build a ragged byte array from a string or binary column, treating nulls as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Ragged:
        """Build a ragged array from a list column, treating nulls as empty."""
        return cls(
            to_numpy(lists.flatten()),
            lengths_to_offsets(to_numpy(lists.value_lengths().fill_null(0))),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> Ragged:
        """Return the sequences at ``indices``."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def replaced(self, indices: np.ndarray, replacements: Ragged) -> Ragged:
        """Return a copy with ``replacements`` substituted for the sequences at ``indices``."""
        offsets = np.append(self.offsets[:-1], self.offsets[-1] + replacements.offsets)
        combined = Ragged(np.append(self.values, replacements.values), offsets)
        source_indices = np.arange(len(self))
        source_indices[indices] = np.arange(len(self), len(combined))
        return combined.take(source_indices)

    def keep(self, mask: np.ndarray) -> Ragged:
        """Filter each sequence using a boolean mask over the flat values."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> Ragged:
        """Return a copy with each sequence sorted and deduplicated."""
        sorted_copy = Ragged(self.values.copy(), self.offsets)
        for sequence in sorted_copy:
            sequence.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_copy.values[1:] != sorted_copy.values[:-1]
        is_first[self.offsets] = True
        return sorted_copy.keep(is_first[:-1])

    def sums(self) -> np.ndarray:
        """Return the sum of each integer sequence."""
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def to_lists(self) -> pa.Array:
        """Convert to a list column. Spark has no unsigned types, so uint64 hashes are reinterpreted as int64."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def to_binary(self) -> pa.Array:
        """Convert to a binary column containing each sequence's raw bytes."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])
