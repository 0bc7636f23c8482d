"""In-task suffix sorting using a merge sort that compares suffixes by binary search over prefix hashes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from corpuslake.llm.hashing import PrefixHashes
from corpuslake.llm.ragged import concat_ranges

Extension = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Suffixes:
    """Suffixes of a byte array.

    Suffix ``i`` is ``data[starts[i]:starts[i] + lengths[i]]``. Methods take arrays of suffix indices.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._longest = int(lengths.max(initial=0))
        self._data = np.concatenate([data, np.zeros(self._longest + 1, np.uint8)])
        self._starts, self._lengths = starts, lengths
        self._hashes = PrefixHashes(data)

    def hashed_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix pair in logarithmic time.

        A hash collision can cause the length to be overestimated.
        """
        sums = self._hashes.sums
        left_start = self._starts[left]
        right_start = self._starts[right]
        left_shift = self._hashes.shifts[left_start]
        right_shift = self._hashes.shifts[right_start]
        difference = sums[left_start] * left_shift - sums[right_start] * right_shift
        limit = np.minimum(self._lengths[left], self._lengths[right])
        lcp = np.zeros_like(limit)
        for bit in reversed(range(self._longest.bit_length())):
            probe = np.minimum(lcp + (1 << bit), limit)
            is_match = (
                sums[left_start + probe] * left_shift
                - sums[right_start + probe] * right_shift
                == difference
            )
            lcp = np.where(is_match, probe, lcp)
        return lcp

    def exact_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact LCP length of each suffix pair by comparing bytes, in linear time."""
        windows = sliding_window_view(self._data, self._longest + 1)
        mismatches = windows[self._starts[left]] != windows[self._starts[right]]
        mismatches[:, -1] = True
        return np.minimum(
            mismatches.argmax(axis=1),
            np.minimum(self._lengths[left], self._lengths[right]),
        )

    def _precedes(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        has_smaller_byte = (
            self._data[self._starts[left] + lcp] < self._data[self._starts[right] + lcp]
        )
        return (lcp < self._lengths[right]) & (
            (lcp == self._lengths[left]) | has_smaller_byte
        )

    def _mergesort(self, group_offsets: np.ndarray, lcp_func: Extension) -> np.ndarray:
        """Run a stable bottom-up merge sort, vectorizing the merges of each width across all groups."""

        def precedes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return self._precedes(left, right, lcp_func(left, right))

        sizes = np.diff(group_offsets)
        order = np.arange(group_offsets[-1])
        index_in_group = order - np.repeat(group_offsets[:-1], sizes)
        group_end = np.repeat(group_offsets[1:], sizes)
        for level in range(int(sizes.max(initial=1) - 1).bit_length()):
            width = 1 << level
            right_starts = np.flatnonzero(index_in_group & (2 * width - 1) == width)
            # Skip pairs of runs that are already in order, which makes duplicates cheap to sort.
            right_starts = right_starts[
                precedes(order[right_starts], order[right_starts - 1])
            ]
            counts = np.minimum(width, group_end[right_starts] - right_starts)
            right_indices = concat_ranges(right_starts, counts)
            left_starts = np.repeat(right_starts - width, counts)
            # Binary search the left run for the number of suffixes that sort before each right-run suffix.
            ranks = np.zeros_like(right_indices)
            for step in [*(1 << bit for bit in reversed(range(level))), 1]:
                ranks += step * ~precedes(
                    order[right_indices], order[left_starts + ranks + step - 1]
                )
            target_indices = right_indices - width + ranks
            free_mask, remaining_mask = np.ones((2, len(order)), bool)
            free_mask[target_indices] = remaining_mask[right_indices] = False
            order[target_indices], order[free_mask] = (
                order[right_indices],
                order[remaining_mask],
            )
        return order

    def sort(self, group_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and LCP array of each group ``group_offsets[g]:group_offsets[g + 1]``.

        Each LCP entry compares a suffix with its predecessor, and is -1 for the first suffix in a group.
        Both arrays are exact: adjacent suffixes are compared byte by byte to verify the order. If a hash
        collision caused an incorrect order, the sort is repeated using byte comparisons.
        """
        for lcp_func in (self.hashed_extension, self.exact_extension):
            order = self._mergesort(group_offsets, lcp_func)
            previous = np.roll(order, 1)
            previous[group_offsets[:-1]] = order[group_offsets[:-1]]
            lcp = self.exact_extension(order, previous)
            if not self._precedes(order, previous, lcp).any():
                break
        lcp[group_offsets[:-1]] = -1
        return order, lcp
