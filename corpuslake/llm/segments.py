"""Partition a corpus into segments and detect repeated windows by suffix sorting.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimizer: the quarter-length
substring with the smallest hash, so equal windows have the same anchor at the same offset. A *segment*
is a run of consecutive windows in one document that share an anchor. Only segments with equal
anchors can contain equal windows, so the anchor's hash serves as the shuffle key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from corpuslake.llm.hashing import PrefixHashes, hash_spans
from corpuslake.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_offsets
from corpuslake.llm.suffix_sort import Suffixes

# Start, anchor and end are byte offsets in the document. A row with null bytes marks a confirmed repeated span.
SEGMENT_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "doc_id": pa.int64(),
        "version": pa.int32(),
        "start": pa.int32(),
        "anchor": pa.int32(),
        "end": pa.int32(),
        "bytes": pa.binary(),
    }
)

_WINDOWS_PER_PIECE = 4
_WINDOWS_AT_ONCE = 1 << 19
_LOW_32_MASK = (1 << 32) - 1


def anchor_length(window: int) -> int:
    """Return the anchor length: long enough to make chance matches rare, short enough for many windows to share."""
    return -(-window // 4)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _anchor_runs(data: np.ndarray, offset: int, window: int) -> np.ndarray:
    """Return the window and anchor positions at each anchor change in a bounded chunk starting at ``offset``."""
    length = anchor_length(window)
    hashes = PrefixHashes(
        data[offset : offset + _WINDOWS_AT_ONCE + window - 1]
    ).of_windows(length)
    # Pack the position into the low 32 bits so that each minimum includes its index and ties resolve to the leftmost.
    packed = (hashes & ~np.uint64(_LOW_32_MASK)) | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = _sliding_minimum(packed, window - length + 1)
    run_starts = run_offsets(minimizers)[:-1]
    return offset + np.array(
        [run_starts, (minimizers[run_starts] & _LOW_32_MASK).astype(np.int64)]
    )


def find_segments(
    texts: Ragged, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return segment start, anchor and end offsets into ``texts.values``. Each window is in exactly one segment."""
    num_windows = max(len(texts.values) - window + 1, 0)
    chunk_offsets = range(0, num_windows + 1, _WINDOWS_AT_ONCE)
    run_starts, anchors = np.hstack(
        [_anchor_runs(texts.values, offset, window) for offset in chunk_offsets]
    )
    changes = run_offsets(anchors)[:-1]
    run_bounds = np.append(run_starts[changes], num_windows)
    anchors = anchors[changes]
    doc_indices = np.searchsorted(texts.offsets, anchors, "right") - 1
    starts = np.maximum(run_bounds[:-1], texts.offsets[doc_indices])
    ends = np.minimum(run_bounds[1:] - 1 + window, texts.offsets[doc_indices + 1])
    has_window = ends - starts >= window
    return starts[has_window], anchors[has_window], ends[has_window]


def extract_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract byte spans, which may overlap, into a binary column."""
    return Ragged(
        data[concat_ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    ).to_binary()


def merge_spans(
    doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, which must be sorted by document and start.

    Return the index of the first input span and the end offset for each merged span.
    """
    max_ends = np.maximum.accumulate(doc_indices << 32 | ends) & _LOW_32_MASK
    run_bounds = run_offsets(doc_indices, np.cumsum(starts > np.roll(max_ends, 1)))
    return run_bounds[:-1], max_ends[run_bounds[1:] - 1]


def _build_repeat_batch(
    doc_id: np.ndarray, version: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        [doc_id, doc_id, version, start, start, end, pa.nulls(len(start), pa.binary())],
        SEGMENT_SCHEMA,
    )


def merge_repeats(repeats: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping or adjacent repeated spans within each document."""
    rows = repeats.sort_by(
        [(name, "ascending") for name in ("doc_id", "version", "start")]
    )
    doc_id, version, start, end = (
        rows[name].to_numpy() for name in ("doc_id", "version", "start", "end")
    )
    first_indices, end = merge_spans(
        Ragged(start, run_offsets(doc_id, version)).owners, start, end
    )
    return _build_repeat_batch(
        doc_id[first_indices], version[first_indices], start[first_indices], end
    )


@dataclass(frozen=True)
class SortedSegments:
    """Segments sorted by key and corpus position, with each window flagged as repeated or first-seen in the batch.

    ``repeated[i, lookback]`` and ``fresh[i, lookback]`` describe the window that starts ``lookback`` bytes
    before the anchor of segment ``i``; both are false if the segment has no such window.
    """

    rows: pa.RecordBatch
    window: int
    repeated: np.ndarray
    fresh: np.ndarray

    @classmethod
    def of(cls, segments: pa.RecordBatch, window: int) -> SortedSegments:
        """Find repeated windows by sorting the forward and backward suffixes that start at the anchors.

        Two windows are equal when they match on the ``lookback`` bytes before their anchors and on the
        remaining bytes after them, that is, when they lie in the same interval of both suffix arrays.
        """
        sort_columns = ["key", "doc_id", "version", "anchor"]
        rows = segments.sort_by([(name, "ascending") for name in sort_columns])
        start, anchor, end = (
            rows[name].to_numpy().astype(np.int64)
            for name in ("start", "anchor", "end")
        )
        bytes_before = anchor - start
        bytes_after = end - anchor
        texts = Ragged.of_bytes(rows["bytes"])
        anchors = texts.offsets[:-1] + bytes_before
        key_offsets = run_offsets(rows["key"].to_numpy())
        forward_order, forward_lcp = Suffixes(texts.values, anchors, bytes_after).sort(
            key_offsets
        )
        backward_order, backward_lcp = Suffixes(
            texts.values[::-1], len(texts.values) - anchors, bytes_before
        ).sort(key_offsets)
        forward_rank = np.argsort(forward_order)
        backward_rank = np.argsort(backward_order)
        # Duplicate input rows produce segments at the same position, which must not count as repeats of each other.
        position_offsets = run_offsets(
            *(rows[name].to_numpy() for name in sort_columns)
        )
        position_rank = np.repeat(position_offsets[:-1], np.diff(position_offsets))

        lookbacks = np.arange(window - anchor_length(window) + 1)[:, None]
        present = (lookbacks <= bytes_before) & (window - lookbacks <= bytes_after)
        repeated = np.zeros_like(present)
        for lookback, has_window in enumerate(present):
            indices = np.flatnonzero(has_window)
            intervals = (
                np.cumsum(forward_lcp < window - lookback)[forward_rank[indices]] << 32
            )
            intervals |= np.cumsum(backward_lcp < lookback)[backward_rank[indices]]
            order = np.argsort(intervals, kind="stable")
            indices = indices[order]
            interval_offsets = run_offsets(intervals[order])
            earliest_rank = np.repeat(
                position_rank[indices[interval_offsets[:-1]]], np.diff(interval_offsets)
            )
            repeated[lookback, indices] = position_rank[indices] > earliest_rank
        return cls(
            rows,
            window,
            np.ascontiguousarray(repeated.T),
            np.ascontiguousarray((present & ~repeated).T),
        )

    def repeats(self) -> pa.RecordBatch:
        """Return one span per segment with repeated windows. It is contiguous because they all contain the anchor."""
        indices = np.flatnonzero(self.repeated.any(axis=1))
        mask = self.repeated[indices]
        anchor = self.rows["anchor"].to_numpy()[indices]
        min_lookback = mask.argmax(axis=1)
        max_lookback = mask.shape[1] - 1 - mask[:, ::-1].argmax(axis=1)
        doc_columns = (
            self.rows[name].to_numpy()[indices] for name in ("doc_id", "version")
        )
        return _build_repeat_batch(
            *doc_columns, anchor - max_lookback, anchor - min_lookback + self.window
        )

    def undecided(self, is_frequent: np.ndarray) -> pa.RecordBatch:
        """Return segments trimmed to their first-seen windows, which may still have an earlier copy elsewhere.

        To reduce skew, segments with a frequent anchor are split into pieces of a few windows, each keyed
        by all the bytes its windows share. A very common line is therefore partitioned by its surrounding
        context, while equal windows still get the same key.
        """
        indices, lookback = np.nonzero(self.fresh)
        width = min(_WINDOWS_PER_PIECE, self.window)
        shift = np.where(is_frequent[indices], lookback - lookback % width, 0)
        piece_offsets = run_offsets(indices, shift)
        first_indices = piece_offsets[:-1]
        last_indices = piece_offsets[1:] - 1
        indices, shift, min_lookback, max_lookback = (
            indices[first_indices],
            shift[first_indices],
            lookback[first_indices],
            lookback[last_indices],
        )

        texts = Ragged.of_bytes(self.rows["bytes"])
        key, old_start, anchor = (
            self.rows[name].to_numpy()[indices] for name in ("key", "start", "anchor")
        )
        start = anchor - max_lookback
        end = anchor - min_lookback + self.window
        anchor = anchor - shift
        base_offset = texts.offsets[indices] - old_start
        shared_starts = (base_offset + anchor)[is_frequent[indices]]
        key[is_frequent[indices]] = hash_spans(
            texts.values, shared_starts, shared_starts + self.window - width + 1
        ).view(np.int64)
        content = extract_spans(texts.values, base_offset + start, base_offset + end)
        doc_columns = (self.rows[name].take(indices) for name in ("doc_id", "version"))
        return pa.record_batch(
            [key, *doc_columns, start, anchor, end, content], SEGMENT_SCHEMA
        )
