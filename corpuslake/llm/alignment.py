"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from corpuslake.llm.ragged import Ragged
from corpuslake.llm.texts import to_struct_array

# Alignment scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1

_START_BITS = 16


def _pad_sequences(sequences: Ragged) -> tuple[np.ndarray, np.ndarray]:
    mask = np.arange(sequences.lengths.max(initial=0)) < sequences.lengths[:, None]
    matrix = np.zeros(mask.shape, sequences.values.dtype)
    matrix[mask] = sequences.values
    return matrix, mask


def align(patterns: pa.Array, passages: pa.Array) -> pa.Array:
    """Return each pair's best local alignment: its raw score (``points``) and ``start`` and ``end`` in the passage.

    Both inputs hold arrays of a few hundred word hashes. Each cell packs its score into the high bits and the
    alignment's start column into the low bits, so taking the maximum also propagates the start. Ties go to
    the alignment that starts last.
    """
    (pattern, pattern_mask), (passage, passage_mask) = (
        _pad_sequences(Ragged.of_lists(x)) for x in (patterns, passages)
    )
    match, mismatch, gap = (
        np.int32(points << _START_BITS) for points in (MATCH, MISMATCH, GAP)
    )
    columns = np.arange(passage.shape[1] + 1, dtype=np.int32)
    row = np.tile(columns, (len(passage), 1))
    pair_indices = np.arange(len(passage))
    best, best_end = np.zeros((2, len(passage)), np.int32)
    for word, word_mask in zip(pattern.T, pattern_mask.T):
        is_match = (passage == word[:, None]) & passage_mask & word_mask[:, None]
        row[:, 1:] = np.maximum(
            row[:, :-1] + np.where(is_match, match, mismatch), row[:, 1:] + gap
        )
        # Subtracting the cumulative gap score from column 0 reduces horizontal gaps to a running maximum.
        row = (
            np.maximum.accumulate(np.maximum(row, columns) - columns * gap, axis=1)
            + columns * gap
        )
        end = row.argmax(axis=1)
        improved = row[pair_indices, end] > best
        best[improved], best_end[improved] = (
            row[pair_indices, end][improved],
            end[improved],
        )
    points = best >> _START_BITS
    return to_struct_array(
        points=points,
        start=(best - (points << _START_BITS)) * (points > 0),
        end=best_end * (points > 0),
    )
