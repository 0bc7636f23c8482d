"""Text shingling and MinHash sketches using one-permutation hashing with optimal densification.

A single hash per shingle determines its bin and its rank within that bin (Li et al., 2012). An empty bin copies
the first non-empty bin in its own probe sequence, which is the same for all texts (Shrivastava, 2017).
"""

from __future__ import annotations

import hashlib
import math
import string
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from corpuslake.functions.arrays import to_lists
from corpuslake.llm.hashing import PrefixHashes, mix64
from corpuslake.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_offsets
from corpuslake.llm.texts import Words, map_text_chunks, to_struct_array, translate

_IS_WORD_BYTE = bytes(chr(byte) not in string.whitespace for byte in range(256))
_MAX_BINS = 512


def _word_hashes(texts: pa.Array) -> Ragged:
    lowercased = Ragged.of_bytes(pc.ascii_lower(texts))
    return Words.of_runs(
        lowercased, translate(lowercased.values, _IS_WORD_BYTE).view(bool)
    ).hashes()


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than ``width``
    words produces one shingle, and a text with no words produces none.
    """
    words = map_text_chunks(_word_hashes, texts)
    widths = np.minimum(words.lengths, width)
    counts = np.where(widths > 0, words.lengths - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    hashes = PrefixHashes(words.values).of_spans(
        starts, starts + np.repeat(widths, counts)
    )
    return Ragged(mix64(hashes), lengths_to_offsets(counts)).distinct()


def overlaps(width: int, texts: pa.Array, others: pa.Array) -> pa.Array:
    """Return the ``intersection`` and ``union`` sizes of the shingle sets for each row-wise pair of texts."""
    left = shingle_sets(texts, width)
    right = shingle_sets(others, width)
    intersection = np.array(
        [len(np.intersect1d(*pair, assume_unique=True)) for pair in zip(left, right)],
        np.int64,
    )
    return to_struct_array(
        intersection=intersection, union=left.lengths + right.lengths - intersection
    )


@cache
def _build_probe_order(bins: int) -> np.ndarray:
    """Build the probe table used for densification.

    Entry ``[donor, bin]`` packs the step at which ``bin`` probes ``donor`` into the high 16 bits and the donor's
    index into the low 16 bits.
    """
    hashes = mix64(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(bins, bins)
    np.fill_diagonal(hashes, 0)
    return (
        hashes.argsort(axis=0).argsort(axis=0) << 16 | np.arange(bins)[:, None]
    ).astype(np.uint32)


def compute_signatures(sets: Ragged, bins: int) -> np.ndarray:
    """Compute a MinHash signature of length ``bins`` for each sorted set.

    The probability that two signatures match in a bin equals the Jaccard similarity of their sets.
    """
    set_idx = sets.owners
    bin_idx = ((sets.values >> 32) * bins >> 32).view(np.int64)
    min_idx = run_offsets(set_idx, bin_idx)[:-1]
    signatures = np.zeros((len(sets), bins), np.uint64)
    signatures[set_idx[min_idx], bin_idx[min_idx]] = sets.values[min_idx]
    probe_order = _build_probe_order(bins)
    for signature, filled_bins in zip(
        signatures, Ragged(bin_idx[min_idx], np.searchsorted(min_idx, sets.offsets))
    ):
        if 0 < len(filled_bins) < bins:
            signature[:] = signature[probe_order[filled_bins].min(axis=0) & 0xFFFF]
    return signatures


@dataclass(frozen=True)
class LshBanding:
    """Splits signatures into ``bands`` bands of ``rows`` bins. Texts matching on a full band share an LSH bucket."""

    bands: int
    rows: int

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> LshBanding:
        """Choose the longest bands (up to six bins) with false negative rate <= ``miss_rate`` at ``similarity``."""
        for rows in range(6, 0, -1):
            bands = (
                math.ceil(math.log(miss_rate) / math.log1p(-(similarity**rows)))
                if similarity < 1
                else 1
            )
            if bands * rows <= _MAX_BINS:
                return cls(bands, rows)
        raise ValueError(
            f"a similarity of {similarity} is too low for sketches of {_MAX_BINS} bins"
        )

    def sketch(self, width: int, texts: pa.Array) -> pa.Array:
        """Return each text's ``n_shingles``, a ``digest`` of its full shingle set, and its LSH ``buckets``."""
        sets = shingle_sets(texts, width)
        signatures = compute_signatures(sets, self.bands * self.rows).reshape(
            len(sets), self.rows, self.bands
        )
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            buckets = mix64(buckets + signatures[:, row])
        digests = pa.array(
            [hashlib.sha256(shingles).digest()[:16] for shingles in sets], pa.binary()
        )
        return to_struct_array(
            n_shingles=sets.lengths,
            digest=digests,
            buckets=to_lists(buckets.view(np.int64)),
        )
