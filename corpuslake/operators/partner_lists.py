"""Co-occurrence counts encoded as one compressed partner list per term, so only a few bytes are shuffled per pair."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from corpuslake.functions.arrays import to_numpy

_PAIRS_PER_BATCH = 200_000


def _pack_counts(ids: np.ndarray, counts: np.ndarray) -> bytes:
    """Compress delta-encoded ids and their counts. Both are small, so byte shuffling groups the zero bytes."""
    values = np.concatenate([np.diff(ids, prepend=0), counts]).astype("<i8")
    return zlib.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack_counts(packed: bytes) -> np.ndarray:
    values = (
        np.frombuffer(zlib.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<i8")
        .reshape(2, -1)
    )
    values[0] = values[0].cumsum()
    return values


def tile_lists(
    stripes: int, symmetric: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield packed ``partners`` for each ``id`` in a tile's ``stripe``: greater ids, or all others if ``symmetric``."""
    if not (tile := list(batches)):
        return
    documents = pa.concat_arrays([batch["cells"] for batch in tile])
    ids, terms = np.unique(to_numpy(documents.flatten()), return_inverse=True)
    terms = terms.astype(np.int32)
    doc_lengths = to_numpy(documents.value_lengths())
    postings = to_numpy(documents.value_parent_indices())[
        np.argsort(terms, kind="stable")
    ]
    doc_ends = doc_lengths.cumsum()
    posting_offsets = np.append(0, np.bincount(terms).cumsum())
    batch_ids, packed, n_pairs = [], [], 0
    for term in range(tile[0]["stripe"][0].as_py(), len(ids), stripes):
        term_docs = postings[posting_offsets[term] : posting_offsets[term + 1]]
        cum_lengths = doc_lengths[term_docs].cumsum()
        cooccurring = terms[
            np.arange(cum_lengths[-1])
            + np.repeat(doc_ends[term_docs] - cum_lengths, doc_lengths[term_docs])
        ]
        partners, counts = np.unique(cooccurring, return_counts=True)
        if (mask := partners != term if symmetric else partners > term).any():
            batch_ids.append(ids[term])
            packed.append(_pack_counts(ids[partners[mask]], counts[mask]))
            n_pairs += len(partners)
        if n_pairs >= _PAIRS_PER_BATCH:
            yield pa.record_batch({"id": batch_ids, "partners": packed})
            batch_ids, packed, n_pairs = [], [], 0
    if batch_ids:
        yield pa.record_batch({"id": batch_ids, "partners": packed})


def _sum_counts_by_id(partial_counts: list[np.ndarray]) -> np.ndarray:
    ids, counts = np.hstack(partial_counts)
    order = np.argsort(ids, kind="stable")
    group_starts = np.flatnonzero(np.diff(ids[order], prepend=-1))
    return np.array(
        [ids[order[group_starts]], np.add.reduceat(counts[order], group_starts)]
    )


def _merge_partner_lists(packed_lists: Iterable[bytes]) -> np.ndarray:
    """Merge one term's lists into ids and summed counts. Memory scales with the number of partners, not shards."""
    partial_counts, n_buffered = [], 0
    for packed in packed_lists:
        partial_counts.append(_unpack_counts(packed))
        n_buffered += partial_counts[-1].shape[1]
        if n_buffered > _PAIRS_PER_BATCH + partial_counts[0].shape[1]:
            partial_counts = [_sum_counts_by_id(partial_counts)]
            n_buffered = 0
    return (
        _sum_counts_by_id(partial_counts)
        if len(partial_counts) > 1
        else partial_counts[0]
    )


def _to_pair_batch(totals: dict[str, np.ndarray]) -> pa.RecordBatch:
    item_indices = np.repeat(
        np.arange(len(totals)), [total.shape[1] for total in totals.values()]
    )
    return pa.record_batch(
        [pa.array(list(totals)).take(item_indices), *np.hstack([*totals.values()])],
        ["item1", "id", "n"],
    )


def merged_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge ``partners`` lists sorted by ``item1`` into one row per pair, with the partner ``id`` and summed ``n``."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["item1"].to_pylist(), batch["partners"].to_pylist())
    )
    totals, n_pairs = {}, 0
    for item, item_rows in groupby(rows, itemgetter(0)):
        totals[item] = _merge_partner_lists(map(itemgetter(1), item_rows))
        n_pairs += totals[item].shape[1]
        if n_pairs >= _PAIRS_PER_BATCH:
            yield _to_pair_batch(totals)
            totals, n_pairs = {}, 0
    if totals:
        yield _to_pair_batch(totals)
