"""Bitmap posting lists for counting the documents in which given term pairs co-occur.

Documents are split into blocks, and only the non-zero 64-bit words of a term's bitmap are stored per block. A pair is
sent once to each block containing its first term, regardless of document frequency, and counted with a bitwise AND.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from corpuslake.operators.joins import lookup_join
from corpuslake.runtime import materialize, ship_package

_WORDS_PER_BLOCK = 128
# At two terms per pair, this caps a task's bitmaps at 128 MiB.
_PAIRS_PER_TILE = 1 << 16
_PAIRS_PER_STEP = 1 << 10


def posting_bitmaps(doc_terms: DataFrame) -> DataFrame:
    """Aggregate (``document`` number, term ``id``) rows into bitmap ``bits`` per ``id``, ``block`` and ``word``."""
    position_exprs = (
        f"document div {64 * _WORDS_PER_BLOCK} AS block",
        f"int(document div 64 % {_WORDS_PER_BLOCK}) AS word",
    )
    return doc_terms.groupBy("id", *map(expr, position_exprs)).agg(
        expr("bit_or(shiftleft(1L, int(document % 64))) AS bits")
    )


def _count_tile(pairs: pa.Table, postings: pa.Table) -> pa.Table:
    ids, row_indices = np.unique(postings["id"].to_numpy(), return_inverse=True)
    # The last row is an all-zero sentinel for terms missing from this block.
    bitmaps = np.zeros(
        (len(ids) + 1, postings["word"].to_numpy().max(initial=0) + 1), np.uint64
    )
    bitmaps[row_indices, postings["word"].to_numpy()] = (
        postings["bits"].to_numpy().view(np.uint64)
    )
    items = np.array([pairs["item1"].to_numpy(), pairs["item2"].to_numpy()])
    left_idx, right_idx = np.where(
        np.isin(items, ids), np.searchsorted(ids, items), len(ids)
    )
    counts = np.zeros(len(pairs), np.int64)
    for start in range(0, len(pairs), _PAIRS_PER_STEP):
        chunk = slice(start, start + _PAIRS_PER_STEP)
        counts[chunk] = np.bitwise_count(
            bitmaps[left_idx[chunk]] & bitmaps[right_idx[chunk]]
        ).sum(axis=1)
    return (
        pairs.select(["item1", "item2"])
        .append_column("n", pa.array(counts))
        .filter(counts > 0)
    )


def count_shared_documents(pairs: DataFrame, doc_terms: DataFrame) -> DataFrame:
    """Count the documents shared by each id pair (``item1``, ``item2``) as ``n``, omitting pairs that share none.

    ``pairs`` must be distinct and materialized; ``doc_terms`` has the input schema of :func:`posting_bitmaps`.
    This is fastest when document numbers form long consecutive runs and ``item1`` is the rarer term. Each task
    processes one block and a bounded stripe of the pairs, regardless of term frequency.
    """
    ship_package()
    n_stripes = max(math.ceil(pairs.count() / _PAIRS_PER_TILE), 1)
    pairs = pairs.selectExpr(
        "item1", "item2", f"pmod(xxhash64(item1, item2), {n_stripes}) AS stripe"
    )
    term_stripes = materialize(
        pairs.selectExpr("explode(array(item1, item2)) AS id", "stripe").distinct()
    )
    postings = materialize(
        posting_bitmaps(lookup_join(doc_terms, term_stripes.select("id"), "id", "semi"))
    )
    block_pairs = lookup_join(
        postings.selectExpr("id AS item1", "block").distinct(), pairs, "item1"
    )
    # Derive the grouping column separately on each side so Spark can disambiguate the cogroup inputs.
    pair_tiles, posting_tiles = (
        side.withColumn("tile", expr(f"block * {n_stripes} + stripe"))
        .drop("block", "stripe")
        .groupBy("tile")
        for side in (block_pairs, lookup_join(postings, term_stripes, "id"))
    )
    counts = pair_tiles.cogroup(posting_tiles).applyInArrow(
        _count_tile, "item1 bigint, item2 bigint, n bigint"
    )
    return counts.groupBy("item1", "item2").agg(F.sum("n").alias("n"))
