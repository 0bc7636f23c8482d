"""Term co-occurrence, computed as the product of a document-term matrix with itself.

A self join would shuffle one row per term pair per document. Instead, the product is partitioned
into tiles, each pairing a bounded shard of documents with a stripe of their terms. Each task aggregates
its tile in memory, which avoids skew from very long documents and very frequent terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from corpuslake.functions.arrays import to_numpy
from corpuslake.functions.statistics import phi
from corpuslake.operators.joins import (
    fits_broadcast,
    lookup_join,
    salted_join,
    shuffle_partitions,
)
from corpuslake.operators.matrices import vectorize
from corpuslake.operators.partner_lists import merged_lists, tile_lists
from corpuslake.operators.postings import count_shared_documents
from corpuslake.operators.vocabulary import vocabulary
from corpuslake.runtime import (
    materialize,
    materialize_as_table,
    parallelism,
    ship_package,
)

_CELLS_PER_SHARD = 2_000_000
_PRODUCTS_PER_TILE = 500_000_000
_PRODUCTS_PER_STEP = 1_000_000
# Required prefix overlap for correlated terms: a base count plus a fraction of the rarer term's documents.
_MEETINGS, _MEETING_SHARE = 2, 0.1
# The few terms in more than this fraction of documents would reach that overlap by chance, so they are counted in full.
_COMMON_SHARE = 0.05
_LEVELS_PER_DOUBLING = 16


def _index_terms(cells: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return distinct terms sorted by level and name, each cell's term index, and each term's exclusive pairing bound."""
    has_levels = "level" in cells.column_names
    keys = ["level", "term", "reach"] if has_levels else ["term"]
    terms = (
        cells.group_by(keys).aggregate([]).sort_by([(key, "ascending") for key in keys])
    )
    names = terms["term"].combine_chunks()
    if has_levels:
        upper_bounds = np.searchsorted(
            to_numpy(terms["level"]), to_numpy(terms["reach"]), side="right"
        )
    else:
        upper_bounds = np.full(len(names), len(names))
    return (
        names,
        to_numpy(pc.index_in(cells["term"], names)).astype(np.int64),
        upper_bounds,
    )


def _sum_tile_products(
    stripes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (tile := list(batches)):
        return
    documents = pa.concat_arrays([batch["cells"] for batch in tile])
    cells = pa.Table.from_struct_array(documents.flatten())
    names, term_ids, upper_bounds = _index_terms(cells)

    # Once each document's cells are sorted by term, a cell pairs with a contiguous range of the cells after it.
    doc_offsets = to_numpy(documents.value_parent_indices()).astype(np.int64) * len(
        names
    )
    order = np.argsort(doc_offsets + term_ids, kind="stable")
    term_ids = term_ids[order]
    values = to_numpy(cells["value"])[order] if "value" in cells.column_names else None
    can_be_left = (
        to_numpy(cells["leads"])[order] if "leads" in cells.column_names else True
    )
    stripe_idx = np.flatnonzero(
        (term_ids % stripes == tile[0]["stripe"][0].as_py()) & can_be_left
    )
    stripe_idx = stripe_idx[np.argsort(term_ids[stripe_idx], kind="stable")]
    pairs_per_cell = (
        np.searchsorted(
            doc_offsets + term_ids,
            doc_offsets[stripe_idx] + upper_bounds[term_ids[stripe_idx]],
        )
        - stripe_idx
        - 1
    )

    chunk_ids = (
        np.cumsum(np.bincount(term_ids[stripe_idx], pairs_per_cell))
        // _PRODUCTS_PER_STEP
    )[term_ids[stripe_idx]]
    chunk_bounds = np.flatnonzero(np.diff(chunk_ids)) + 1
    for left_idx, lengths in zip(
        np.split(stripe_idx, chunk_bounds), np.split(pairs_per_cell, chunk_bounds)
    ):
        right_idx = np.arange(lengths.sum()) + np.repeat(
            left_idx + 1 + lengths - np.cumsum(lengths), lengths
        )
        pair_keys = (
            np.repeat(term_ids[left_idx] * len(names), lengths) + term_ids[right_idx]
        )
        if values is None:
            pairs, sums = np.unique(pair_keys, return_counts=True)
        else:
            pairs, pair_idx = np.unique(pair_keys, return_inverse=True)
            sums = np.bincount(
                pair_idx, np.repeat(values[left_idx], lengths) * values[right_idx]
            ).astype(float)
        yield pa.record_batch(
            [*map(names.take, np.divmod(pairs, len(names))), sums],
            ["item1", "item2", "n"],
        )


def _partition_into_tiles(documents: DataFrame, key: str) -> tuple[DataFrame, int, int]:
    """Return documents with at least two ``cells``, partitioned by tile, along with the shard and stripe counts."""
    documents = documents.select(key, "cells").filter("size(cells) > 1")
    size_stats = documents.selectExpr("double(size(cells)) AS k").selectExpr(
        "sum(k)", "sum(k * k)", "max(k * k)"
    )
    n_cells, n_products, max_doc_products = (
        stat or 1 for stat in size_stats.collect()[0]
    )
    shards = math.ceil(n_cells / _CELLS_PER_SHARD)
    products_per_shard = (n_products / shards + max_doc_products) / 2
    stripes = math.ceil(
        max(
            parallelism(documents.sparkSession) / shards,
            products_per_shard / _PRODUCTS_PER_TILE,
        )
    )

    striped = documents.withColumn(
        "stripe", expr(f"explode(sequence(0, {stripes - 1}))")
    )
    tile_id = (pmod(xxhash64(key), lit(shards)) * stripes + col("stripe")).cast("int")
    return striped.repartitionById(shards * stripes, tile_id), shards, stripes


def cross_products(documents: DataFrame, key: str) -> DataFrame:
    """Return one row per unordered pair (``item1``, ``item2``) of co-occurring terms, with its count ``n``.

    Each document has ``cells``, one struct per distinct ``term``. If cells have a ``value`` field,
    ``n`` is the sum of their products instead. If they have ``level`` and ``reach`` (constant per term,
    with ``reach >= level``), a term is only paired with terms whose level is at most its reach. If they have
    ``leads``, a cell where it is false is never ``item1``, the item that sorts first by level and term.
    The documents are read twice, so they should be materialized.
    """
    ship_package()
    tiles, shards, stripes = _partition_into_tiles(documents, key)
    cell_schema = documents.schema["cells"].dataType.elementType
    item_type = cell_schema["term"].dataType.simpleString()
    sum_type = "double" if "value" in cell_schema.names else "bigint"
    sums = tiles.mapInArrow(
        partial(_sum_tile_products, stripes),
        f"item1 {item_type}, item2 {item_type}, n {sum_type}",
    )
    # Pairs are unique within a shard, so a single shard needs no final aggregation.
    return (
        sums
        if shards == 1
        else sums.groupBy("item1", "item2").agg(F.sum("n").alias("n"))
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Expand each unordered pair into two rows, one per ordering."""
    both_orderings = (
        "inline(array(struct(item1, item2), struct(item2 AS item1, item1 AS item2)))"
    )
    return pairs.select(expr(both_orderings), *pairs.drop("item1", "item2").columns)


def _assign_term_ids(terms: DataFrame) -> DataFrame:
    """Assign each term a surrogate ``id`` to use while aggregating and shuffling pairs."""
    return materialize_as_table(terms.withColumn("id", monotonically_increasing_id()))


def _join_term_attributes(pairs: DataFrame, terms: DataFrame) -> DataFrame:
    """Join ``terms`` by ID to both items of each pair, suffixing the added columns with 1 or 2."""
    can_broadcast = fits_broadcast(terms)
    for suffix in "12":
        join_key = f"item{suffix}"
        lookup_df = terms.toDF(
            *(join_key if name == "id" else name + suffix for name in terms.columns)
        )
        pairs = (
            pairs.join(broadcast(lookup_df), join_key)
            if can_broadcast
            else salted_join(materialize(pairs), lookup_df, [join_key])
        )
    return pairs


def estimate_max_pairs(documents: DataFrame) -> float:
    """Estimate an upper bound on the ordered pairs in the ``terms`` arrays from their lengths and vocabulary size."""
    terms = documents.selectExpr("posexplode(array_distinct(terms)) AS (pos, term)")
    return terms.selectExpr(
        "least(sum(2D * pos), pow(approx_count_distinct(term), 2))"
    ).first()[0]


def pair_counts(
    documents: DataFrame,
    key: str,
    symmetric: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Count the documents (``n``) containing each unordered pair of distinct values in the stored ``terms`` arrays.

    If ``symmetric``, each pair appears in both orders. Pairs are shuffled once, as a packed list per term and shard,
    and hash-partitioned by ``item1`` into ``partitions``. That partitioning is preserved if the terms can be broadcast.
    """
    ship_package()
    documents = documents.select(key, "terms")
    terms = _assign_term_ids(
        documents.select(explode("terms").alias("term")).distinct()
    )
    encoded_docs = materialize(
        vectorize(documents, terms, key).withColumn("cells", col("cells.id"))
    )
    tiles, _, stripes = _partition_into_tiles(encoded_docs, key)
    packed_lists = tiles.mapInArrow(
        partial(tile_lists, stripes, symmetric), "id bigint, partners binary"
    )
    can_broadcast = fits_broadcast(terms)

    def decode_term_ids(df: DataFrame, output_col: str) -> DataFrame:
        lookup_df = terms.withColumnRenamed("term", output_col)
        return (
            df.join(broadcast(lookup_df), "id")
            if can_broadcast
            else salted_join(materialize(df), lookup_df, ["id"])
        )

    partitioned = decode_term_ids(packed_lists, "item1").repartition(
        partitions or shuffle_partitions(documents.sparkSession), "item1"
    )
    pairs = partitioned.sortWithinPartitions("item1").mapInArrow(
        merged_lists, "item1 string, id bigint, n bigint"
    )
    return decode_term_ids(pairs, "item2").select("item1", "item2", "n")


def _required_prefix_overlap(doc_count_col: str) -> Column:
    return _MEETINGS + _MEETING_SHARE * col(doc_count_col)


def _prefix_pairs(cells: DataFrame, n_docs: int, threshold: float) -> DataFrame:
    """Return term pairs with similar support, rarer term first, and the number of documents ``n`` in both prefixes.

    Documents are ordered by ``tier``, longest last. phi is bounded by cosine similarity, so a correlated
    pair shares more than ``threshold`` of the rarer term's documents and ``threshold ** 2`` of the
    other's. A term's prefix ends once the remaining documents are too few to include the first shared ones.
    """
    tier_counts = cells.groupBy("id", "doc_count", "tier").count()
    remaining_docs = F.sum("count").over(Window.partitionBy("id").orderBy(desc("tier")))
    is_common = col("doc_count") > _COMMON_SHARE * n_docs
    share = when(is_common, 1).otherwise(
        (remaining_docs + _required_prefix_overlap("doc_count")) / col("doc_count")
        + 1e-9
    )
    prefixes = tier_counts.withColumn("share", share).filter(
        col("share") >= threshold**2
    )
    prefixes = materialize(
        prefixes.select("id", "tier", (col("share") >= threshold).alias("leads"))
    )

    # The support whose odds are 1 / threshold^2 times the term's own, plus a margin for rounding.
    max_support = f"doc_count * {n_docs}D / (doc_count + {threshold**2}D * ({n_docs} - doc_count)) + 1"
    bounded_cells = expr(
        f"collect_list(struct(id AS term, double(doc_count) AS level, {max_support} AS reach, leads)) AS cells"
    )
    prefix_docs = (
        lookup_join(cells, prefixes, ["id", "tier"])
        .groupBy("document")
        .agg(bounded_cells)
    )
    return cross_products(materialize(prefix_docs), "document")


def correlated_terms(
    documents: DataFrame, key: str, min_count: int, threshold: float
) -> DataFrame:
    """Return unordered pairs whose presence in the ``terms`` arrays has ``phi`` above ``threshold``, with ``n_both``.

    Only terms occurring at least ``min_count`` times, and documents containing such a term, are included.
    Two lossless filters prune pairs before counting. The support filter requires similar supports, as phi
    is at most the square root of the ratio of the terms' odds of appearing in a document (Xiong et al., 2004).
    The prefix filter requires the terms to co-occur among their shortest documents (Bayardo et al., 2007).
    The remaining candidates are counted exactly using per-term document bitmaps.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    terms = _assign_term_ids(
        vocabulary(documents).filter(col("term_count") >= min_count).drop("term_count")
    )
    nonempty_docs = vectorize(documents, terms, key).filter("size(cells) > 0")
    nonempty_docs = materialize_as_table(
        nonempty_docs.select(monotonically_increasing_id().alias("document"), "cells")
    )
    n_docs = nonempty_docs.count()
    cells = nonempty_docs.selectExpr(
        "document", f"int({_LEVELS_PER_DOUBLING} * log2(size(cells))) AS tier", "cells"
    )
    cells = cells.select("document", "tier", inline("cells")).select(
        "document", "tier", "id", "doc_count"
    )
    correlation = phi("n", "doc_count1", "doc_count2", lit(n_docs))

    # Any other correlated pair shares no documents outside its prefixes, so its count is already exact.
    needs_recount = (col("doc_count1") <= _COMMON_SHARE * n_docs) & (
        col("n") >= _required_prefix_overlap("doc_count1")
    )
    candidates = _join_term_attributes(
        _prefix_pairs(cells, n_docs, threshold), terms
    ).filter(needs_recount | (correlation > threshold))
    candidates = materialize_as_table(candidates.drop("n"))
    scored = (
        count_shared_documents(candidates, cells)
        .join(candidates, ["item1", "item2"])
        .withColumn("phi", correlation)
    )
    return scored.filter(col("phi") > threshold).selectExpr(
        "term1 AS item1", "term2 AS item2", "n AS n_both", "phi"
    )
