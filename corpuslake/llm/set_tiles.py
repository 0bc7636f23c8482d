"""Exact similarity join between shingle sets in different components, without materializing candidate pairs as rows.

Sets are sorted to cluster similar ones and split into *blocks* of bounded size. Prefix and positional filtering
(Xiao et al., 2008) selects each set's candidate blocks, and the set is shuffled once to each resulting *tile* (pair
of blocks). A task compares a tile's two sides and emits only the edges needed to connect their components.

When no shingle is rare, as with pages generated from one template, every pair of their blocks forms a tile. The work
is then still quadratic, but runs as matrix multiplication, and one shuffled copy of a set serves thousands of pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    max_by,
    monotonically_increasing_id,
    row_number,
)

from corpuslake.llm.ragged import Ragged, lengths_to_offsets
from corpuslake.operators.graphs import contract
from corpuslake.operators.joins import salted_join
from corpuslake.operators.ordering import running_sums
from corpuslake.runtime import materialize_as_table

_SHINGLES_PER_BLOCK = 1 << 20
_SETS_PER_BLOCK = 2500
_CELLS_PER_PRODUCT = 1 << 21
# Include a shingle in the matrix product if more than 1 / _DENSE_THRESHOLD of a tile's pairs share it.
_DENSE_THRESHOLD = 128


def intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the ``left`` and ``right`` sets."""
    distinct, codes = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    left, right = Ragged(codes[: len(left.values)], left.offsets), Ragged(
        codes[len(left.values) :], right.offsets
    )
    left_counts, right_counts = (
        np.bincount(side.values, minlength=len(distinct)) for side in (left, right)
    )
    is_dense = _DENSE_THRESHOLD * left_counts * right_counts > len(left) * len(right)
    columns = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    overlaps = np.zeros((len(left), len(right)), np.int32)

    def to_indicator_matrix(sets: Ragged, start: int, end: int) -> np.ndarray:
        cells = sets.keep(
            (start <= columns[sets.values]) & (columns[sets.values] < end)
        )
        matrix = np.zeros((len(sets), end - start), np.float32)
        matrix[cells.owners, columns[cells.values] - start] = 1
        return matrix

    for start in range(
        0,
        width := is_dense.sum(),
        step := _CELLS_PER_PRODUCT // max(*overlaps.shape, 1),
    ):
        end = min(start + step, width)
        np.add(
            overlaps,
            to_indicator_matrix(left, start, end)
            @ to_indicator_matrix(right, start, end).T,
            out=overlaps,
            casting="unsafe",
        )
    inverted_index = Ragged(
        right.owners[np.argsort(right.values)], lengths_to_offsets(right_counts)
    )
    for row, sparse_codes in zip(overlaps, left.keep(~is_dense[left.values])):
        row += np.bincount(
            inverted_index.take(sparse_codes).values, minlength=len(right)
        )
    return overlaps


def _find_tile_links(
    similarity: Fraction, blocks: Sequence[pa.Scalar], tile: pa.Table
) -> pa.Table:
    sides = [tile.filter(tile["block"].to_numpy() == block.as_py()) for block in blocks]
    left, right = (Ragged.of_lists(side["shingles"].combine_chunks()) for side in sides)
    (numerator, denominator), left_components, right_components = (
        similarity.as_integer_ratio(),
        *(side["component"].to_numpy() for side in sides),
    )
    links = (
        pa.record_batch({"src": np.full(len(neighbors), component), "dst": neighbors})
        for component, size, overlaps in zip(
            left_components, left.lengths, intersection_sizes(left, right)
        )
        if len(
            neighbors := right_components[
                (
                    np.int64(numerator + denominator) * overlaps
                    >= numerator * (size + right.lengths)
                )
                & (right_components != component)
            ]
        )
    )
    return pa.Table.from_batches(
        contract(contract(links)), pa.schema({"src": pa.int64(), "dst": pa.int64()})
    )


def _prefix_filter_shingles(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest one it shares with a similar set.

    The overlap of two sets is at most ``rest``, the number of shingles from their rarest shared one onward.
    This gives an upper bound, ``room``, on the size of a matching set and prunes shingles outside the prefix.
    """
    numerator, denominator = similarity.as_integer_ratio()
    shingles = sets.selectExpr(
        "set",
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("uses"),
        (F.min("component") < F.max("component")).alias("crosses"),
    )
    shared_shingles = shingles.join(
        materialize_as_table(shingle_stats.filter("crosses").drop("crosses")).hint(
            "merge"
        ),
        "shingle",
    )
    max_overlap = row_number().over(
        Window.partitionBy("set").orderBy(desc("uses"), "shingle")
    )
    with_bounds = shared_shingles.withColumn("rest", max_overlap).withColumn(
        "room", expr(f"rest * {numerator + denominator}L DIV {numerator} - size")
    )
    return materialize_as_table(
        with_bounds.filter(f"room * {denominator} >= size * {numerator}").drop(
            "uses", "rest"
        )
    )


def _assign_blocks(sets: DataFrame) -> DataFrame:
    """Assign each ``set`` to a ``block``, ordering by the smallest hashes, which similar sets tend to share."""
    weight_expr = (
        f"greatest(size(shingles), {_SHINGLES_PER_BLOCK // _SETS_PER_BLOCK}) AS weight"
    )
    weighted_sets = sets.selectExpr(
        "set", "slice(shingles, 1, 3) AS least", weight_expr
    )
    running_totals = running_sums(weighted_sets, ["least", "set"], ["weight"])
    return running_totals.selectExpr(
        "set", f"(weight_so_far - weight) DIV {_SHINGLES_PER_BLOCK} AS block"
    )


def _visits(openings: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each ``set`` with its ``block`` and every candidate block (``other``) that may contain a match.

    ``openings`` holds the prefix shingles. Sets in a shingle's largest component only probe sets outside
    that component, which avoids comparing a large cluster of near-duplicates with itself.
    """
    component_counts = (
        openings.groupBy("shingle", "component").count().groupBy("shingle")
    )
    shingle_stats = component_counts.agg(
        count("*").alias("sides"), max_by("component", "count").alias("largest")
    )
    probes = openings.join(
        materialize_as_table(shingle_stats.filter("sides > 1")).hint("merge"), "shingle"
    )
    probes = materialize_as_table(
        probes.join(blocks, "set").withColumn("outside", expr("component != largest"))
    )
    index_entries = probes.withColumn(
        "outside", expr("explode(if(outside, array(true, false), array(true)))")
    )
    block_index = index_entries.groupBy(
        "shingle", "outside", col("block").alias("other")
    ).agg(F.min("size").alias("smallest"), F.max("room").alias("most_room"))
    candidates = salted_join(probes, block_index, ["shingle", "outside"])
    return (
        candidates.filter("smallest <= room AND size <= most_room")
        .select("set", "block", "other")
        .distinct()
    )


def find_cross_component_links(members: DataFrame, similarity: Fraction) -> DataFrame:
    """Return edges (``src``, ``dst``) connecting components whose sets meet the Jaccard ``similarity`` threshold.

    Each row of ``members`` holds a set of sorted ``shingles`` and its ``component``.
    """
    sets = materialize_as_table(
        members.withColumn("set", monotonically_increasing_id())
    )
    if (prefix_shingles := _prefix_filter_shingles(sets, similarity)).isEmpty():
        return prefix_shingles.selectExpr("component AS src", "component AS dst")
    replicated_sets = sets.join(
        _visits(prefix_shingles, _assign_blocks(sets)).hint("merge"), "set"
    )
    tiles = replicated_sets.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )
    links = tiles.groupBy("low", "high").applyInArrow(
        lambda blocks, tile: _find_tile_links(similarity, blocks, tile),
        "src bigint, dst bigint",
    )
    return materialize_as_table(links.filter("src != dst"))
