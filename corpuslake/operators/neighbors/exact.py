"""Exact k-nearest-neighbor search for low-dimensional points."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, row_number

from corpuslake.functions.arrays import to_matrix, to_numpy
from corpuslake.operators.joins import lookup_join
from corpuslake.operators.neighbors.blocks import (
    CODE_BITS,
    NEIGHBOR_SCHEMA,
    select_k_nearest,
    assign_blocks,
    smallest_k_indices,
    repartition_blocks,
)
from corpuslake.runtime import make_arrow_udf, materialize, ship_package

# Minkowski exponent p of each metric: distance = sum(|x - y| ** p) ** (1 / p).
METRICS = {"euclidean": 2, "manhattan": 1}

_BOX_FAN_OUT = 16


def _scan_blocks(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for power, queries, members in zip(
            batch["power"].to_pylist(), batch["queries"], batch["members"]
        ):
            queries, members = queries.values, members.values
            coordinates = zip(
                to_matrix(queries.field("point")).T, to_matrix(members.field("point")).T
            )
            power_sums = sum(
                np.abs(np.subtract.outer(x, y)) ** power for x, y in coordinates
            )
            query_idx, member_idx = smallest_k_indices(power_sums, k)
            distance = power_sums[query_idx, member_idx] ** (1 / power)
            neighbors = {
                "power": np.full(len(query_idx), power, np.int32),
                "id": queries.field("id").take(query_idx),
                "neighbor_id": members.field("id").take(member_idx),
                "distance": distance,
            }
            yield pa.record_batch(neighbors).filter(
                distance < to_numpy(queries.field("radius"))[query_idx]
            )


def _find_block_neighbors(block_queries: DataFrame, k: int) -> DataFrame:
    """For each query in a row's ``queries``, find the ``k`` nearest block ``members`` within its radius."""
    return block_queries.select("power", "queries", "members").mapInArrow(
        partial(_scan_blocks, k), f"power int, {NEIGHBOR_SCHEMA}"
    )


def _z_order(low: float, high: float, points: pa.Array) -> pa.Array:
    """Compute each point's Z-order (Morton) code by interleaving the bits of its quantized coordinates."""
    coordinates = to_matrix(points).T[:CODE_BITS]
    bits = min(CODE_BITS // len(coordinates), 30)
    quantized = ((coordinates - low) / (high - low or 1) * (2**bits - 1)).astype(
        np.int64
    )
    code = np.zeros(len(points), np.int64)
    for bit, axis in product(reversed(range(bits)), quantized):
        code = code << 1 | axis >> bit & 1
    return pa.array(code)


def _bounding_box(low: str, high: str, n_dims: int) -> list[Column]:
    return [
        expr(
            f"array({', '.join(f'{agg_func}({source}[{axis}])' for axis in range(n_dims))}) AS {name}"
        )
        for agg_func, source, name in (("min", low, "low"), ("max", high, "high"))
    ]


def _find_candidate_blocks(
    queries: DataFrame, blocks: DataFrame, n_dims: int
) -> DataFrame:
    """Pair each query with the blocks whose bounding box intersects its search radius.

    Consecutive blocks are grouped into a bounding box hierarchy, traversed top-down with one equi-join per level.
    """
    gaps = (
        f"greatest(low[{axis}] - point[{axis}], point[{axis}] - high[{axis}], 0D)"
        for axis in range(n_dims)
    )
    within_radius = (
        f"{' + '.join(f'pow({gap}, power)' for gap in gaps)} < pow(radius, power)"
    )
    candidates = queries.withColumn("block", lit(0).cast("bigint"))
    for level in reversed(
        range(max(1, math.ceil(math.log(blocks.count() + 1, _BOX_FAN_OUT))))
    ):
        boxes = blocks.groupBy(expr(f"block div {_BOX_FAN_OUT**level} AS block")).agg(
            *_bounding_box("low", "high", n_dims)
        )
        children = expr(
            f"explode(sequence(block * {_BOX_FAN_OUT}, (block + 1) * {_BOX_FAN_OUT} - 1))"
        )
        candidates = (
            lookup_join(candidates.withColumn("block", children), boxes, "block")
            .filter(within_radius)
            .drop("low", "high")
        )
    return candidates


def _search_knn(
    blocks: DataFrame, n_points: int, n_dims: int, k: int, powers: Sequence[int]
) -> DataFrame:
    """Find each distinct point's ``k`` nearest neighbors, including itself, in its own block and then nearby blocks."""
    distinct_queries = "transform(filter(members, m -> m.copy_no = 1), m -> struct(m.id, m.point, double('inf') AS radius))"
    local_queries = blocks.withColumn("queries", expr(distinct_queries)).withColumn(
        "power", explode(lit(list(powers)))
    )
    local_neighbors = materialize(_find_block_neighbors(local_queries, k))
    radii = (
        local_neighbors.groupBy("power", "id")
        .agg(F.max("distance").alias("radius"))
        .filter("radius > 0")
    )
    queries = blocks.selectExpr("block AS home", "inline(members)").join(radii, "id")

    candidates = _find_candidate_blocks(
        repartition_blocks(queries, n_points, "power", "home"), blocks, n_dims
    ).filter("block != home")
    # Batch queries by source block range to limit skew: a block matched by every query is scanned in chunks.
    query_batches = candidates.groupBy(
        "power", "block", expr(f"home div {_BOX_FAN_OUT} AS origin")
    ).agg(expr("collect_list(struct(id, point, radius)) AS queries"))
    cross_block_neighbors = _find_block_neighbors(
        lookup_join(query_batches, blocks.select("block", "members"), "block"), k
    )
    return select_k_nearest(
        local_neighbors.union(cross_block_neighbors), ["power", "id"], k
    )


def nearest_neighbors(
    points: DataFrame,
    k: int,
    metrics: Sequence[str] = ("euclidean",),
    block_size: int = 256,
) -> DataFrame:
    """Find each low-dimensional point's exact ``k`` nearest neighbors per ``metric``, excluding itself.

    Points are assigned to blocks along a Z-order curve. A point's own block gives an upper bound on its search
    radius, and blocks outside that radius are pruned. Duplicate points share a single query.
    """
    ship_package()
    points = materialize(points.select("id", "point"))
    copy_no = row_number().over(Window.partitionBy("point").orderBy("id"))
    indexed = materialize(
        points.withColumn("copy_no", copy_no).filter(col("copy_no") <= k + 1)
    )
    stats = indexed.selectExpr(
        "count(*)", "max(size(point))", "min(array_min(point))", "max(array_max(point))"
    )
    n_points, n_dims, low, high = (value or 0 for value in stats.collect()[0])
    n_dims = max(n_dims, 1)

    encoded = indexed.withColumn(
        "code", make_arrow_udf(partial(_z_order, low, high), "bigint")("point")
    )
    blocks = materialize(
        repartition_blocks(
            assign_blocks(encoded, n_points, max(block_size, k + 1)), n_points, "block"
        )
        .groupBy("block")
        .agg(
            expr("collect_list(struct(id, point, copy_no)) AS members"),
            *_bounding_box("point", "point", n_dims),
        )
    )

    # Search for k + 1 neighbors because each point also matches itself.
    neighbors = _search_knn(
        blocks, n_points, n_dims, k + 1, [METRICS[metric] for metric in metrics]
    )
    neighbor_lists = neighbors.groupBy("power", "id").agg(
        expr("sort_array(collect_list(struct(place, neighbor_id, distance))) AS near")
    )
    neighbors_by_point = materialize(
        neighbor_lists.join(indexed, "id").select("point", "power", "near")
    )
    non_self_neighbors = expr(
        f"posexplode(slice(filter(near, other -> other.neighbor_id != id), 1, {k}))"
    )
    decode_args = ", ".join(f"{power}, '{metric}'" for metric, power in METRICS.items())
    return (
        lookup_join(points, neighbors_by_point, "point")
        .select("power", "id", non_self_neighbors)
        .selectExpr(
            f"decode(power, {decode_args}) AS metric",
            "id",
            "pos + 1 AS place",
            "col.neighbor_id",
            "col.distance",
        )
    )
