"""Approximate nearest neighbor search for high-dimensional points, with distance error measured on a sample."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode, xxhash64

from corpuslake.functions.arrays import to_lists, to_matrix, to_numpy
from corpuslake.operators.neighbors.blocks import (
    CODE_BITS,
    NEIGHBOR_SCHEMA,
    select_k_nearest,
    assign_blocks,
    smallest_k_indices,
    repartition_blocks,
)
from corpuslake.operators.sampling import DEFAULT_SEED
from corpuslake.runtime import (
    make_arrow_udf,
    materialize_as_table,
    ship_package,
    small_table,
)

_MAX_ORDERINGS = 512
_ORDERINGS_PER_PASS = 16
_MAX_BLOCK_SIZE = 4096


def _block_knn(
    k: int, queries: pa.StructArray, candidates: pa.StructArray
) -> pa.RecordBatch:
    """Select each query's ``k`` nearest candidates, excluding itself, via inner products, then compute exact distances."""
    query_points = to_matrix(queries.field("point"))
    candidate_points = to_matrix(candidates.field("point"))
    query_ids = to_numpy(queries.field("id"))
    candidate_ids = to_numpy(candidates.field("id"))
    center = np.median(candidate_points, axis=0)
    distance_scores = ((candidate_points - center) ** 2).sum(axis=1) - 2 * (
        query_points - center
    ) @ (candidate_points - center).T
    distance_scores[np.equal.outer(query_ids, candidate_ids)] = np.inf
    query_idx, candidate_idx = smallest_k_indices(distance_scores, k)
    distances = np.linalg.norm(
        query_points[query_idx] - candidate_points[candidate_idx], axis=1
    )
    neighbors = pa.record_batch(
        {
            "id": query_ids[query_idx],
            "neighbor_id": candidate_ids[candidate_idx],
            "distance": distances,
        }
    )
    return neighbors.filter(query_ids[query_idx] != candidate_ids[candidate_idx])


def _find_lsh_candidates(
    points: DataFrame,
    n_points: int,
    hyperplanes: np.ndarray,
    center: np.ndarray,
    k: int,
    block_size: int,
) -> DataFrame:
    """Find each point's ``k`` nearest neighbors within its block, using one ordering per set of hyperplanes."""

    def compute_signatures(vectors: pa.Array) -> pa.Array:
        sign_bits = (to_matrix(vectors) - center) @ hyperplanes > 0
        return to_lists((sign_bits @ (1 << np.arange(CODE_BITS))).T)

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _block_knn(k, block.values, block.values)
            for batch in batches
            for block in batch["members"]
        )

    hashed = points.withColumn(
        "sides", make_arrow_udf(compute_signatures, "array<bigint>")("point")
    )
    keyed = hashed.select("id", "point", posexplode("sides").alias("order_no", "sides"))
    # Break ties between points with the same signature using one of their coordinates.
    keyed = keyed.selectExpr(
        "id",
        "point",
        "order_no",
        "struct(sides, point[int(sides % size(point))] AS x) AS code",
    )
    blocks = repartition_blocks(
        assign_blocks(keyed, n_points, block_size, ["order_no"]),
        n_points * len(hyperplanes),
        "order_no",
        "block",
    )
    packed = blocks.groupBy("order_no", "block").agg(
        expr("collect_list(struct(id, point)) AS members")
    )
    return packed.mapInArrow(search_blocks, NEIGHBOR_SCHEMA)


def approximate_neighbors(
    points: DataFrame,
    k: int,
    max_excess: float = 0.05,
    block_size: int = 512,
    n_probes: int = 1024,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbors of each high-dimensional point by Euclidean distance.

    Points are blocked using random hyperplane locality-sensitive hashing (LSH). One scan finds the exact
    neighbors of ``n_probes`` sampled points; more orderings are then tried until the relative error in
    the probes' total neighbor distance is at most half of ``max_excess``. If many orderings fail to
    converge, the block size is increased; ``RuntimeError`` is raised if that also fails.
    """
    ship_package()
    points = points.select("id", col("point").cast("array<double>"))
    best_neighbors = select_k_nearest(
        small_table(points.sparkSession, [], NEIGHBOR_SCHEMA), ["id"], k
    )
    n_points = points.count()
    if n_points < 2:
        return best_neighbors
    sample = points.orderBy(xxhash64(lit(seed), "id")).limit(n_probes).toArrow()
    probes = sample.to_struct_array().combine_chunks()
    center = np.median(to_matrix(probes.field("point")), axis=0)
    is_probe = f"id IN ({', '.join(map(str, sample['id'].to_pylist()))})"

    def sum_probe_distances(neighbors: DataFrame) -> float:
        return neighbors.filter(is_probe).agg(F.sum("distance")).collect()[0][0]

    def find_probe_neighbors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_block_knn(k, probes, batch.to_struct_array()) for batch in batches)

    max_total_distance = (1 + max_excess / 2) * sum_probe_distances(
        select_k_nearest(
            points.mapInArrow(find_probe_neighbors, NEIGHBOR_SCHEMA), ["id"], k
        )
    )

    rng = np.random.default_rng(seed)
    orderings_tried = 0
    n_orderings = 1 + math.ceil(math.log2(max(n_points // block_size, 1)))
    while orderings_tried < _MAX_ORDERINGS:
        hyperplanes = rng.standard_normal((n_orderings, len(center), CODE_BITS))
        new_candidates = _find_lsh_candidates(
            points, n_points, hyperplanes, center, k, max(block_size, k + 1)
        )
        candidates = new_candidates.union(best_neighbors.drop("place")).dropDuplicates(
            ["id", "neighbor_id"]
        )
        best_neighbors = materialize_as_table(select_k_nearest(candidates, ["id"], k))
        if sum_probe_distances(best_neighbors) <= max_total_distance:
            return best_neighbors
        orderings_tried += n_orderings
        if n_orderings == _ORDERINGS_PER_PASS and block_size < _MAX_BLOCK_SIZE:
            block_size *= 2
        n_orderings = min(orderings_tried, _ORDERINGS_PER_PASS)
    raise RuntimeError(
        f"neighbors are still over {max_excess:.0%} too far after {orderings_tried} orders; raise max_excess"
    )
