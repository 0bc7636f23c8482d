"""Approximate nearest neighbors by inner product, using multi-index hashing and full-precision reranking.

Candidates are partitioned into shards of bounded size. Each task indexes one shard and processes the queries in
blocks, then Spark merges the top results per query. There is no fixed radius or candidate cap: each query expands
its Hamming radius until a better neighbor outside it is unlikely.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number, size

from corpuslake.llm.multi_index import BinaryCoder, MultiIndex
from corpuslake.llm.ragged import Ragged
from corpuslake.llm.samples import sample_rows
from corpuslake.llm.workers import Batches, map_batches, split_batch
from corpuslake.runtime import materialize_as_table, parallelism

logger = logging.getLogger(__name__)

_QUERIES_PER_BLOCK = 64
_SCORING_BATCH_SIZE = 1 << 9
# Approximate upper bound on a shard's rows per substring value.
_ROWS_PER_KEY = 2
# Search radius margins, in standard deviations of the Hamming distance. The last makes the search exhaustive.
_MARGINS = (1.25, 2.5, 5.0, math.inf)


def _to_vector_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    rows = Ragged.of_lists(vectors)
    matrix = np.zeros((len(rows), dimensions))
    matrix[np.arange(dimensions) < rows.lengths[:, None]] = rows.values
    return matrix


@dataclass(frozen=True)
class _VectorBlock:
    """The ids and vectors of one candidate shard or query block."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, dimensions: int) -> _VectorBlock:
        return cls(
            batch["id"].to_numpy(), _to_vector_matrix(batch["vector"], dimensions)
        )


class _TopK:
    """The running top ``k`` candidates of a shard for each query in a block. Empty slots have a score of ``-inf``."""

    def __init__(self, shard: _VectorBlock, block: _VectorBlock, k: int) -> None:
        self.shard, self.block = shard, block
        self.ids = np.zeros((len(block.ids), k), np.int64)
        self.scores = np.full((len(block.ids), k), -np.inf)

    def offer(self, query_indices: np.ndarray, row_indices: np.ndarray) -> None:
        """Update the top ``k`` with previously unseen pairs. Equal vectors score bit-identically, so ids break ties."""
        ids = self.shard.ids[row_indices]
        scores = np.zeros(len(row_indices))
        for start in range(0, len(row_indices), _SCORING_BATCH_SIZE):
            chunk = slice(start, start + _SCORING_BATCH_SIZE)
            operands = self.shard.matrix.take(
                row_indices[chunk], axis=0
            ), self.block.matrix.take(query_indices[chunk], axis=0)
            scores[chunk] = np.einsum("pd,pd->p", *operands)
        is_eligible = (scores >= self.scores[query_indices, -1]) & (
            ids != self.block.ids[query_indices]
        )
        affected_queries = np.unique(query_indices[is_eligible])
        k = self.ids.shape[1]
        query_indices = np.append(
            np.repeat(affected_queries, k), query_indices[is_eligible]
        )
        ids = np.append(self.ids[affected_queries], ids[is_eligible])
        scores = np.append(self.scores[affected_queries], scores[is_eligible])
        order = np.lexsort((ids, -scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], affected_queries)[:, None]
            + np.arange(k)
        ]
        self.ids[affected_queries], self.scores[affected_queries] = (
            ids[top_indices],
            scores[top_indices],
        )

    def to_batch(self) -> pa.RecordBatch:
        is_filled = self.scores > -np.inf
        query_ids = np.repeat(self.block.ids, is_filled.sum(axis=1))
        return pa.record_batch(
            {
                "query_id": query_ids,
                "vec_id": self.ids[is_filled],
                "score": self.scores[is_filled],
            }
        )


# Called once per shard; returns a function that populates the top-k results of each query block.
SearchStrategy = Callable[[_VectorBlock], Callable[[_TopK], None]]


def _build_brute_force_search(shard: _VectorBlock) -> Callable[[_TopK], None]:
    def search(top_k: _TopK) -> None:
        approx_scores = np.where(
            top_k.block.ids[:, None] == shard.ids,
            -np.inf,
            top_k.block.matrix @ shard.matrix.T,
        )
        cutoff_index = max(len(shard.ids) - top_k.ids.shape[1], 0)
        cutoffs = np.partition(approx_scores, cutoff_index)[:, cutoff_index, None]
        top_k.offer(*np.nonzero(approx_scores >= cutoffs - 1e-9 * np.abs(cutoffs)))

    return search


def _hamming_radii(cosines: np.ndarray, bits: int, margin: float) -> np.ndarray:
    """Return a search radius per cosine. Each separating hyperplane flips a bit, so distance is roughly binomial."""
    flip_probs = np.arccos(np.clip(cosines, -1, 1)) / np.pi
    return np.ceil(
        np.minimum(
            bits * flip_probs
            + margin * np.sqrt(bits * flip_probs * (1 - flip_probs) + 1),
            bits,
        )
    ).astype("i4")


def _build_index_search(
    coder: BinaryCoder, margin: float, shard: _VectorBlock
) -> Callable[[_TopK], None]:
    index = MultiIndex(coder.encode(shard.matrix), coder.substring_bits)
    norms = np.linalg.norm(shard.matrix, axis=1)
    min_norm, max_norm = norms.min(), norms.max()

    def search(top_k: _TopK) -> None:
        codes = coder.encode(top_k.block.matrix)
        query_norms = np.linalg.norm(top_k.block.matrix, axis=1)
        visited = np.zeros(len(codes) * index.size, bool)
        for radius in range(index.bits + 1):
            kth_scores = top_k.scores[:, -1]
            required_radii = _hamming_radii(
                kth_scores / query_norms / np.where(kth_scores > 0, max_norm, min_norm),
                index.bits,
                margin,
            )
            if not len(active_queries := np.flatnonzero(required_radii >= radius)):
                return
            hits = index.probe(codes[active_queries], radius)
            pair_indices = (
                np.repeat(active_queries * index.size, hits.lengths) + hits.values
            )
            new_hits = hits.keep(~visited.take(pair_indices))
            visited[pair_indices] = True
            within_radius = new_hits.keep(
                index.distances(codes[active_queries], new_hits)
                <= np.repeat(required_radii[active_queries], new_hits.lengths)
            )
            top_k.offer(active_queries[within_radius.owners], within_radius.values)

    return search


def _search_shard(
    search: SearchStrategy, k: int, dimensions: int, batches: Batches
) -> Batches:
    """Yield the top ``k`` candidates for each query. The shard's rows must precede the queries in ``batches``."""
    shard_batches, search_block = [], None
    for batch in batches:
        is_query = batch["asks"].to_numpy(zero_copy_only=False)
        shard_batches += [] if is_query.all() else [batch.filter(~is_query)]
        if not (shard_batches and is_query.any()):
            continue
        if search_block is None:
            search_block = search(
                shard := _VectorBlock.of(pa.concat_batches(shard_batches), dimensions)
            )
        for block in split_batch(batch.filter(is_query), _QUERIES_PER_BLOCK):
            search_block(top_k := _TopK(shard, _VectorBlock.of(block, dimensions), k))
            yield top_k.to_batch()


@dataclass(frozen=True)
class _Candidates:
    """Materialized (``id``, ``vector``) rows, with their shard count and vector dimensions."""

    rows: DataFrame
    shards: int
    dimensions: int

    def nearest(self, queries: DataFrame, k: int, search: SearchStrategy) -> DataFrame:
        """Run ``search`` on every shard and rank the results. Shards are replicated only to use spare cores."""
        n_shards = self.shards
        n_replicas = math.ceil(parallelism(queries.sparkSession) / self.shards)
        shard_sql = f"pmod(xxhash64(id), {n_shards})"
        replica_sql = f"pmod(xxhash64(id, 1), {n_replicas})"
        candidate_tasks = expr(
            f"explode(sequence({shard_sql}, {n_shards * n_replicas - 1}, {n_shards})) AS task"
        )
        query_tasks = expr(
            f"explode(sequence({replica_sql} * {n_shards}, ({replica_sql} + 1) * {n_shards} - 1)) AS task"
        )
        task_rows = self.rows.select("*", lit(False).alias("asks"), candidate_tasks)
        task_rows = task_rows.union(queries.select("*", lit(True), query_tasks))
        task_rows = task_rows.repartitionById(
            n_shards * n_replicas, col("task").cast("int")
        ).sortWithinPartitions("asks")
        search_partition = partial(_search_shard, search, k, self.dimensions)
        neighbors = map_batches(
            task_rows, search_partition, "query_id bigint, vec_id bigint, score double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        ranked = neighbors.select("query_id", rank.alias("rank"), "vec_id", "score")
        return materialize_as_table(ranked.filter(col("rank") <= k))


def _prepare_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    valid_vectors = df.select(
        col(key).cast("bigint").alias("id"), col(vector).alias("vector")
    ).filter(
        "id IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf'))"
    )
    return materialize_as_table(
        valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbors (``query_id``, ``vec_id``) retrieved, or 1 if ``exact`` is empty."""
    total = exact.count()
    return (
        exact.join(retrieved, ["query_id", "vec_id"], "semi").count() / total
        if total
        else 1.0
    )


def nearest_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    min_recall: float = 0.95,
    recall_queries: int = 256,
    rotation_sample: int = 4096,
    substrings: int = 20,
    substring_bits: int = 14,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return ``k`` approximate neighbors per query: ``query_id``, ``rank``, ``vec_id``, ``score`` and ``recall``.

    The score is the double-precision inner product of the input vectors. The rotation is fitted on
    at most ``rotation_sample`` candidates, but all candidates are indexed.
    ``recall`` is measured against brute force on a sample of ``recall_queries`` queries; while it is below
    ``min_recall``, the search is repeated with larger Hamming radii.

    Self-matches are excluded, ties go to the smaller id, and all candidates are returned if there are fewer
    than ``k``. Null ids, null or zero vectors, and vectors with null or non-finite elements are skipped.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the vector that sorts first.
    Empty input returns no rows, and other columns are ignored.
    """
    if k < 1 or substrings < 1 or not 1 <= substring_bits <= 16:
        raise ValueError(
            "k and substrings must be positive, and substring_bits between 1 and 16"
        )
    queries = _prepare_vectors(queries, key, vector)
    candidate_vectors = _prepare_vectors(candidates, key, vector)
    dimensions = (
        candidate_vectors.union(queries).agg(F.max(size("vector"))).first()[0] or 1
    )
    sharded_candidates = _Candidates(
        candidate_vectors,
        candidate_vectors.count() // (_ROWS_PER_KEY << substring_bits) + 1,
        dimensions,
    )
    sample = sample_rows(candidate_vectors, "id", rotation_sample).toArrow()
    coder = BinaryCoder.fit(
        _to_vector_matrix(sample["vector"].combine_chunks(), dimensions),
        substrings,
        substring_bits,
    )

    sampled_queries = materialize_as_table(
        sample_rows(queries, "id", recall_queries, seed=1)
    )
    exact = sharded_candidates.nearest(sampled_queries, k, _build_brute_force_search)
    for margin in _MARGINS:
        neighbors = sharded_candidates.nearest(
            queries, k, partial(_build_index_search, coder, margin)
        )
        measured_recall = recall(neighbors, exact)
        logger.info("recall %.3f with a margin of %s", measured_recall, margin)
        if measured_recall >= min_recall:
            break
    return neighbors.withColumn("recall", lit(measured_recall))
