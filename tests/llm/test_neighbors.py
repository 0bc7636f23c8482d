"""Test multi-index hashing against brute-force nearest neighbor search."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from corpuslake.functions.arrays import to_lists
from corpuslake.llm import jobs, neighbors
from corpuslake.llm.multi_index import BinaryCoder, MultiIndex
from corpuslake.llm.neighbors import nearest_neighbors
from corpuslake.llm.ragged import Ragged
from tests.support import read_pandas, collect_sorted


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")
    return df.selectExpr("*", "0 AS id", "0 AS vector", "0 AS score")


def assert_high_recall(result, ids: np.ndarray, matrix: np.ndarray, k: int) -> None:
    recalls = []
    row_by_id = {vec_id: row for row, vec_id in enumerate(ids)}
    assert set(result.query_id) == set(ids[ids % 20 == 0])
    for query_id, rows in result.sort_values("rank").groupby("query_id"):
        scores = np.where(
            ids == query_id, -np.inf, matrix @ matrix[row_by_id[query_id]]
        )
        assert (
            rows["rank"].tolist() == list(range(1, k + 1))
            and rows.score.is_monotonic_decreasing
        )
        assert rows.score.tolist() == pytest.approx(
            scores[[row_by_id[vec_id] for vec_id in rows.vec_id]], rel=1e-12
        )
        recalls.append(np.isin(ids[np.argsort(-scores)[:k]], rows.vec_id).mean())
    assert np.mean(recalls) >= 0.95 and result.recall[0] == pytest.approx(
        np.mean(recalls)
    )


def test_probe_finds_all_codes_within_hamming_radius():
    codes = np.random.default_rng(1).integers(0, 1 << 7, (3000, 3)).astype(np.uint16)
    index = MultiIndex(codes, 7)
    row_ids = np.arange(3000)
    distances = np.bitwise_count(codes[:20, None] ^ codes).sum(axis=2)
    hit_counts = np.zeros((20, 3000), int)
    all_rows = Ragged(np.tile(row_ids, 20), 3000 * np.arange(21))
    assert np.array_equal(index.distances(codes[:20], all_rows), distances.ravel())
    for radius in range(index.bits + 1):
        rows = index.probe(codes[:20], radius)
        hit_counts[rows.owners, rows.values] += 1
        assert hit_counts[distances <= radius].all() and all(
            len(set(hits)) == len(hits) for hits in rows
        )
        assert radius > 2 or hit_counts.sum(axis=1).max() < 150


def test_shard_is_indexed_once_and_clustered_queries_scan_few_candidates(monkeypatch):
    class CountingIndex(MultiIndex):
        def distances(self, codes, rows):
            candidate_counts[self] = candidate_counts.get(self, 0) + len(rows.values)
            return super().distances(codes, rows)

    rng = np.random.default_rng(5)
    candidate_counts = {}
    monkeypatch.setattr(neighbors, "MultiIndex", CountingIndex)
    matrix = rng.normal(size=(20_000, 32)) + 3 * rng.normal(size=(200, 32)).repeat(
        100, axis=0
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    ids = np.append(np.arange(20_000), np.arange(0, 20_000, 50))
    rows = pa.table(
        {
            "id": ids,
            "vector": to_lists(matrix[ids]),
            "asks": np.arange(len(ids)) >= 20_000,
        }
    )
    build_index_search = partial(
        neighbors._build_index_search, BinaryCoder.fit(matrix[::9], 20, 14), 1.25
    )
    approximate, exact = (
        pa.Table.from_batches(
            neighbors._search_shard(build_search, 10, 32, iter(rows.to_batches(150)))
        ).to_pandas()
        for build_search in (build_index_search, neighbors._build_brute_force_search)
    )
    assert len(exact) == 4000 and len(approximate.merge(exact)) >= 0.95 * len(exact)
    assert (
        len(candidate_counts) == 1
        and sum(candidate_counts.values()) < 0.1 * 400 * 20_000
    )


def test_learned_rotation_reduces_quantization_error():
    sample = np.random.default_rng(2).normal(size=(8, 12)).repeat(50, axis=0)
    learned, baseline = (
        BinaryCoder.fit(rows, 3, 4).rotation for rows in (sample, sample[:0])
    )
    assert learned.T @ learned == pytest.approx(np.eye(12))
    assert np.abs(sample @ learned).mean() > 1.05 * np.abs(sample @ baseline).mean()


@pytest.mark.parametrize("shape", ["even", "clustered", "uneven lengths", "off center"])
def test_recall_across_multiple_shards(spark, shape):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(3000, 24))
    matrix += {
        "clustered": 3 * rng.normal(size=(30, 24)).repeat(100, axis=0),
        "off center": 2,
    }.get(shape, 0)
    matrix *= rng.lognormal(size=(3000, 1)) if shape == "uneven lengths" else 1
    vectors = make_vectors_df(spark, enumerate(matrix.tolist()))
    result = nearest_neighbors(
        vectors.where("vec_id % 20 = 0"), vectors, 10, substring_bits=10
    )
    assert_high_recall(result.toPandas(), np.arange(3000), matrix, 10)


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    tied = [(vec_id, [2.0, 1.0]) for vec_id in (5, 3, 3)]
    rows = [(0, [1.0, 0.0]), *tied, (4, [-1.0, 0.0]), (6, [0.5]), (None, [9.0, 9.0])]
    vectors = make_vectors_df(spark, [*rows, *enumerate(invalid, 10)])
    result = nearest_neighbors(
        vectors.where("vec_id = 0 OR vec_id >= 10"), vectors, 20
    ).drop("recall")
    assert collect_sorted(result) == [
        (0, 1, 3, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, 6, 0.5),
        (0, 4, 4, -1.0),
    ]
    assert nearest_neighbors(vectors, vectors.limit(0), 3).isEmpty()
    assert nearest_neighbors(
        vectors.where("vec_id = 0"), vectors.where("vec_id = 0"), 3
    ).isEmpty()


def test_breaks_ties_among_duplicate_vectors_by_smallest_id(spark):
    matrix = np.random.default_rng(4).normal(size=(900, 16))
    matrix[::3] = 4 * matrix[0]
    vectors = make_vectors_df(spark, enumerate(matrix.tolist()))
    result = nearest_neighbors(
        vectors.where("vec_id = 6"), vectors, 4, substring_bits=8
    )
    assert [row[2] for row in collect_sorted(result)] == [0, 3, 9, 12]


def test_job_finds_20_nearest_neighbors(spark, data_dir):
    embeddings = read_pandas(data_dir, "embeddings")
    result = jobs.nearest_embeddings(spark, data_dir).toPandas()
    assert_high_recall(
        result,
        embeddings.vec_id.to_numpy(),
        np.stack(embeddings.embedding).astype(float),
        20,
    )
