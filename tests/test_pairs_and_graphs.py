"""Test co-occurrence, connected components and nearest neighbors against brute-force results."""

from __future__ import annotations

import numpy as np
import pytest

from corpuslake.operators import cooccurrence, graphs, postings
from corpuslake.operators.neighbors import (
    METRICS,
    approximate_neighbors,
    nearest_neighbors,
)
from corpuslake.plans.documents import approx_nearest_vectors
from tests.support import read_pandas, collect_sorted, settings_changed


@pytest.fixture
def matrix():
    """Return a document-term count matrix with highly skewed term support.

    Includes correlated terms, a term present in every document and one long document.
    """
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 4, (120, 40)) * (
        rng.random((120, 40)) < np.linspace(0.02, 0.9, 40)
    )
    counts[:, 1::4] = counts[:, ::4] * (rng.random((120, 10)) < 0.7)
    counts[:, -1] = counts[0] = 2
    return counts


def test_cross_products_across_multiple_tiles(spark, matrix, monkeypatch):
    monkeypatch.setattr(cooccurrence, "_CELLS_PER_SHARD", 500)
    monkeypatch.setattr(cooccurrence, "_PRODUCTS_PER_TILE", 2000)
    rows = [
        [(f"{term:02}", n) for term, n in enumerate(counts) if n][::-1]
        for counts in matrix.tolist()
    ]
    docs_df = spark.createDataFrame(
        list(enumerate(rows)), "doc int, cells array<struct<term: string, value: int>>"
    )
    products = np.triu(matrix.T @ matrix, 1)
    expected = [
        (f"{i:02}", f"{j:02}", products[i, j]) for i, j in np.argwhere(products)
    ]
    assert collect_sorted(cooccurrence.cross_products(docs_df, "doc")) == expected


@pytest.mark.parametrize("threshold", [0.1, 0.65])
def test_support_pruning_keeps_all_correlated_pairs(spark, matrix, threshold):
    rows = [
        np.repeat(np.arange(len(counts)), counts).astype(str).tolist()
        for counts in matrix
    ]
    docs_df = spark.createDataFrame(
        list(enumerate(rows)), "doc int, terms array<string>"
    )
    pairs = cooccurrence.correlated_terms(docs_df, "doc", 1, threshold).collect()
    actual = sorted(
        (sorted([int(pair.item1), int(pair.item2)]), pair.phi) for pair in pairs
    )
    correlations = np.triu(np.corrcoef(matrix[:, :-1].T > 0), 1)
    expected_pairs = np.argwhere(correlations > threshold).tolist()
    assert expected_pairs and actual == [
        (pair, pytest.approx(correlations[*pair])) for pair in expected_pairs
    ]


def test_prefix_filter_keeps_pairs_cooccurring_only_in_longest_documents(
    spark, either_size, monkeypatch
):
    monkeypatch.setattr(cooccurrence, "_COMMON_SHARE", 0.7)
    presence = np.arange(90) < np.arange(1, 91)[:, None]
    long_doc_terms = np.zeros((90, 6), bool)
    long_doc_terms[70:, :2] = long_doc_terms[:8, 0] = long_doc_terms[-1, 2:4] = (
        long_doc_terms[-2:, 4:]
    ) = True
    presence = np.hstack([presence[:, 1:], long_doc_terms])
    rows = [np.flatnonzero(row).astype(str).tolist() for row in presence]
    docs_df = spark.createDataFrame(
        list(enumerate(rows)), "doc int, terms array<string>"
    )
    pairs = cooccurrence.correlated_terms(docs_df, "doc", 1, 0.77).collect()
    actual = sorted(
        (sorted([int(pair.item1), int(pair.item2)]), pair.n_both) for pair in pairs
    )
    expected_pairs = np.argwhere(np.triu(np.corrcoef(presence.T), 1) > 0.77).tolist()
    assert all(pair in expected_pairs for pair in ([89, 90], [91, 92], [93, 94]))
    assert actual == [
        (pair, presence[:, pair].all(axis=1).sum()) for pair in expected_pairs
    ]


def test_bitmaps_count_shared_documents_across_blocks_and_stripes(
    spark, matrix, either_size, monkeypatch
):
    monkeypatch.setattr(postings, "_WORDS_PER_BLOCK", 2)
    monkeypatch.setattr(postings, "_PAIRS_PER_TILE", 300)
    # Document IDs fall in per-partition ranges, as with monotonically_increasing_id. Term 40 is in no document.
    doc_ids = np.arange(120) % 70 * 3 + (np.arange(120) // 70 << 33)
    presence = np.pad(matrix > 0, [(0, 0), (0, 1)])
    entries = [(int(doc_ids[row]), int(term)) for row, term in np.argwhere(presence)]
    pairs = [(i, j) for i in range(41) for j in range(41) if (i + 2 * j) % 3]
    actual_df = postings.count_shared_documents(
        spark.createDataFrame(pairs, "item1 long, item2 long"),
        spark.createDataFrame(entries, "document long, id long"),
    )
    shared_counts = presence.T.astype(int) @ presence
    assert collect_sorted(actual_df) == [
        (*pair, shared_counts[pair]) for pair in pairs if shared_counts[pair]
    ]


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark, either_size):
    chain = np.random.default_rng(1).permutation(300).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 1200)),
        (2000, 2000),
    ]
    with settings_changed(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        actual_df = graphs.connected_components(
            spark.createDataFrame(edges, "src int, dst int").repartition(16)
        )
        assert collect_sorted(actual_df) == [
            (vertex, vertex // 1000 * 1000) for vertex in sorted(set(np.ravel(edges)))
        ]


def make_points_df(spark, points):
    return spark.createDataFrame(
        list(enumerate(points.tolist())), "id long, point array<double>"
    )


def pairwise_distances(points, norm_order):
    distances = np.stack(
        [np.linalg.norm(points - point, norm_order, axis=1) for point in points]
    )
    np.fill_diagonal(distances, np.inf)
    return distances


def check_neighbor_lists(neighbors, distances, k):
    """Assert that neighbor lists are complete, sorted and report correct distances.

    Return the reported distances and the exact k-nearest-neighbor distances.
    """
    neighbors = neighbors.sort_values(["id", "place"])
    k = min(k, len(distances) - 1)
    assert list(neighbors.place) == list(range(1, k + 1)) * len(distances)
    assert not neighbors.duplicated(["id", "neighbor_id"]).any()
    assert np.allclose(
        neighbors.distance, distances[neighbors.id, neighbors.neighbor_id]
    )
    reported = neighbors.distance.to_numpy().reshape(len(distances), k)
    assert (np.diff(reported) >= 0).all()
    return reported, np.sort(distances)[:, :k]


@pytest.mark.parametrize("count", [1, 3, 900])
def test_exact_neighbors_with_duplicates_ties_and_outliers(spark, either_size, count):
    rng = np.random.default_rng(2)
    points = np.round(rng.standard_t(2, (count, 3)), 1)
    points[::3] = points[0]
    actual = nearest_neighbors(
        make_points_df(spark, points), 5, list(METRICS), block_size=16
    ).toPandas()
    for metric, norm_order in METRICS.items():
        assert np.allclose(
            *check_neighbor_lists(
                actual[actual.metric == metric],
                pairwise_distances(points, norm_order),
                5,
            )
        )


@pytest.mark.parametrize("shape", ["even", "clumped"])
def test_approximate_neighbor_distances_are_within_tolerance(spark, shape):
    points = np.random.default_rng(3).standard_normal((1500, 16)) + 10
    if shape == "clumped":
        points[::3] = points[0]
        points[1::3] = points[1] + points[1::3] / 1000
    actual = approximate_neighbors(
        make_points_df(spark, points), 5, block_size=64
    ).toPandas()
    reported, exact = check_neighbor_lists(actual, pairwise_distances(points, 2), 5)
    assert reported.sum() <= 1.05 * exact.sum()


def test_nearest_document_vectors(spark, data_dir):
    pdf = read_pandas(data_dir, "embeddings")
    index_by_id = {vec_id: i for i, vec_id in enumerate(pdf.vec_id)}
    actual = approx_nearest_vectors(spark, data_dir).toPandas()
    actual = actual.assign(
        id=actual.vec_id.map(index_by_id),
        neighbor_id=actual.neighbor_id.map(index_by_id),
    )
    reported, exact = check_neighbor_lists(
        actual, pairwise_distances(np.stack(pdf.embedding).astype(float), 2), 5
    )
    assert reported.sum() <= 1.05 * exact.sum()


def test_invalid_vectors_are_excluded(spark, odd_dir):
    actual = approx_nearest_vectors(spark, odd_dir).toPandas()
    assert (
        set(actual.vec_id) == set(actual.neighbor_id) == {6, 7, 8, 9}
        and len(actual) == 12
    )
