"""Test message classifiers, searches and clustering, evaluating models on held-out rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from corpuslake.plans import messages
from corpuslake.plans.statements import load_sql
from tests.support import reference_auc, read_pandas, run_sql

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def kept(data_dir):
    features = run_sql(load_sql(messages.sms_text_features), data_dir).to_pandas()
    return features[features.origin == "train"].set_index("message_id").sort_index()


@pytest.fixture(scope="module")
def n_labeled(kept):
    return kept.target.isin(["yes", "no"]).sum()


@pytest.fixture(scope="module")
def points(kept):
    log_counts = np.log1p(
        kept[["n_chars", "n_words", "n_caps", "n_puncts", "n_nonascii"]]
    )
    return ((log_counts - log_counts.mean()) / log_counts.std()).to_numpy()


def check_scoring(actual, store, data_dir, n_labeled, min_auc):
    train = actual[actual.origin == "train"]
    assert (
        len(train) == n_labeled
        and min_auc <= reference_auc(train.target == "yes", train.p_yes) < 1
    )
    predictions = store.read("predictions").toPandas()
    assert (
        len(predictions)
        == len(actual) - len(train)
        == len(read_pandas(data_dir, "sms_score"))
    )
    assert (
        predictions.groupby("message").p_yes.nunique() == 1
    ).all() and actual.p_yes.between(0, 1).all()


def check_split(actual):
    assert all(
        (group.split == "train").sum() == math.ceil(len(group) * 7 / 10)
        for _, group in actual.groupby("target")
    )
    return actual[actual.split == "test"]


def check_search(actual, store, n_candidates, n_folds):
    assert (
        len(actual) == n_candidates
        and store.read("fold_results").count() == n_candidates * n_folds
    )
    (best,) = actual[actual.best].itertuples()
    assert (
        best.auc == actual.auc.max() >= 0.85 and actual.auc.nunique() > n_candidates / 2
    )
    return best


def test_nearest_neighbors(spark, data_dir, points):
    actual = (
        messages.sms_nearest_neighbors(spark, data_dir)
        .toPandas()
        .sort_values(["message_id", "place"])
    )
    for metric, norm_order in (("euclidean", 2), ("manhattan", 1)):
        expected = [
            np.sort(np.linalg.norm(points - point, norm_order, axis=1))[1:6]
            for point in points
        ]
        assert np.allclose(actual.distance[actual.metric == metric], np.ravel(expected))


def reference_kmeans_inertia(points, rng):
    centers = rng.choice(np.unique(points, axis=0), 2, replace=False)
    for _ in range(100):
        sq_distances = ((points[:, None] - centers) ** 2).sum(axis=2)
        centers = np.array(
            [
                points[sq_distances.argmin(axis=1) == cluster].mean(axis=0)
                for cluster in range(2)
            ]
        )
    return sq_distances.min(axis=1).sum()


def test_kmeans(spark, data_dir, store, points):
    actual = (
        messages.sms_kmeans(spark, data_dir, store.root)
        .toPandas()
        .sort_values("message_id")
    )
    centers = np.array(
        [points[actual.cluster == cluster].mean(axis=0) for cluster in (1, 2)]
    )
    assert actual.cluster.iloc[0] == 1 and np.allclose(
        actual.distance, np.linalg.norm(points[:, None] - centers, axis=2).min(axis=1)
    )
    inertia = (actual.distance**2).sum()
    rng = np.random.default_rng(0)
    assert inertia <= 1.001 * min(
        reference_kmeans_inertia(points, rng) for _ in range(25)
    )
    assert store.read("clusters").toPandas().sum_of_squares.sum() == pytest.approx(
        inertia
    )
