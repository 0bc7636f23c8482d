"""Test model fitting, cross-validation and tuning."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from corpuslake.functions.arrays import to_lists
from corpuslake.ml.classifiers import (
    BoostingConfig,
    Classifier,
    fit_forest,
    fit_logistic,
    fit_svm,
    repartition_for_training,
)
from corpuslake.ml.kmeans import fit_centers

RNG = np.random.default_rng(0)
# Four small count features and a constant. The label depends on the first two and the interaction of the next two.
X = np.column_stack([RNG.integers(0, 6, (1200, 4)), np.full(1200, 3)]).astype(float)
Y = (
    X[:, 0] - X[:, 1] + 3 * ((X[:, 2] > 2) ^ (X[:, 3] > 2)) + RNG.logistic(size=1200)
    > 3
)


def make_training_df(spark, features=X, labels=Y):
    columns = {
        "id": np.arange(len(labels)),
        "features": to_lists(features),
        "actual": labels,
    }
    df = spark.createDataFrame(pa.table(columns))
    return repartition_for_training(df, "id", features.shape[1])


def predict_log_odds(model, features=X, member=0):
    return model.margins(to_lists(features), np.full((len(features), 1), member))[
        :, 0, 0
    ]


def collect_scores(df):
    return df.toPandas().sort_values("id").score.to_numpy()


def test_fit_is_independent_of_input_partitioning(spark, store):
    df = make_training_df(spark, X + RNG.normal(size=X.shape))
    config = BoostingConfig(4, 3, 0.3, feature_share=0.7, row_share=0.6)
    model_a, model_b = (
        config.fit(repartition_for_training(df.repartition(n), "id", 8000))
        for n in (2, 7)
    )
    model_b.save(store, "trees")
    loaded = Classifier.load(store, "trees")
    assert np.array_equal(
        collect_scores(model_a.with_margin(df)), collect_scores(loaded.with_margin(df))
    )


def test_staged_scores_match_smaller_ensembles(spark):
    df = make_training_df(spark)
    boosted = BoostingConfig(27, 1, 0.3).fit(df)
    forest = fit_forest(df, 4)
    staged_df = boosted.scores_by_size(df)
    assert collect_scores(staged_df.where("trees = 27")) == pytest.approx(
        collect_scores(boosted.with_margin(df))
    )
    small_model = BoostingConfig(3, 1, 0.3).fit(df)
    assert collect_scores(staged_df.where("trees = 3")) == pytest.approx(
        collect_scores(small_model.with_margin(df))
    )
    votes = collect_scores(forest.scores_by_size(df).where("trees = 4"))
    assert votes / 4 == pytest.approx(collect_scores(forest.with_probability(df)))


def test_balanced_boosting_weights_classes_equally(spark):
    df = make_training_df(spark)
    model = BoostingConfig(1, 2, 0.5, balanced=True).fit(df)
    margins = collect_scores(model.with_margin(df))
    assert margins[Y].mean() == pytest.approx(-margins[~Y].mean())
    assert collect_scores(model.with_probability(df)) == pytest.approx(
        1 / (1 + np.exp(-2 * margins))
    )


def test_logistic_regression_is_unregularized_and_reports_non_convergence(spark, store):
    df = make_training_df(spark)
    model = fit_logistic(df)
    assert (collect_scores(model.with_probability(df)) - Y) @ X / len(
        Y
    ) == pytest.approx(0, abs=1e-4)
    fit_logistic(df, max_iterations=2).save(store, "hasty")
    assert model.converged and not Classifier.load(store, "hasty").converged


def test_logistic_regression_handles_duplicate_features_and_separable_classes(spark):
    df = make_training_df(
        spark, np.column_stack([X[:, 0], X[:, 0], 1e6 * X[:, 1]]), X[:, 0] > 2
    )
    assert (
        (collect_scores(fit_logistic(df).with_margin(df)) > 0) == (X[:, 0] > 2)
    ).all()


def test_svm_cost_scales_total_hinge_loss(spark):
    def objective(model):
        hinge = np.maximum(
            0, 1 - (2 * Y - 1) * (X @ model.coefficients + model.intercept)
        )
        return (
            0.002 * hinge.sum()
            + ((model.coefficients * X.std(axis=0, ddof=1)).toArray() ** 2).sum() / 2
        )

    lower, matching, higher = (
        objective(fit_svm(make_training_df(spark), cost).model)
        for cost in (0.001, 0.002, 0.004)
    )
    assert matching < min(lower, higher)


def test_kmeans_weights_duplicates_and_finds_optimal_centers(spark):
    points = [[0.0, 0.0]] * 90 + [[0.0, 1.0]] * 10 + [[9.0, 0.0], [9.0, 1.0]]
    centers = fit_centers(
        spark.createDataFrame([(point,) for point in points], "point array<double>"),
        2,
        starts=25,
    )
    assert np.allclose(sorted(centers.tolist()), [[0, 0.1], [9, 0.5]])


def test_kmeans_raises_on_non_convergence(spark):
    with pytest.raises(RuntimeError, match="not settled"):
        fit_centers(
            make_training_df(spark).selectExpr("features AS point"),
            5,
            starts=1,
            max_iterations=1,
        )
