"""Tests for early stopping, ensemble truncation and staged scoring of gradient-boosted trees."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from corpuslake.ml.classifiers import BoostingConfig, Classifier
from corpuslake.operators.sampling import random_split
from tests.support import initial_plan
from tests.test_fitting import X, Y, collect_scores, make_training_df


def test_stops_early_when_validation_loss_plateaus(spark):
    training_df = make_training_df(spark)
    config = BoostingConfig(200, depth=3, rate=0.5, stopping_share=0.25)
    early_stopped_model = config.fit(training_df)
    is_validation = (
        random_split("id", {"held_back": 0.25, "learned": 0.75}) == "held_back"
    )
    larger_model = replace(
        config, rounds=early_stopped_model.n_trees + 1, stopping_share=0
    ).fit(training_df.where(~is_validation))
    staged_pdf = larger_model.scores_by_size(
        training_df.where(is_validation)
    ).toPandas()
    losses = (
        np.logaddexp(0, -2 * staged_pdf.score * (2 * staged_pdf.actual - 1))
        .groupby(staged_pdf.trees)
        .mean()
        .to_numpy()
    )
    relative_gains = -np.diff(losses) / losses[1:]
    assert (
        1 < early_stopped_model.n_trees < 50
        and relative_gains[-1] < relative_gains[:-1].min()
    )
    truncated_model = larger_model.after_rounds(early_stopped_model.n_trees)
    assert np.array_equal(
        collect_scores(early_stopped_model.with_margin(training_df)),
        collect_scores(truncated_model.with_margin(training_df)),
    )


def test_fits_at_most_one_tree_when_too_few_rows_for_validation(spark):
    config = BoostingConfig(200, depth=3, rate=0.5, stopping_share=0.2)
    assert [
        config.fit(make_training_df(spark, X[:n_rows], Y[:n_rows])).n_trees
        for n_rows in (0, 1)
    ] == [0, 1]


def test_reloaded_truncated_model_matches_fit_with_fewer_rounds(spark, store):
    training_df = make_training_df(spark)
    config = BoostingConfig(7, 2, 0.3, feature_share=0.7, row_share=0.7, balanced=True)
    config.fit(training_df).after_rounds(3).save(store, "trees")
    loaded = Classifier.load(store, "trees")
    expected = replace(config, rounds=3).fit(training_df)
    assert (loaded.n_trees, loaded.model.getMaxIter(), loaded.model.getMaxDepth()) == (
        3,
        3,
        2,
    )
    assert loaded.model.featureImportances == expected.model.featureImportances
    assert np.array_equal(
        collect_scores(loaded.with_probability(training_df)),
        collect_scores(expected.with_probability(training_df)),
    )


def test_staged_scores_for_unbalanced_trees_are_computed_in_one_pass(spark):
    training_df = make_training_df(spark)
    model = BoostingConfig(6, 8, 0.3, row_share=0.5).fit(training_df)
    staged_df = model.scores_by_size(
        training_df.withColumns({"scores": lit("own"), "pos": lit("own")})
    )
    assert initial_plan(staged_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in initial_plan(staged_df)
    assert staged_df.count() == 6 * len(Y) and set(
        staged_df.select("scores", "pos").first()
    ) == {"own"}
    for n_trees in range(1, 7):
        expected = collect_scores(model.after_rounds(n_trees).with_margin(training_df))
        assert collect_scores(
            staged_df.where(col("trees") == n_trees)
        ) == pytest.approx(expected)


def pow10_first_coordinate(points):
    return 10.0 ** points[:, 0]
