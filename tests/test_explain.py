"""Test model explanations using models with known behavior."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql.functions import expr

from corpuslake.ml.explain import Explainer
from corpuslake.ml.tabular import fit_encoder
from tests.support import collect_sorted


@pytest.fixture
def explainer(spark):
    df = spark.range(600).selectExpr(
        "id",
        "int(id % 6) AS x",
        "decode(id % 5, 0, 'high', 1, NULL, 'low') AS kind",
        "int(id % 7) AS unused",
        "int(id % 6 > 2) AS label",
    )
    probability = expr("x / 10 + if(kind <=> 'high', 0.25D, 0D)")
    return Explainer(
        lambda frame: frame.withColumn("p_sum", probability),
        ["sum"],
        df,
        "id",
        ["x", "kind", "unused"],
    )


def test_only_used_predictors_have_importance(explainer):
    actual = explainer.permutation_importance().toPandas().set_index("predictor")
    assert (
        actual.importance["unused"] == pytest.approx(0, abs=1e-12)
        and actual.importance["x"] > 0.1
    )
    assert actual.base_loss.nunique() == 1


def test_partial_dependence_matches_model_slope(explainer):
    actual = collect_sorted(
        explainer.partial_dependence(explainer.rows, ["x"], [0, 50, 100])
    )
    assert [row[2:] for row in actual] == [
        (0, 0, pytest.approx(0.05)),
        (50, 2, pytest.approx(0.25)),
        (100, 5, pytest.approx(0.55)),
    ]


def test_level_response_applies_each_level_to_all_rows(explainer):
    actual = collect_sorted(explainer.level_response(explainer.rows, "kind"))
    assert actual == [
        ("sum", "high", pytest.approx(0.5), 1),
        ("sum", "low", pytest.approx(0.25), 2),
    ]


def test_breakdown_supports_null_predictor_values(explainer):
    actual = (
        explainer.breakdown({"x": 5, "kind": None, "unused": 1})
        .toPandas()
        .sort_values("step")
    )
    assert list(actual.predictor) == ["baseline", "x", "kind", "unused"]
    assert list(actual.contribution) == pytest.approx([0.3, 0.25, -0.05, 0])
    assert list(actual.prediction) == pytest.approx([0.5] * 4)


def test_encoder_handles_nulls_and_unseen_levels(spark):
    schema = "x int, kind string"
    encoder = fit_encoder(
        spark.createDataFrame([(1, ""), (3, "b"), (None, None)], schema), ["x", "kind"]
    )
    encoded_df = encoder.transform(
        spark.createDataFrame([(None, "new"), (7, "b"), (8, None)], schema)
    )
    assert [list(row.features) for row in encoded_df.collect()] == [
        [2, 0, 0, 0],
        [7, 0, 1, 0],
        [8, 0, 0, 1],
    ]


def test_encoder_assigns_distinct_indices_to_300_levels(spark):
    df = spark.range(3000).selectExpr("string(id % 300) AS kind")
    vectors = [
        row.features for row in fit_encoder(df, ["kind"]).transform(df).collect()
    ]
    assert {tuple(vector.indices) for vector in vectors} == set(zip(range(300)))
