"""Test rankings, running sums, quantiles, splits and folds against reference computations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from corpuslake.operators.evaluation import best_cutoff, roc_curve, evaluate_scores
from corpuslake.operators.frequency import rank_first_k, top_k_per_group, top_with_ties
from corpuslake.operators.ordering import number_rows, quantiles, running_sums
from corpuslake.operators.sampling import (
    exact_sample,
    random_split,
    stratified_folds,
    stratified_split,
)
from tests.support import reference_auc, initial_plan, collect_sorted


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with a majority class, a null class and a third of the values tied."""
    return spark.range(1501).selectExpr(
        "id",
        "CASE WHEN id % 10 = 0 THEN 'rare' WHEN id % 10 > 1 THEN 'hot' END AS kind",
        "if(id % 3 = 0, 5, id * 7 % 101) AS value",
    )


def test_top_k_tie_handling(spark):
    df = spark.createDataFrame(
        [("a", 5, 1), ("b", 4, 1), ("c", 4, 1), ("d", 3, 1)],
        "word string, n int, doc int",
    )
    assert [row[0] for row in collect_sorted(top_with_ties(df, 2))] == ["a", "b", "c"]
    assert [row[-1] for row in collect_sorted(top_k_per_group(df, ["doc"], 2))] == [
        1,
        2,
        2,
    ]
    assert collect_sorted(rank_first_k(df, 2, -col("n"), "word")) == [
        ("a", 5, 1, 1),
        ("b", 4, 1, 2),
    ]


def test_top_k_per_group_applies_partial_limit_before_shuffle(rows):
    assert (
        "Partial"
        in initial_plan(top_k_per_group(rows, ["kind"], 3, "value")).split("Exchange")[
            1
        ]
    )


def test_running_sums_and_row_numbers(rows, either_size):
    actual = (
        running_sums(rows, ["id"], ["value"], ["kind"]).toPandas().sort_values("id")
    )
    groups = actual.groupby("kind", dropna=False).value
    assert list(actual.value_so_far) == list(groups.cumsum())
    assert list(actual.value_total) == list(groups.transform("sum"))
    assert list(
        number_rows(rows, ["value", "id"], "number")
        .toPandas()
        .sort_values(["value", "id"])
        .number
    ) == list(range(1, 1502))


@pytest.mark.parametrize(
    ("interpolate", "method"), [(True, "linear"), (False, "inverted_cdf")]
)
def test_quantiles_are_exact(rows, either_size, interpolate, method):
    pdf = rows.toPandas().fillna("")
    actual = quantiles(
        rows, "value", [0, 3, 25, 50, 99, 100], ["kind"], interpolate=interpolate
    ).collect()
    assert len(actual) == 18
    for kind, pct, value in actual:
        assert value == pytest.approx(
            np.percentile(pdf.value[pdf.kind == (kind or "")], pct, method=method)
        )


def test_auc_and_best_cutoff_match_brute_force(rows, either_size):
    scored_df = rows.selectExpr(
        "(id * 13 + value) % 7 < value / 25 AS actual", "double(value) AS score"
    )
    pdf = scored_df.toPandas()
    assert evaluate_scores(scored_df).first().auc == pytest.approx(
        reference_auc(pdf.actual, pdf.score)
    )
    youden = {
        cutoff: (pdf.score >= cutoff).groupby(pdf.actual).mean().diff().iloc[1]
        for cutoff in pdf.score.unique()
    }
    assert best_cutoff(roc_curve(scored_df), []).first().cutoff == max(
        youden, key=youden.get
    )


def test_stratified_split_is_exact_and_independent_of_partitioning(rows):
    split_df = stratified_split(rows, "id", "kind", 0.7)
    for _, group in split_df.toPandas().groupby("kind", dropna=False):
        assert (group.split == "train").sum() == math.ceil(len(group) * 7 / 10)
    assert collect_sorted(split_df) == collect_sorted(
        stratified_split(rows.orderBy(desc("id")).repartition(17), "id", "kind", 0.7)
    )
    assert collect_sorted(split_df) != collect_sorted(
        stratified_split(rows, "id", "kind", 0.7, seed=1)
    )


@pytest.mark.parametrize(
    ("size", "max_share", "expected"),
    [(100, 0.8, 100), (4000, 0.8, 1200), (10, 0.0001, 0), (2000, 1, 1501)],
)
def test_exact_sample_sizes(rows, size, max_share, expected):
    flagged_df = exact_sample(rows, "id", size, max_share)
    assert flagged_df.count() == 1501 and flagged_df.where("drawn").count() == expected
    assert collect_sorted(flagged_df) == collect_sorted(
        exact_sample(rows.repartition(17), "id", size, max_share)
    )


def test_random_split_proportions_match_weights(spark):
    counts_df = (
        spark.range(20_000)
        .groupBy(random_split("id", {"a": 0.7, "b": 0.15, "c": 0.15}))
        .count()
    )
    assert [count / 20_000 for _, count in collect_sorted(counts_df)] == pytest.approx(
        [0.7, 0.15, 0.15], abs=0.01
    )


def test_folds_are_balanced_and_repeats_are_independent(rows):
    folds = stratified_folds(rows, "id", "kind", folds=10, repeats=3).toPandas()
    for _, group in folds.groupby(["repeat_no", "kind"], dropna=False):
        sizes = group.fold.value_counts()
        assert (
            sorted(sizes.index) == list(range(1, 11)) and sizes.max() - sizes.min() <= 1
        )
    pivoted = folds.pivot(index="id", columns="repeat_no", values="fold")
    assert all(
        0.05 < (pivoted[i] == pivoted[j]).mean() < 0.15
        for i, j in [(1, 2), (1, 3), (2, 3)]
    )
    assert pivoted[pivoted[1] == 1][2].nunique() == 10
