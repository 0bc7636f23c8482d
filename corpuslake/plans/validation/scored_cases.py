"""Validate predicted probabilities from an external scoring tool.

Each model is evaluated on the cases whose label is exactly ``yes`` or ``no`` and whose probability
is in [0, 1]. Cases are deduplicated by ``case_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from corpuslake.functions.values import yes_no
from corpuslake.operators.evaluation import (
    best_cutoff,
    confusion,
    count_votes,
    roc_curve,
    evaluate_scores,
)
from corpuslake.operators.joins import lookup_join
from corpuslake.operators.ordering import quantiles
from corpuslake.runtime import materialize, small_table
from corpuslake.sources.store import Store
from corpuslake.sources.tables import read_table

MODELS = ("svm", "boost", "bayes", "logit")


def _load_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated cases, converting ``actual`` to a boolean and invalid probabilities to null."""
    return (
        read_table(spark, data_dir, "scored_cases")
        .selectExpr(
            "case_id",
            "decode(actual, 'yes', true, 'no', false) AS actual",
            *(
                f"CASE WHEN p_{model} BETWEEN 0 AND 1 THEN p_{model} END AS {model}"
                for model in MODELS
            ),
        )
        .dropDuplicates(["case_id"])
    )


def _scores(cases: DataFrame) -> DataFrame:
    return cases.unpivot(["case_id", "actual"], list(MODELS), "model", "score")


def _model_names_df(spark: SparkSession) -> DataFrame:
    return small_table(spark, [(model,) for model in MODELS], "model string")


def confusion_metrics(
    spark: SparkSession, data_dir: str, *, cutoff: float = 0.5
) -> DataFrame:
    """Compute each model's confusion matrix and derived metrics, treating scores above ``cutoff`` as positive."""
    predictions = _scores(_load_cases(spark, data_dir)).withColumn(
        "predicted", col("score") > cutoff
    )
    # Null placeholder rows keep models with no cases in the output without affecting the counts.
    return confusion(
        predictions.unionByName(_model_names_df(spark), allowMissingColumns=True),
        ["model"],
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, with counts of evaluated and skipped cases."""
    cases = materialize(_load_cases(spark, data_dir))
    metrics = _model_names_df(spark).join(
        evaluate_scores(_scores(cases), ["model"]), "model", "left"
    )
    n_skipped = expr(f"{cases.count()} - n_yes - n_no AS n_skipped")
    return metrics.fillna(0, ["n_yes", "n_no"]).select(
        "model", "n_yes", "n_no", n_skipped, "auc"
    )


def youden_cutoff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the cutoff that maximizes Youden's index for each model, with its confusion matrix.

    Writes ``roc_curves`` and ``labels`` (each model's prediction for each case at that cutoff).
    """
    store = Store.for_job(spark, out_dir, "youden_cutoff")
    scores = _scores(_load_cases(spark, data_dir))
    cutoffs = materialize(
        best_cutoff(store.write("roc_curves", roc_curve(scores, ["model"])), ["model"])
    )
    with_cutoff = lookup_join(scores, cutoffs.select("model", "cutoff"), "model")
    store.write(
        "labels",
        with_cutoff.select(
            "model", "case_id", "score", yes_no(expr("score >= cutoff")).alias("label")
        ),
    )
    return cutoffs


def majority_vote(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, needed: int = 3
) -> DataFrame:
    """Label each case by vote: ``yes`` if at least ``needed`` of the four models predict positive.

    Writes the ensemble's ``confusion`` matrix and metrics.
    """
    store = Store.for_job(spark, out_dir, "majority_vote")
    n_yes = count_votes(col(model) > 0.5 for model in MODELS).alias("n_yes")
    votes = (
        _load_cases(spark, data_dir)
        .select("case_id", "actual", n_yes)
        .withColumn("predicted", col("n_yes") >= needed)
    )
    store.write("confusion", confusion(votes))
    return votes.select(
        "case_id",
        "n_yes",
        yes_no(col("predicted")).alias("vote"),
        expr("predicted = actual AS correct"),
    )


def residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact deciles of each model's absolute residuals."""
    residuals = _scores(_load_cases(spark, data_dir)).withColumn(
        "residual", expr("abs(int(actual) - score)")
    )
    return quantiles(residuals, "residual", range(0, 101, 10), ["model"])
