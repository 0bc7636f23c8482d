"""Exact evaluation metrics for binary classifiers.

Input rows have a boolean ``actual`` and either a boolean ``predicted`` or a numeric ``score``. The
``by`` columns group rows by model, configuration or fold, so a single job evaluates all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from corpuslake.operators.ordering import running_sums

_CONFUSION_CONDITIONS = {
    "tp": "actual AND predicted",
    "fp": "NOT actual AND predicted",
    "fn": "actual AND NOT predicted",
    "tn": "NOT actual AND NOT predicted",
}
_METRIC_EXPRESSIONS = {
    "accuracy": "try_divide(tp + tn, tp + fp + fn + tn)",
    "sensitivity": "try_divide(tp, tp + fn)",
    "specificity": "try_divide(tn, tn + fp)",
    "ppv": "try_divide(tp, tp + fp)",
    "kappa": (
        "try_divide(2 * (double(tp) * tn - double(fn) * fp), "
        "double(tp + fp) * (fp + tn) + double(tp + fn) * (fn + tn))"
    ),
    "label_auc": "(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2",
}


def confusion(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix (``tp``, ``fp``, ``fn``, ``tn``) and its derived metrics.

    The metrics are ``accuracy``, ``sensitivity``, ``specificity``, ``ppv``, Cohen's ``kappa`` and
    ``label_auc``, each null on division by zero. Rows with a null label or prediction are ignored.
    """
    counts = df.groupBy(*by).agg(
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in _CONFUSION_CONDITIONS.items()
        )
    )
    return counts.withColumns(
        {name: expr(formula) for name, formula in _METRIC_EXPRESSIONS.items()}
    )


def _cumulative_class_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    valid_df = df.filter("actual IS NOT NULL AND score IS NOT NULL")
    counts = valid_df.groupBy(*by, "score").agg(
        expr("count_if(actual) AS yes"), expr("count_if(NOT actual) AS no")
    )
    return running_sums(counts, ["score"], ["yes", "no"], by)


def evaluate_scores(
    df: DataFrame, by: Sequence[str] = (), cutoff: float = 0.0
) -> DataFrame:
    """Compute ``n_yes``, ``n_no``, ``auc``, and ``accuracy``, ``sensitivity`` and ``specificity`` for ``score > cutoff``.

    ``auc`` is the fraction of positive/negative pairs where the positive scores higher, with ties counting half.
    It is computed from the ranks of the distinct scores, without binning, and is null if either class is empty.
    """
    above_cutoff = col("score") > cutoff
    confusion_cells = {
        "tp": (above_cutoff, "yes"),
        "fp": (above_cutoff, "no"),
        "fn": (~above_cutoff, "yes"),
        "tn": (~above_cutoff, "no"),
    }
    totals = (
        _cumulative_class_counts(df, by)
        .groupBy(*by)
        .agg(
            expr(
                "try_divide(sum(yes * (no_so_far - no / 2D)), double(sum(yes)) * sum(no)) AS auc"
            ),
            *(
                F.sum(when(condition, col(count_col)).otherwise(0)).alias(name)
                for name, (condition, count_col) in confusion_cells.items()
            ),
        )
    )
    metrics = (
        expr(_METRIC_EXPRESSIONS[name]).alias(name)
        for name in ("accuracy", "sensitivity", "specificity")
    )
    return totals.select(
        *by, expr("tp + fn AS n_yes"), expr("fp + tn AS n_no"), "auc", *metrics
    )


def roc_curve(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, ``tpr`` and ``fpr`` at each distinct score, predicting positive if ``score >= cutoff``."""
    counts = _cumulative_class_counts(df, by).selectExpr(
        *by,
        "score AS cutoff",
        "yes_total - yes_so_far + yes AS tp",
        "no_total - no_so_far + no AS fp",
        "yes_so_far - yes AS fn",
        "no_so_far - no AS tn",
    )
    return counts.selectExpr(
        "*", "try_divide(tp, tp + fn) AS tpr", "try_divide(fp, fp + tn) AS fpr"
    )


def best_cutoff(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the point on each :func:`roc_curve` that maximizes ``youden = tpr - fpr``, breaking ties by highest cutoff.

    Points are compared as exact fractions. Groups missing either class are omitted.
    """
    numerator = "CAST(tp AS DECIMAL(18, 0)) * (fp + tn) - CAST(fp AS DECIMAL(18, 0)) * (tp + fn)"
    point = expr(
        f"struct({numerator} AS numerator, cutoff, tpr - fpr AS youden, tp, fp, fn, tn)"
    )
    best = (
        curve.filter("tp + fn > 0 AND fp + tn > 0")
        .groupBy(*by)
        .agg(F.max(point).alias("best"))
    )
    return best.select(*by, "best.*").drop("numerator")


def count_votes(votes: Iterable[Column]) -> Column:
    """Count the conditions that are true, treating null as false."""
    return sum(when(vote, 1).otherwise(0) for vote in votes)
