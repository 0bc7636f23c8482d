"""Approximate counts from fixed-size mergeable sketches, for corpora with too many distinct terms to count exactly."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
)

# The error of a frequent-items sketch that tracks k items is at most 3.5 * 0.75 / k of the total.
_FREQUENT_ITEMS_ERROR = 2.625
_MERGE_FAN_IN = 256
# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14


def frequent_items(
    df: DataFrame, column: str, min_share: float, error: float
) -> DataFrame:
    """Return values with a relative frequency of at least ``min_share``, with ``n_estimate`` and the exact ``total``.

    The estimation error is at most ``error * total``, and no value with a share below ``min_share - 2 * error``
    is reported. Each task builds one sketch; sketches are merged in two levels.
    """
    if not 0 < 2 * error < min_share:
        raise ValueError("the error must be positive and below half of min_share")
    max_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / error)
    top_k = math.ceil(1 / (min_share - 2 * error))
    grouped = df.filter(isnotnull(column)).withColumn(
        "_part", expr(f"spark_partition_id() div {_MERGE_FAN_IN}")
    )
    partial_sketches = grouped.groupBy("_part").agg(
        expr(f"approx_top_k_accumulate(`{column}`, {max_tracked}) AS sketch"),
        expr("count(*) AS total"),
    )
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        expr("sum(total) AS total"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (`{column}`, n_estimate)",
        "total",
    )
    return estimates.filter(col("n_estimate") >= (min_share - error) * col("total"))


def cumulative_approx_distinct(
    df: DataFrame, column: str, period_col: str, by: str
) -> DataFrame:
    """Compute cumulative counts per group, up to and including each period: the exact non-null count ``n``
    and the approximate distinct count ``n_distinct``.

    The input is scanned once to build one HyperLogLog sketch per group and period.
    """
    sketches = df.groupBy(by, period_col).agg(
        count(column).alias("n"), hll_sketch_agg(column, _HLL_BITS).alias("sketch")
    )
    running_window = Window.partitionBy(by).orderBy(period_col)
    return sketches.select(
        by,
        period_col,
        F.sum("n").over(running_window).alias("n"),
        hll_sketch_estimate(hll_union_agg("sketch").over(running_window)).alias(
            "n_distinct"
        ),
    )
