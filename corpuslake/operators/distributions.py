"""Kernel density estimates and correlation matrices for exploratory charts."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, regr_count
from pyspark.sql.types import NumericType

from corpuslake.functions.statistics import pearson
from corpuslake.operators.frequency import count_by
from corpuslake.operators.joins import lookup_join
from corpuslake.operators.ordering import quantiles
from corpuslake.runtime import materialize


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def kernel_density(
    df: DataFrame,
    column: str,
    by: str,
    points: int = 512,
    span: tuple[float, float] | None = None,
) -> DataFrame:
    """Estimate each group's Gaussian kernel ``density`` at ``points`` evenly spaced values ``x``.

    The bandwidth follows Silverman's rule, ``0.9 * min(sd, IQR / 1.34) * n^(-1/5)``, using sd alone if
    the IQR is 0. The grid covers ``span``, or the group's range padded by three bandwidths on each side.
    Constant groups are omitted. Values are pre-aggregated into counts, so the cost after the initial
    scan scales with the number of distinct values.
    """
    counts = materialize(
        count_by(
            df.filter(isnotnull(column)), by, col(column).cast("double").alias("value")
        )
    )
    quartiles = quantiles(counts, "value", (25, 75), [by], weight="n")
    quartile_stats = quartiles.groupBy(by).agg(
        expr("max(value) - min(value) AS iqr"), expr("avg(value) AS middle")
    )
    # Center the values before summing squares to avoid catastrophic cancellation.
    centered = lookup_join(counts, materialize(quartile_stats), by).withColumn(
        "off", expr("value - middle")
    )
    group_stats = centered.groupBy(by, "iqr").agg(
        expr("sum(n) AS size"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
        expr(
            "sqrt(try_divide(sum(n * off * off) - pow(sum(n * off), 2) / sum(n), sum(n) - 1)) AS sd"
        ),
    )
    bandwidth = expr(
        "0.9D * if(iqr > 0, least(sd, iqr / 1.34D), sd) * pow(size, -0.2D)"
    )
    start, end = (
        map(lit, span)
        if span
        else (col("low") - 3 * bandwidth, col("high") + 3 * bandwidth)
    )
    kernel_params = group_stats.filter("low < high").select(
        by,
        "size",
        bandwidth.alias("bandwidth"),
        start.alias("start"),
        ((end - start) / (points - 1)).alias("step"),
    )

    grid = lookup_join(counts, materialize(kernel_params), by).withColumn(
        "i", expr(f"explode(sequence(0, {points - 1}))")
    )
    contribution = expr(
        f"n * exp(-0.5D * pow((x - value) / bandwidth, 2)) / (size * bandwidth * {math.sqrt(math.tau)}D)"
    )
    return (
        grid.withColumn("x", expr("start + i * step"))
        .groupBy(by, "x")
        .agg(F.sum(contribution).alias("density"))
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute Pearson's ``r`` for each ordered pair (``feature1``, ``feature2``) of columns, numeric ones by default.

    Each pair uses the ``n`` rows where both columns are non-null; ``r`` is null if either is constant on those rows.
    All pairs are computed in a single aggregation.
    """
    names = list(columns or numeric_columns(df))
    # An all-null row doesn't affect the statistics, but ensures every pair is returned even for empty input.
    padded = df.select(names).unionByName(
        df.sparkSession.range(1).select(), allowMissingColumns=True
    )
    pair_structs = ", ".join(
        f"named_struct('item1', '{x_col}', 'item2', '{y_col}', 'x', double(`{x_col}`), 'y', double(`{y_col}`))"
        for x_col, y_col in combinations_with_replacement(names, 2)
    )
    upper_triangle = (
        padded.selectExpr(f"inline(array({pair_structs}))")
        .groupBy("item1", "item2")
        .agg(regr_count("x", "y").alias("n"), pearson("x", "y").alias("r"))
    )
    both_orderings = "inline(array_distinct(array(struct(item1, item2), struct(item2 AS item1, item1 AS item2))))"
    return upper_triangle.selectExpr(
        f"{both_orderings} AS (feature1, feature2)", "n", "r"
    )
