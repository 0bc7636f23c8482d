"""Counts, proportions, top-k selection and histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    floor,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
)

from corpuslake.functions.values import ColumnOrName
from corpuslake.runtime import materialize


def count_by(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Return the row count ``n`` for each combination of ``keys``."""
    return df.groupBy(*keys).agg(expr("count(*) AS n"))


def grand_total(df: DataFrame, column: str = "n") -> Column:
    """Return the sum of a column as a scalar subquery, usable in any other DataFrame."""
    return df.agg(F.sum(column)).scalar()


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery, usable in any other DataFrame."""
    return df.selectExpr("count(*)").scalar()


def top_with_ties(df: DataFrame, k: int, weight: str = "n") -> DataFrame:
    """Return the top ``k`` rows by ``weight``, including ties.

    Only the k-th weight is computed on a single partition, so this scales to any number of ties.
    """
    kth_weight = (
        df.select(weight).orderBy(desc(weight)).limit(k).agg(F.min(weight)).scalar()
    )
    return df.filter(col(weight) >= kth_weight)


def top_k_per_group(
    df: DataFrame, by: Sequence[str], k: int, weight: ColumnOrName = "n"
) -> DataFrame:
    """Return the top ``k`` rows per group by ``weight``, including ties, with their rank in ``place``.

    Spark applies the limit within each partition before the shuffle, so large groups don't cause skew.
    """
    rank = F.rank().over(Window.partitionBy(*by).orderBy(desc(weight)))
    return df.withColumn("place", rank).filter(col("place") <= k)


def rank_first_k(df: DataFrame, k: int, *order_by: ColumnOrName) -> DataFrame:
    """Return the first ``k`` rows in ascending ``order_by`` order, with their 1-based rank in ``place``."""
    keyed = df.select(struct(*order_by).alias("key"), struct(*df.columns).alias("row"))
    first_k = (
        keyed.orderBy("key")
        .limit(k)
        .agg(sort_array(collect_list(struct("key", "row"))).alias("all"))
    )
    return first_k.select(posexplode("all")).selectExpr("col.row.*", "pos + 1 AS place")


def log_histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Count positive values in ``bins`` bins of equal width on a log scale.

    Returns one row per non-empty ``bin`` (1-based) with ``n``, ``min_value`` and ``max_value``.
    """
    value_counts = materialize(count_by(df, col(column).cast("double").alias("value")))
    with_range = value_counts.withColumn(
        "span",
        value_counts.selectExpr(
            "struct(min(value) AS low, max(value) AS high)"
        ).scalar(),
    )
    # The epsilon prevents a value exactly on a bin edge from being rounded into the lower bin.
    position = expr(
        f"try_divide({bins} * ln(value / span.low), ln(span.high / span.low)) + 1e-9"
    )
    bin_number = least(lit(bins), 1 + coalesce(floor(position), lit(0)))
    return with_range.groupBy(bin_number.cast("int").alias("bin")).agg(
        F.sum("n").alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
