"""Running sums, row numbers and exact quantiles over groups too large for one task.

A plain window sorts each group in a single task. These operators range-partition the rows instead:
each range is summed independently, and only the range totals are combined per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from corpuslake.functions.values import constant
from corpuslake.operators.frequency import count_by
from corpuslake.operators.joins import shuffle_partitions
from corpuslake.runtime import materialize


def _range_partitioned_sums(
    partitioned: DataFrame,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    # Wrap the grouping columns in a struct to make the join key null-safe.
    partitioned = partitioned.withColumn("_group", struct(lit(0), *by))
    range_totals = partitioned.groupBy("_group", "_range").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    group_window = Window.partitionBy("_group")
    offsets = range_totals.select(
        "_group",
        "_range",
        *(
            (F.sum(name).over(group_window.orderBy("_range")) - col(name)).alias(
                f"{name}_so_far"
            )
            for name in value_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in value_cols),
    )
    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(running_window)
        for name in value_cols
    }
    return (
        partitioned.join(offsets, ["_group", "_range"], "left")
        .withColumns(running_cols)
        .drop("_group", "_range")
    )


def running_sums(
    df: DataFrame,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<value>_so_far``, the inclusive running sum by ascending ``order_cols``, and ``<value>_total``."""
    # Range boundaries are sampled, so materialize to give both downstream branches the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*by, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    return _range_partitioned_sums(partitioned, order_cols, value_cols, by)


def number_rows(df: DataFrame, order_cols: Sequence[str], output_col: str) -> DataFrame:
    """Add consecutive 1-based row numbers as ``output_col``, in ascending order of ``order_cols``.

    One distributed sort numbers the rows of each partition; only each partition's first id and size are collected.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    partitioned = materialize(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns(position_cols)
    )
    offsets, n_preceding = {}, 0
    for partition_id, first_id, size in sorted(
        partitioned.groupBy("_range").agg(F.min("_place"), count("*")).collect()
    ):
        offsets[partition_id] = n_preceding + 1 - first_id
        n_preceding += size
    offset_array = constant(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ],
        "array<bigint>",
    )
    return partitioned.select(
        *df.columns, (col("_place") + offset_array[col("_range")]).alias(output_col)
    )


def random_ranks(
    df: DataFrame, key_cols: Sequence[str], seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank``, each row's 1-based position in a random ordering of its group, and ``group_size``.

    Rows are ordered by a hash of the seed, the group and the unique key ``key_cols``, so the result is
    independent of partitioning and deterministic across task retries.
    """
    range_bits = (4 * shuffle_partitions(df.sparkSession)).bit_length()
    row_hash = xxhash64(lit(seed), *by, *key_cols)
    partitioned = df.withColumns(
        {
            "_one": lit(1),
            "_draw": row_hash,
            "_range": shiftright(row_hash, 64 - range_bits),
        }
    )
    ranked = _range_partitioned_sums(partitioned, ["_draw", *key_cols], ["_one"], by)
    return ranked.select(
        *df.columns, expr("_one_so_far AS rank"), expr("_one_total AS group_size")
    )


def quantiles(
    df: DataFrame,
    column: str,
    percentiles: Sequence[int],
    by: Sequence[str] = (),
    *,
    weight: str | None = None,
    interpolate: bool = True,
) -> DataFrame:
    """Compute exact quantiles of the non-null values of ``column``, with one row per group and ``pct``.

    For ``n`` sorted values, the quantile is at position ``1 + (n - 1) * pct / 100``, linearly interpolated
    if needed. Without ``interpolate``, it is the smallest value with at least ``pct`` percent of values at or
    below it (nearest rank). ``weight`` names an optional column of frequency weights.
    """
    non_null = df.filter(isnotnull(column)).withColumnRenamed(column, "_value")
    if weight is None:
        counts = count_by(non_null, *by, "_value")
    else:
        counts = non_null.groupBy(*by, "_value").agg(F.sum(weight).alias("n"))
    cumulative_counts = running_sums(counts, ["_value"], ["n"], by)

    if interpolate:
        lower = "1 + ((n_total - 1) * pct) div 100"
        upper = "1 + ((n_total - 1) * pct + 99) div 100"
    else:
        lower = upper = "greatest(1, (n_total * pct + 99) div 100)"
    candidates = cumulative_counts.withColumn(
        "pct", explode(constant(list(percentiles), "array<int>"))
    )
    endpoints = candidates.filter(f"{lower} <= n_so_far AND {upper} > n_so_far - n")

    interpolated = "min(_value) + (max(_value) - min(_value)) * ((max(n_total) - 1) * pct % 100 / 100D)"
    return endpoints.groupBy(*by, "pct").agg(
        expr(interpolated if interpolate else "min(_value)").alias(column)
    )
