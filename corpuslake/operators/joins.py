"""Lookup joins that handle tables too large to broadcast and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from corpuslake.runtime import materialize

BROADCAST_LIMIT_SETTING = "spark.corpuslake.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20
_ROW_OVERHEAD = 32
_STREAM_SALT_BUCKETS = 32


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum uncompressed size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _size_estimate_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        return f"8L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _size_estimate_sql(f"{expr}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if not isinstance(data_type, ArrayType):
        return "8L"
    if isinstance(data_type.elementType, NumericType):
        return f"16L + 8L * coalesce(array_size({expr}), 0)"
    return f"16L + coalesce(aggregate({expr}, 0L, (size, item) -> size + {_size_estimate_sql('item', data_type.elementType)}), 0)"


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Scan ``df`` and return whether its estimated size is within ``max_bytes`` (default: the broadcast limit)."""
    row_size_sql = " + ".join(
        _size_estimate_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    size_bytes = df.selectExpr(
        f"coalesce(sum({_ROW_OVERHEAD} + {row_size_sql}), 0)"
    ).collect()[0][0]
    return size_bytes <= (
        broadcast_limit(df.sparkSession) if max_bytes is None else max_bytes
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a shuffle join, salting the hot keys of ``df`` to prevent skew.

    A key that exceeds a partition's fair share of ``df`` is split into salt buckets below that size,
    and its rows in ``lookup_df`` are replicated to each bucket. Other keys are joined as is. A streaming
    DataFrame can't be counted in advance, so all of its keys are salted.
    """
    join_keys = list(on)
    # Make the temporary column names longer than any existing name to avoid collisions.
    max_name_length = max(map(len, [*df.columns, *lookup_df.columns]))
    count_col, buckets_col, salt_col = (
        "_" * max_name_length + name for name in ("size", "pieces", "salt")
    )
    max_buckets = 4 * shuffle_partitions(df.sparkSession)
    if df.isStreaming:
        left, right = (
            side.withColumn(buckets_col, lit(_STREAM_SALT_BUCKETS))
            for side in (df, lookup_df)
        )
    else:
        key_counts = df.groupBy(*join_keys).agg(count("*").alias(count_col))
        required_buckets = ceil(
            col(count_col) * max_buckets / key_counts.agg(F.sum(count_col)).scalar()
        )
        # Fewer than `max_buckets` keys can need more than one bucket, which bounds the size of this broadcast.
        hot_keys = broadcast(
            materialize(
                key_counts.select(
                    *join_keys, required_buckets.alias(buckets_col)
                ).filter(col(buckets_col) > 1)
            )
        )
        left, right = (
            side.join(hot_keys, join_keys, "left") for side in (df, lookup_df)
        )

    # Null join keys never match, so their rows can go to any bucket.
    has_null_key = F.expr(" OR ".join(f"`{key}` IS NULL" for key in join_keys))
    n_buckets = coalesce(buckets_col, when(has_null_key, max_buckets).otherwise(1))
    hashable_cols = [
        "`{}`".format(name.replace("`", "``"))
        for name, dtype in df.dtypes
        if "map<" not in dtype
    ]
    left = left.withColumn(salt_col, pmod(xxhash64(*hashable_cols), n_buckets)).drop(
        buckets_col
    )
    right = right.withColumn(
        salt_col, F.expr(f"explode(sequence(0L, coalesce({buckets_col}, 1L) - 1))")
    ).drop(buckets_col)
    return left.join(right.hint("merge"), [*join_keys, salt_col], how).drop(salt_col)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` with a broadcast join if the lookup table is small enough, otherwise a salted join.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Estimating the lookup table's size takes an
    extra scan, so it should be stored or materialized.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, how)
    return salted_join(df, lookup_df, join_keys, how)
