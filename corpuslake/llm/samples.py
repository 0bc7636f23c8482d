"""Deterministic, size-limited samples for fitting small models.

A sample consists of the rows with the smallest hash (``draw``). Hashes are uniform, so a count gives an estimated
cutoff, and only rows within about twice that cutoff are ranked. No task ranks many more rows than the sample size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from corpuslake.functions.values import constant

_SAMPLE_HASH_RANGE = 1 << 62


def _sample_hash(column: str, seed: int) -> Column:
    return pmod(xxhash64(column, lit(seed)), lit(_SAMPLE_HASH_RANGE)).alias("draw")


def _oversampling_cutoff(sample_size: int, count: int) -> int:
    return min(
        _SAMPLE_HASH_RANGE * (2 * sample_size + 50) // max(count, 1), _SAMPLE_HASH_RANGE
    )


def sample_rows(df: DataFrame, key: str, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample up to ``max_rows`` rows, in hash order, from a materialized DataFrame with a unique key."""
    return (
        df.filter(_sample_hash(key, seed) <= _oversampling_cutoff(max_rows, df.count()))
        .orderBy(_sample_hash(key, seed))
        .limit(max_rows)
    )


def sample_texts(examples: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample up to ``max_rows`` distinct (``label``, ``text``, ``draw``) rows, with an equal quota per string label.

    ``draw`` is a hash of the text, so the sample is independent of ids and partitioning, and duplicate texts
    count once. Texts outside the sample are never shuffled. Rows with a null label are excluded.
    """
    hashed = examples.filter("label IS NOT NULL").select(
        "label", "text", _sample_hash("text", seed)
    )

    def filter_by_cutoffs(cutoffs: list[tuple[str, int]]) -> DataFrame:
        return hashed.filter(
            col("draw") <= constant(dict(cutoffs), "map<string, bigint>")[col("label")]
        )

    counts = (
        hashed.groupBy("label").agg(approx_count_distinct("draw")).take(max_rows + 1)
    )
    if len(counts) > max_rows:
        raise ValueError(f"a sample of {max_rows} rows cannot hold all labels")
    rows_per_label = max_rows // max(len(counts), 1)
    candidates = (
        filter_by_cutoffs(
            [
                (label, _oversampling_cutoff(rows_per_label, count))
                for label, count in counts
            ]
        )
        .drop("text")
        .distinct()
    )
    ranked = candidates.withColumn(
        "place", row_number().over(Window.partitionBy("label").orderBy("draw"))
    )
    return filter_by_cutoffs(
        ranked.filter(col("place") <= rows_per_label)
        .groupBy("label")
        .agg(F.max("draw"))
        .collect()
    ).distinct()
