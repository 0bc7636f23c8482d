"""Deterministic splits and folds that depend only on a seed and each row's key, not on partitioning or row order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    get,
    least,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from corpuslake.functions.values import share_ceil, share_floor
from corpuslake.operators.frequency import row_count
from corpuslake.operators.ordering import random_ranks

DEFAULT_SEED = 2024


def random_split(
    key: str, probabilities: Mapping[str, float], seed: int = DEFAULT_SEED
) -> Column:
    """Assign each row a split name with the given probabilities; the last split gets the remainder."""
    uniform = shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(1 << 53)
    *leading, last = probabilities
    cases, threshold = [], 0.0
    for name in leading:
        threshold += probabilities[name]
        cases.append(when(uniform < threshold, name))
    return coalesce(*cases, lit(last))


def stratified_split(
    df: DataFrame,
    key: str,
    label_col: str,
    train_share: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``: ``train`` for exactly ``ceil(train_share * n)`` of each class's n rows, else ``test``."""
    ranked = random_ranks(df, [key], seed, by=[label_col])
    split = when(
        col("rank") <= share_ceil("group_size", train_share), "train"
    ).otherwise("test")
    return ranked.select(*df.columns, split.alias("split"))


def exact_sample(
    df: DataFrame, key: str, size: int, max_share: float = 1.0, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add the flag ``drawn``, true for exactly ``min(size, floor(max_share * n))`` of the n rows.

    Avoids a full shuffle: only the ``size`` smallest hashes are gathered to compute the threshold.
    """
    sort_key = struct(xxhash64(lit(seed), key).alias("hash"), key)
    smallest_keys = df.select(sort_key.alias("draw")).orderBy("draw").limit(size)
    sorted_keys = smallest_keys.agg(sort_array(collect_list("draw")).alias("draws"))
    sample_size = least(lit(size), share_floor(row_count(df), max_share))
    threshold = sorted_keys.select(get("draws", sample_size.cast("int") - 1)).scalar()
    return df.withColumn("drawn", coalesce(sort_key <= threshold, lit(False)))


def stratified_folds(
    df: DataFrame,
    key: str,
    label_col: str,
    folds: int,
    repeats: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per ``key`` and ``repeat_no`` with its holdout ``fold``. Repeats and folds are 1-based.

    Within a repeat and class, fold sizes differ by at most one. Repeats are independent.
    """
    repeated = df.select(
        key, expr(f"explode(sequence(1, {repeats})) AS repeat_no"), label_col
    )
    ranked = random_ranks(repeated, [key], seed, by=["repeat_no", label_col])
    return ranked.select(
        key, "repeat_no", label_col, expr(f"int((rank - 1) % {folds} + 1) AS fold")
    )
