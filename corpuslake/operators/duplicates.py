"""Prefix-based text deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, lit, lower, min_by, struct, substring

from corpuslake.functions.values import ColumnOrName

PREFIX_LENGTH = 100


def deduplicate_by_prefix(
    df: DataFrame,
    text_col: str,
    order_by: Sequence[ColumnOrName],
    prefix_length: int = PREFIX_LENGTH,
) -> DataFrame:
    """Keep the first row for each text prefix, in ascending ``order_by`` order, with its values unchanged.

    The prefix is the first ``prefix_length`` code points, lowercased; null is treated as an empty
    string. Adds ``opening`` (the prefix) and ``n_seen`` (the group size). As a plain aggregation,
    this combines duplicates map-side before the shuffle and also supports streaming DataFrames.
    """
    prefix = lower(substring(coalesce(text_col, lit("")), 1, prefix_length)).alias(
        "opening"
    )
    first_row = min_by(struct(*df.columns), struct(*order_by)).alias("first")
    return (
        df.groupBy(prefix)
        .agg(first_row, count("*").alias("n_seen"))
        .select("first.*", "opening", "n_seen")
    )
