"""Frequency counts of values extracted from text, with partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from corpuslake.llm.texts import chunks
from corpuslake.llm.workers import Batches, map_batches, coalesce_batches, split_batch
from corpuslake.runtime import materialize_as_table

_COUNTED_AT_ONCE, _SENT_AT_ONCE = 1 << 21, 1 << 16


def _count_partition_values(
    find: Callable[[pa.Array], pa.Array], batches: Batches
) -> Batches:
    extracted = (
        pa.record_batch({"value": find(batch[0][chunk])})
        for batch in batches
        for chunk in chunks(batch[0])
    )
    for values in coalesce_batches(extracted, _COUNTED_AT_ONCE):
        yield from split_batch(
            pa.record_batch(values[0].value_counts().flatten(), ["value", "n"]),
            _SENT_AT_ONCE,
        )


def count_values(
    texts_df: DataFrame, find: Callable[[pa.Array], pa.Array], value_type: str
) -> DataFrame:
    """Apply ``find`` to the only column of ``texts_df`` and return each distinct ``value`` with its count ``n``."""
    partial_counts_df = map_batches(
        texts_df,
        partial(_count_partition_values, find),
        f"value {value_type}, n bigint",
    )
    return partial_counts_df.groupBy("value").agg(F.sum("n").alias("n"))


def most_frequent(counts_df: DataFrame, max_values: int) -> pa.Array:
    """Return up to ``max_values`` of the most frequent values, dropping any group of ties that exceeds the limit.

    A sort with such a large limit would send that many rows from every partition to a single task.
    Instead, only the few distinct counts are sorted to find a frequency threshold.
    """
    counts_df = materialize_as_table(counts_df)
    histogram = counts_df.groupBy("n").count().orderBy(desc("n")).take(max_values + 1)
    running_totals = accumulate(row["count"] for row in histogram)
    threshold = next(
        (row.n for row, total in zip(histogram, running_totals) if total > max_values),
        0,
    )
    return counts_df.filter(col("n") > threshold).toArrow()["value"].combine_chunks()
