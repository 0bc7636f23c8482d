"""Mix sources to target weights by upsampling and downsampling their documents.

Uses only DataFrame functions. Sources are never collected to the driver, so this scales to one source per host
in a web crawl. Only per-source aggregates are shuffled; documents are replicated within their partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    nanvl,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from corpuslake.llm.texts import sanitize_text, unique_column_name
from corpuslake.operators.joins import lookup_join
from corpuslake.operators.ordering import number_rows, running_sums

_WORD_START_PATTERN = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]"
_RANDOM_BITS = 53


def word_count(text: str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null.

    Removes the first character of each word and takes the length difference, which avoids building a word array.
    """
    sanitized = sanitize_text(text)
    return (
        length(sanitized) - length(regexp_replace(sanitized, _WORD_START_PATTERN, ""))
    ).cast("bigint")


def source_sizes(
    documents: DataFrame, *, source: str = "source", size: str = "size"
) -> DataFrame:
    """Sum sizes per ``source`` as ``source_size``. Null sources form their own group, and null sizes count as 0."""
    sizes = documents.select(col(source).alias("source"), col(size).alias("size"))
    return sizes.groupBy("source").agg(
        expr("bigint(coalesce(sum(size), 0)) AS source_size")
    )


def assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add a ``weight`` column by assigning ``weights`` round-robin to sources in code point order, nulls last."""
    numbered = number_rows(
        sources.withColumn("_unnamed", isnull("source")),
        ["_unnamed", "source"],
        "_turn",
    )
    index = ((col("_turn") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", lit([float(weight) for weight in weights])[index]
    ).drop("_unnamed", "_turn")


def repetition_rates(
    sources: DataFrame, *, scale: float = 1.0, max_repeats: float = 4.0
) -> DataFrame:
    """Add each source's ``target`` size and per-token sampling ``rate``.

    ``sources`` must be materialized and have ``source_size`` and ``weight`` columns. A budget of ``scale`` times the
    total size is allocated by weight, with each source capped at ``max_repeats`` times its size. Any excess is
    redistributed to the other sources by weight, or left unallocated if all are capped.
    Empty sources and those with a null or non-positive weight get no allocation.
    """
    if not (0 <= scale < math.inf and 0 < max_repeats < math.inf):
        raise ValueError(
            "scale must be at least 0 and max_repeats above 0, both finite"
        )
    size = col("source_size")
    weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
    budget = scale * sources.agg(F.sum(size)).scalar()

    # Water-filling: sources reach their cap in order of size / weight. For each source, assume only the preceding
    # ones are capped. This underestimates tokens per unit weight except at the first uncapped source, so take the max.
    weighted = sources.filter(weight > 0).select(
        size, weight.alias("weight"), (size / weight).alias("fills_at")
    )
    cumulative = running_sums(weighted, ["fills_at"], ["source_size", "weight"])
    capped_size = expr("source_size_so_far - source_size")
    uncapped_weight = expr("weight_total - weight_so_far + weight")
    tokens_per_weight = cumulative.agg(
        F.max(try_divide(budget - max_repeats * capped_size, uncapped_weight))
    ).scalar()

    targets = sources.withColumn(
        "target",
        least(zeroifnull(tokens_per_weight) * weight, size * float(max_repeats)),
    )
    return targets.withColumn(
        "rate", least(zeroifnull(try_divide("target", size)), lit(float(max_repeats)))
    )


def resample_documents(
    documents: DataFrame,
    rates: DataFrame,
    *,
    key: Sequence[str] = ("doc_id", "text"),
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Emit ``floor(rate)`` copies of each document, plus one more with probability ``rate - floor(rate)``.

    ``rates`` is a materialized table with one ``rate`` per ``source``; documents from other sources are dropped. The
    extra copy depends on a hash of ``seed`` and the ``key`` columns, which may be null, so results are deterministic
    across reruns and task retries, and duplicate rows get the same number of copies. Null and empty texts are
    resampled like any other, and empty input gives empty output. The 1-based copy number is written to ``copy``,
    overwriting any existing column of that name; other columns pass through.
    """
    join_key = unique_column_name(documents, "wrapped_source")
    rate_col = unique_column_name(documents, "rate")
    # Wrap the join key in a struct to make the join null-safe.
    keyed = documents.withColumn(join_key, struct(col(source).alias("source")))
    joined = lookup_join(
        keyed,
        rates.select(struct("source").alias(join_key), col("rate").alias(rate_col)),
        join_key,
    )
    uniform = shiftrightunsigned(xxhash64(lit(seed), *key), 64 - _RANDOM_BITS) / float(
        1 << _RANDOM_BITS
    )
    copies = floor(rate_col).cast("int") + (
        uniform < col(rate_col) - floor(rate_col)
    ).cast("int")
    return joined.withColumn(
        "copy", explode(when(copies > 0, sequence(lit(1), copies)))
    ).drop(join_key, rate_col)
