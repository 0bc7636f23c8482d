"""Collocation extraction: find phrases whose words mostly occur together."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, struct

from corpuslake.operators.joins import salted_join
from corpuslake.operators.ordering import running_sums

MAX_SCORE = 1_000_000


def _decimal_cast_sql(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(19, 0))"


def drop_nested_phrases(counts: DataFrame, share: float = 0.8) -> DataFrame:
    """Drop phrases nested in a longer phrase that accounts for at least ``share`` of their occurrences.

    Expects materialized :func:`count_phrases` output. The longer phrase counts even if it is itself dropped.
    """
    spans = counts.selectExpr("*", "explode(sequence(1, size(words))) AS first")
    spans = spans.selectExpr(
        "*", "explode(sequence(1, size(words) - first + 1)) AS length"
    )
    subphrases = spans.filter("length < size(words)").groupBy(
        "group", F.slice("words", "first", "length").alias("words")
    )
    joined = counts.join(
        subphrases.agg(F.max("occurrences").alias("longer")).hint("merge"),
        ["group", "words"],
        "left",
    )
    threshold = Fraction(str(share))
    below_threshold = f"{_decimal_cast_sql('longer')} * {threshold.denominator} < {_decimal_cast_sql('occurrences')} * {threshold.numerator}"
    return joined.filter(f"longer IS NULL OR {below_threshold}").select(counts.columns)


def score_phrases(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the multi-word ``phrases`` with their minimum ``score`` over two-way splits. Expects materialized inputs.

    A split's score is the Dice coefficient in parts per million, floored exactly: twice the phrase's occurrences
    divided by ``left`` + ``right``, the occurrences of its two parts in ``counts``. Ties go to the first split.
    """
    splits = phrases.filter("size(words) > 1").selectExpr(
        "*", "explode(sequence(1, size(words) - 1)) AS cut"
    )
    parts_sql = "array(slice(words, 1, cut), slice(words, cut + 1, size(words)))"
    parts = splits.selectExpr("*", f"posexplode({parts_sql}) AS (side, part)")
    parts = salted_join(
        parts,
        counts.selectExpr("group", "words AS part", "occurrences AS n"),
        ["group", "part"],
    )
    part_counts = (
        F.expr(f"max(n) FILTER (WHERE side = {side}) AS `{name}`")
        for side, name in enumerate(("left", "right"))
    )
    score = F.expr(
        f"{_decimal_cast_sql('occurrences')} * {2 * MAX_SCORE} DIV ({_decimal_cast_sql('`left`')} + `right`) AS score"
    )
    # Repartition by phrase so that both aggregations share one shuffle.
    split_counts = (
        parts.repartition("group", "words")
        .groupBy(*phrases.columns, "cut")
        .agg(*part_counts)
    )
    min_scores = split_counts.groupBy(phrases.columns).agg(
        F.min(struct(score, "cut", "left", "right")).alias("weakest")
    )
    return min_scores.select(*phrases.columns, "weakest.*")


def top_k_phrases(scored: DataFrame, k: int) -> DataFrame:
    """Return each group's top ``k`` rows of materialized :func:`score_phrases` output, adding ``phrase`` and ``rank``.

    Rows are ordered by descending score and occurrences, then by phrase bytes. No single task ranks a whole group.
    """
    sort_keys = {
        "weakness": -col("score"),
        "rarity": -col("occurrences"),
        "phrase": array_join("words", " "),
    }
    ranked = running_sums(
        scored.withColumns(sort_keys | {"row": lit(1)}),
        list(sort_keys),
        ["row"],
        ["group"],
    )
    return ranked.filter(col("row_so_far") <= k).select(
        *scored.columns, "phrase", col("row_so_far").alias("rank")
    )
