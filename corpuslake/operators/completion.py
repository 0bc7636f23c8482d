"""Stem completion: map stems back to readable words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr

from corpuslake.operators.joins import lookup_join
from corpuslake.runtime import materialize


def complete_stems(stems: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Complete each ``term`` with the most frequent dictionary word that has it as a prefix.

    Both inputs must be materialized; ``dictionary`` has the columns ``word`` and ``n``. Adds the ``completion``, its
    frequency ``n_completion`` and the number of matching words ``n_candidates``. Ties are broken by code point
    order. Empty or unmatched terms get a null completion and zero counts.

    To avoid pairwise comparisons, each word is expanded into prefixes with the lengths of the terms that share its
    initial. These are aggregated before the shuffle, so neither a short stem nor a very long word overloads a task.
    """
    stem_lengths = stems.selectExpr(
        "left(term, 1) AS initial", "length(term) AS length"
    ).distinct()
    lengths_by_initial = materialize(
        stem_lengths.groupBy("initial").agg(collect_list("length").alias("lengths"))
    )
    words = lookup_join(
        dictionary.selectExpr("left(word, 1) AS initial", "word", "n"),
        lengths_by_initial,
        "initial",
    )
    prefixes = words.selectExpr(
        "word",
        "n",
        "explode(filter(lengths, size -> size BETWEEN 1 AND length(word))) AS length",
    )
    completions = prefixes.groupBy(expr("left(word, length) AS term")).agg(
        expr("count(*) AS n_candidates"),
        expr("min(struct(-n, word)).word AS completion"),
        expr("max(n) AS n_completion"),
    )
    return stems.join(completions.hint("merge"), "term", "left").fillna(
        0, ["n_candidates", "n_completion"]
    )
