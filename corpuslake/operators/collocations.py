"""Collocation detection: test whether adjacent words co-occur more often than expected by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from corpuslake.functions.statistics import CHI_SQUARED_5_PERCENT, log_likelihood_ratio
from corpuslake.operators.frequency import grand_total
from corpuslake.operators.joins import lookup_join
from corpuslake.runtime import materialize


def collocation_test(
    pairs: DataFrame, critical_value: float = CHI_SQUARED_5_PERCENT
) -> DataFrame:
    """Given the count ``n`` of each (``word1``, ``word2``), add the marginal counts ``n1`` and ``n2``,
    the log-likelihood ratio ``g2``, and a ``significant`` flag.
    """
    pairs = with_marginals = materialize(pairs)
    for side in "12":
        marginal_counts = pairs.groupBy(f"word{side}").agg(F.sum("n").alias(f"n{side}"))
        with_marginals = lookup_join(with_marginals, marginal_counts, f"word{side}")
    g2 = log_likelihood_ratio("n", "n1", "n2", "total")
    scored = with_marginals.withColumn("total", grand_total(pairs)).select(
        *pairs.columns, "n1", "n2", g2.alias("g2")
    )
    return scored.withColumn("significant", col("g2") > critical_value)
