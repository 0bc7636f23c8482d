"""Word co-occurrence within speeches, regardless of the distance between words."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, lit, pmod

from corpuslake.operators.cooccurrence import (
    symmetrize_pairs,
    correlated_terms,
    estimate_max_pairs,
    pair_counts,
)
from corpuslake.operators.frequency import count_by
from corpuslake.plans.speeches.inputs import KEY, word_arrays
from corpuslake.plans.word_lists import all_stop_words
from corpuslake.runtime import materialize, parallelism
from corpuslake.sources.store import Store

_PAIRS_PER_BUCKET = 20_000_000
# Small enough for a task to sort in memory.
_PAIRS_PER_TASK = 4_000_000


def _bucket(word: Column) -> Column:
    return pmod(F.hash(word), "n_buckets")


def lookup_cooccurring_words(word_pairs: DataFrame, word: str) -> DataFrame:
    """Look up ``word`` in a stored pair table, pruning the scan to its bucket and the pages that contain it."""
    matched = word_pairs.filter(
        (col("bucket") == _bucket(lit(word))) & (col("item1") == word)
    )
    return matched.drop("n_buckets", "bucket")


def word_pair_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    word: str = "harbor",
) -> DataFrame:
    """Return the content words that co-occur with ``word`` and the number of speeches containing both.

    Writes and then queries ``word_pairs``, the symmetric co-occurrence table of all content words. The bucket
    count scales with the table size. Use :func:`lookup_cooccurring_words` to query it for other words.
    """
    store = Store.for_job(spark, out_dir, "word_pair_counts")
    distinct_terms = word_arrays(spark, data_dir).withColumn(
        "terms", array_distinct("terms")
    )
    docs = materialize(
        all_stop_words(spark, data_dir).drop_from_arrays(distinct_terms, KEY, "terms")
    )
    n_buckets = max(math.ceil(estimate_max_pairs(docs) / _PAIRS_PER_BUCKET), 1)
    # Partitions and buckets use the same hash, so each task writes to one bucket if n_tasks is a multiple of n_buckets.
    n_tasks = n_buckets * max(
        _PAIRS_PER_BUCKET // _PAIRS_PER_TASK, math.ceil(parallelism(spark) / n_buckets)
    )
    pairs = pair_counts(docs, KEY, symmetric=True, partitions=n_tasks).withColumn(
        "n_buckets", lit(n_buckets)
    )
    pairs = pairs.withColumn("bucket", _bucket(col("item1")))
    partition_cols = ["n_buckets", "bucket"]
    return lookup_cooccurring_words(
        store.write(
            "word_pairs",
            pairs.sortWithinPartitions(*partition_cols, "item1"),
            partition_cols,
        ),
        word,
    )


def word_phi_graph(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    above: int = 20,
    threshold: float = 0.65,
) -> DataFrame:
    """Build a graph of word pairs whose phi coefficient across speeches exceeds ``threshold``.

    Only words that occur more than ``above`` times are included. Writes ``edges`` (in both directions) and
    ``vertices``.
    """
    store = Store.for_job(spark, out_dir, "word_phi_graph")
    pairs = correlated_terms(word_arrays(spark, data_dir), KEY, above + 1, threshold)
    edges = store.write("edges", symmetrize_pairs(pairs))
    store.write("vertices", count_by(edges, "item1").toDF("vertex", "degree"))
    return edges
