"""Bigram rankings and bigram graphs for the speech corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from corpuslake.functions.values import rounded_sort_key
from corpuslake.operators.frequency import count_by, top_k_per_group, top_with_ties
from corpuslake.operators.graphs import connected_components, degrees
from corpuslake.operators.joins import lookup_join
from corpuslake.operators.tokenize import explode_bigrams
from corpuslake.operators.weighting import TIE_DECIMALS, tf_idf
from corpuslake.plans.speeches.inputs import KEY, content_bigram_counts, speeches
from corpuslake.plans.word_lists import all_stop_words
from corpuslake.runtime import materialize
from corpuslake.sources.store import Store


def speech_bigram_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, k: int = 10
) -> DataFrame:
    """Return the top ``k`` bigrams with stop words (``all``) and without (``content``), including ties.

    Writes ``bigram_counts``.
    """
    store = Store.for_job(spark, out_dir, "speech_bigram_report")
    counts = count_by(explode_bigrams(speeches(spark, data_dir)), "word1", "word2")
    counts = store.write(
        "bigram_counts", counts.withColumn("bigram", concat_ws(" ", "word1", "word2"))
    )
    content_counts = all_stop_words(spark, data_dir).drop_rows(counts, "word1", "word2")
    return (
        top_with_ties(counts, k)
        .selectExpr("'all' AS scope", "bigram", "n")
        .union(top_with_ties(content_counts, k).selectExpr("'content'", "bigram", "n"))
    )


def top_bigrams_by_speech(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent content bigrams per speech, including ties."""
    return top_k_per_group(content_bigram_counts(spark, data_dir).drop("tf"), [KEY], k)


def bigram_tf_idf(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` content bigrams per speech by TF-IDF, including ties."""
    weights = tf_idf(content_bigram_counts(spark, data_dir), "bigram")
    return top_k_per_group(
        weights, [KEY], k, rounded_sort_key("tf_idf", TIE_DECIMALS)
    ).drop("place")


def _bigram_edges(spark: SparkSession, data_dir: str, above: int) -> DataFrame:
    bigrams = all_stop_words(spark, data_dir).drop_rows(
        explode_bigrams(speeches(spark, data_dir)), "word1", "word2"
    )
    return (
        count_by(bigrams, "word1", "word2")
        .filter(col("n") > above)
        .toDF("src", "dst", "weight")
    )


def bigram_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, above: int = 20
) -> DataFrame:
    """Build a directed word graph from content bigrams that occur more than ``above`` times.

    Writes ``edges`` and ``vertices``. Returns the edges with source out-degree and destination in-degree.
    """
    store = Store.for_job(spark, out_dir, "bigram_graph")
    edges = store.write("edges", _bigram_edges(spark, data_dir, above))
    vertices = store.write("vertices", degrees(edges))
    with_src_degree = lookup_join(
        edges,
        vertices.selectExpr("vertex AS src", "out_degree AS src_out_degree"),
        "src",
    )
    with_degrees = lookup_join(
        with_src_degree,
        vertices.selectExpr("vertex AS dst", "in_degree AS dst_in_degree"),
        "dst",
    )
    return with_degrees.select(*edges.columns, "src_out_degree", "dst_in_degree")


def bigram_graph_components(
    spark: SparkSession, data_dir: str, *, above: int = 20
) -> DataFrame:
    """Find the connected components of the bigram graph, each labeled by its first word."""
    components = materialize(
        connected_components(materialize(_bigram_edges(spark, data_dir, above)))
    )
    with_sizes = lookup_join(components, count_by(components, "component"), "component")
    return with_sizes.selectExpr("vertex AS word", "component", "n AS component_size")
