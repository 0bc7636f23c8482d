"""Build and store term-document matrices for the speech corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length

from corpuslake.functions.stemming import stemmed
from corpuslake.operators.completion import complete_stems
from corpuslake.operators.frequency import count_by, row_count
from corpuslake.operators.joins import lookup_join
from corpuslake.operators.matrices import sparse_to_long, vectorize
from corpuslake.operators.tokenize import (
    MIN_STEM_LENGTH,
    tokenize_and_clean,
    tokenize_and_stem,
    term_counts,
)
from corpuslake.operators.vocabulary import assign_term_indices
from corpuslake.plans.speeches.inputs import KEY, speeches, word_arrays, word_totals
from corpuslake.plans.word_lists import basic_stop_words
from corpuslake.runtime import materialize
from corpuslake.sources.store import Store
from corpuslake.sources.tables import read_table

# Spoken filler words missing from the basic stop word list.
SPOKEN_FILLERS = ("where", "can", "i", "get")


def speech_term_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the cleaned and stemmed terms in each speech.

    Writes ``matrix``, ``terms`` and ``dimensions``.
    """
    store = Store.for_job(spark, out_dir, "speech_term_matrix")
    stems = tokenize_and_stem(
        speeches(spark, data_dir),
        KEY,
        "text",
        basic_stop_words(spark, data_dir, SPOKEN_FILLERS),
    )
    matrix = store.write("matrix", term_counts(stems, KEY, "terms").drop("tf"))
    totals = matrix.groupBy("term").agg(
        expr("sum(n) AS term_count"), expr("count(*) AS doc_count")
    )
    dims = store.write("terms", totals).selectExpr(
        "count(*) AS n_terms", "coalesce(sum(doc_count), 0) AS n_cells"
    )
    store.write(
        "dimensions",
        dims.withColumn(
            "n_documents", row_count(read_table(spark, data_dir, "speeches"))
        ),
    )
    return matrix


def speech_stem_completion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each stem with its count and its completion, the most frequent word with that prefix.

    Any cleaned word in the corpus is a candidate, regardless of its own stem. Writes the candidate
    ``dictionary``, the ``completions``, and the ``matrix`` with each term's completion.
    """
    store = Store.for_job(spark, out_dir, "speech_stem_completion")
    tokenize_args = (
        speeches(spark, data_dir),
        KEY,
        "text",
        basic_stop_words(spark, data_dir, SPOKEN_FILLERS),
    )
    dictionary = store.write(
        "dictionary",
        count_by(
            tokenize_and_clean(*tokenize_args).selectExpr("explode(terms) AS word"),
            "word",
        ),
    )
    stems = dictionary.withColumn("term", stemmed("word")).filter(
        length("term") >= MIN_STEM_LENGTH
    )
    totals = materialize(stems.groupBy("term").agg(F.sum("n").alias("n")))
    completions = store.write("completions", complete_stems(totals, dictionary))
    matrix = lookup_join(
        term_counts(tokenize_and_stem(*tokenize_args), KEY, "terms"),
        completions.select("term", "completion"),
        "term",
    )
    store.write("matrix", matrix.select(KEY, "term", "completion", "n"))
    return completions


def sparse_matrix_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode each speech's word counts as a sparse vector over the full vocabulary.

    Writes ``dictionary`` and ``matrix``, then converts them back to long format as ``counts``.
    """
    store = Store.for_job(spark, out_dir, "sparse_matrix_round_trip")
    dictionary = store.write(
        "dictionary",
        assign_term_indices(word_totals(spark, data_dir).selectExpr("word AS term")),
    )
    vectors = vectorize(word_arrays(spark, data_dir), dictionary, KEY).selectExpr(
        KEY,
        f"{dictionary.count()}L AS width",
        "cells.index AS indices",
        "cells.n AS counts",
    )
    matrix = store.write("matrix", vectors)
    store.write(
        "counts",
        sparse_to_long(matrix, dictionary, KEY).withColumnRenamed("term", "word"),
    )
    return matrix
