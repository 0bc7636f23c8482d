"""Shared input loaders for the customer review jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from corpuslake.functions.values import concat_non_missing, null_if_missing
from corpuslake.operators.tokenize import filter_informative, explode_words
from corpuslake.plans.word_lists import all_stop_words
from corpuslake.sources.tables import read_table

KEY = "review_id"
MIN_COUNT = 10


def reviews(
    spark: SparkSession, data_dir: str, *columns: str, where: Column | None = None
) -> DataFrame:
    """Return ``review_id`` and ``columns`` for each review, deduplicating redelivered records.

    Duplicates match on every column, so request only the columns you need: each one is read and compared.
    Missing-value tokens in ``review_text`` become null. ``where`` is applied at the scan.
    """
    df = read_table(spark, data_dir, "reviews")
    if where is not None:
        df = df.filter(where)
    return (
        df.withColumn("review_text", null_if_missing("review_text"))
        .select(KEY, *columns)
        .distinct()
    )


def informative_words(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return one row per occurrence of an informative ``word`` in a review's text, with the review's ``columns``."""
    tokens = explode_words(
        reviews(spark, data_dir, *columns, "review_text"), "review_text"
    )
    return filter_informative(tokens, all_stop_words(spark, data_dir), "word")


def labeled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``liked`` label (1 for five stars, else 0, null if unrated) and ``full_text`` (title, then body)."""
    return reviews(spark, data_dir, "rating", "title", "review_text").select(
        KEY,
        expr("int(rating = 5) AS liked"),
        concat_non_missing("title", "review_text").alias("full_text"),
    )
