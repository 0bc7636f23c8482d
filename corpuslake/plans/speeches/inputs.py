"""Shared input DataFrames for the speech jobs. Speeches are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact

from corpuslake.functions.tokens import ngrams, words
from corpuslake.operators.frequency import count_by
from corpuslake.operators.tokenize import term_counts, explode_words
from corpuslake.plans.word_lists import all_stop_words
from corpuslake.sources.tables import read_with_parallelism

KEY = "speech_id"


def speeches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``speech_id`` and ``text`` from the speeches table."""
    return read_with_parallelism(spark, data_dir, "speeches").select(KEY, "text")


def word_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each speech, returning ``speech_id`` and a ``terms`` array."""
    return speeches(spark, data_dir).select(KEY, words("text").alias("terms"))


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count ``n`` of each ``word`` across all speeches."""
    return count_by(explode_words(speeches(spark, data_dir)), "word")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count ``n`` and relative term frequency ``tf`` per speech and ``word``."""
    return term_counts(speeches(spark, data_dir), KEY, words("text"), "word")


def content_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`word_counts`, but for each ``bigram`` in which neither word is a stop word."""
    masked_terms = all_stop_words(spark, data_dir).blank_in_arrays(
        word_arrays(spark, data_dir), KEY, "terms"
    )
    return term_counts(masked_terms, KEY, array_compact(ngrams("terms", 2)), "bigram")
