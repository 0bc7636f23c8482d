"""Stop word lists and sentiment lexicons shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from corpuslake.operators.word_lists import WordList
from corpuslake.sources.tables import read_table


def all_stop_words(spark: SparkSession, data_dir: str) -> WordList:
    """Load the union of all stop word lists. Any other word is considered a content word."""
    return WordList(read_table(spark, data_dir, "stop_words"))


def basic_stop_words(
    spark: SparkSession, data_dir: str, extra_words: Sequence[str] = ()
) -> WordList:
    """Load the basic stop word list, extended with ``extra_words``."""
    return WordList(
        read_table(spark, data_dir, "stop_words").filter("list_name = 'basic'"),
        extra_words,
    )


def lexicons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sentiment lexicons, with columns ``word``, ``lexicon``, ``sentiment`` and ``score``."""
    return read_table(spark, data_dir, "sentiment_lexicon")
