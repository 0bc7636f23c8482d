"""Text cleaning and term counts for a raw multilingual corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from corpuslake.functions.cleaning import clean_words
from corpuslake.operators.frequency import count_by, top_with_ties
from corpuslake.operators.tokenize import explode_words_with_previous
from corpuslake.plans.word_lists import all_stop_words, basic_stop_words
from corpuslake.runtime import materialize
from corpuslake.sources.tables import read_with_parallelism


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each document and remove digits, punctuation and basic stop words; null text stays null."""
    documents = read_with_parallelism(spark, data_dir, "documents")
    cleaned = documents.select(
        "doc_id",
        isnotnull("text").alias("has_text"),
        clean_words("text").alias("words"),
    )
    return (
        basic_stop_words(spark, data_dir)
        .drop_from_arrays(cleaned, "doc_id", "words")
        .selectExpr(
            "doc_id",
            "CASE WHEN has_text THEN concat_ws(' ', words) END AS clean_text",
            "CASE WHEN has_text THEN size(words) END AS n_words",
        )
    )


def word_cloud_counts(spark: SparkSession, data_dir: str, *, k: int = 100) -> DataFrame:
    """Return the top ``k`` content words and bigrams, weighted relative to the highest count per n-gram size.

    Ties are included. Unigrams and bigrams are counted in a single pass over the text.
    """
    stop_words = all_stop_words(spark, data_dir)
    tokens = explode_words_with_previous(
        read_with_parallelism(spark, data_dir, "documents").select("doc_id", "text")
    )
    content_tokens = stop_words.flag(
        stop_words.drop_rows(tokens, "word"), "previous", "after_stop"
    )
    terms = content_tokens.selectExpr(
        "posexplode(array(word, if(after_stop, NULL, concat(previous, ' ', word))))"
    )
    counts = materialize(
        count_by(
            terms.filter("col IS NOT NULL"),
            expr("col AS term"),
            expr("pos + 1 AS n_words"),
        )
    )

    def get_top_ngrams(n_words: int) -> DataFrame:
        ngram_counts = counts.filter(col("n_words") == n_words)
        return top_with_ties(ngram_counts, k).withColumn(
            "weight", col("n") / ngram_counts.agg(F.max("n")).scalar()
        )

    return get_top_ngrams(1).union(get_top_ngrams(2))
