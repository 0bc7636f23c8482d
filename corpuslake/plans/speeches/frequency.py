"""Word frequency and TF-IDF jobs for the speech corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from corpuslake.functions.statistics import correlation_p_value, pearson
from corpuslake.functions.tokens import distinct_sentences, term_frequencies, words
from corpuslake.functions.values import rounded_sort_key
from corpuslake.operators.frequency import grand_total, top_k_per_group, top_with_ties
from corpuslake.operators.joins import lookup_join
from corpuslake.operators.tokenize import term_counts, explode_words
from corpuslake.operators.weighting import TIE_DECIMALS, tf_idf
from corpuslake.plans.speeches.inputs import (
    KEY,
    speeches,
    word_arrays,
    word_counts,
    word_totals,
)
from corpuslake.plans.word_lists import all_stop_words
from corpuslake.runtime import materialize
from corpuslake.sources.store import Store


def speech_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token, with its position and a stop word flag."""
    return all_stop_words(spark, data_dir).flag(
        explode_words(speeches(spark, data_dir)), "word", "is_stop"
    )


def speech_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, distinct words and distinct sentences per speech. Useful for choosing block sizes."""
    tokenized = speeches(spark, data_dir).withColumns(
        {"words": words("text"), "sentences": distinct_sentences("text")}
    )
    return tokenized.selectExpr(
        KEY,
        "size(words) AS n_words",
        "size(array_distinct(words)) AS n_distinct",
        "size(sentences) AS n_sentences",
    )


def _content_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_stop_words(spark, data_dir).drop_rows(
        word_totals(spark, data_dir), "word"
    )


def top_content_words(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent content words across all speeches, including ties."""
    return top_with_ties(_content_word_totals(spark, data_dir), k)


def top_words_by_speech(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent content words per speech, including ties."""
    content_terms = all_stop_words(spark, data_dir).drop_from_arrays(
        word_arrays(spark, data_dir), KEY, "terms"
    )
    return top_k_per_group(
        term_counts(content_terms, KEY, "terms", "word").drop("tf"), [KEY], k
    )


def _with_shares(counts: DataFrame, totals: DataFrame) -> DataFrame:
    joined = lookup_join(counts, totals.withColumnRenamed("n", "total"), "word")
    corpus_share = (col("total") / grand_total(totals)).alias("corpus_share")
    return joined.select(
        KEY, "word", "n", expr("n / total AS word_share_by_doc"), corpus_share
    )


def word_share_by_speech(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each speech's share of each content word's occurrences, and the word's share of the corpus."""
    return _with_shares(
        word_counts(spark, data_dir), materialize(_content_word_totals(spark, data_dir))
    )


def speech_frequency_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test the correlation between each speech's share of a content word and that word's corpus share.

    ``r`` and ``p_value`` are null if there are fewer than three distinct words or either share is constant.
    P-values below 1e-12 are reported as 0. Writes ``word_counts``, ``top_words`` and ``word_shares``.
    """
    store = Store.for_job(spark, out_dir, "speech_frequency_report")
    totals = store.write("word_counts", _content_word_totals(spark, data_dir))
    store.write("top_words", top_with_ties(totals, 10))
    shares = store.write(
        "word_shares", _with_shares(word_counts(spark, data_dir), totals)
    )

    r = when(count("*") >= 3, pearson("corpus_share", "word_share_by_doc"))
    correlations = shares.groupBy(KEY).agg(count("*").alias("n_distinct"), r.alias("r"))
    correlations = correlations.withColumn(
        "p_value", correlation_p_value("r", "n_distinct")
    )
    return correlations.withColumn("p_value", expr("if(p_value < 1e-12, 0D, p_value)"))


def zipf_curve(
    spark: SparkSession, data_dir: str, *, rank_limit: int = 500
) -> DataFrame:
    """Rank each speech's words by count and return term frequencies for ranks below ``rank_limit``."""
    by_count = transform(
        term_frequencies("terms"), lambda entry: struct(-entry.n, entry.alias("cell"))
    )
    ranked = word_arrays(spark, data_dir).select(
        KEY, posexplode(F.slice(sort_array(by_count), 1, rank_limit - 1))
    )
    return ranked.select(KEY, col("pos") + 1, "col.cell.*").toDF(
        KEY, "word_rank", "word", "n", "term_freq"
    )


def speech_tf_idf_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, k: int = 10
) -> DataFrame:
    """Return the top ``k`` words per speech by TF-IDF, including ties.

    Writes ``tf_idf`` for all speeches and words.
    """
    store = Store.for_job(spark, out_dir, "speech_tf_idf_report")
    weights = store.write("tf_idf", tf_idf(word_counts(spark, data_dir), "word"))
    return top_k_per_group(
        weights, [KEY], k, rounded_sort_key("tf_idf", TIE_DECIMALS)
    ).drop("place")
