"""Lexicon-based sentiment analysis of the speeches. Stop words are not removed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from corpuslake.functions.values import divide_round_half_even
from corpuslake.operators.frequency import count_by, grand_total, top_with_ties
from corpuslake.operators.joins import lookup_join
from corpuslake.operators.sentiment import (
    NEGATORS,
    course_by_block,
    labeled_words,
    polar_words,
    scored_words,
)
from corpuslake.operators.tokenize import (
    explode_bigrams,
    explode_sentences,
    explode_words,
)
from corpuslake.plans.speeches.inputs import KEY, speeches, word_totals
from corpuslake.plans.word_lists import lexicons
from corpuslake.runtime import materialize
from corpuslake.sources.store import Store


def speech_sentiment_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    block_size: int = 30,
) -> DataFrame:
    """Count positive and negative words per block of each speech, using two lexicons for comparison.

    Writes ``sentiment_course``, partitioned by lexicon.
    """
    store = Store.for_job(spark, out_dir, "speech_sentiment_report")
    polarities = polar_words(lexicons(spark, data_dir), "polarity", "emotion")
    trajectory = course_by_block(
        explode_words(speeches(spark, data_dir)), polarities, KEY, block_size
    )
    return store.write("sentiment_course", trajectory, partition_by=["lexicon"]).select(
        trajectory.columns
    )


def emotion_totals(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` emotions across all speeches, including ties. A word can count toward several."""
    matched = word_totals(spark, data_dir).join(
        labeled_words(lexicons(spark, data_dir), "emotion"), "word"
    )
    return top_with_ties(
        materialize(matched.groupBy("sentiment").agg(F.sum("n").alias("n"))), k
    )


def top_sentiment_words(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent positive or negative words in a single ranking, including ties."""
    matched = word_totals(spark, data_dir).join(
        labeled_words(lexicons(spark, data_dir), "polarity"), "word"
    )
    return top_with_ties(
        materialize(matched.groupBy("word", "sentiment").agg(F.sum("n").alias("n"))), k
    )


def negation_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wrongly signed sentiment contribution of each scored word that directly follows a negator."""
    negated = explode_bigrams(speeches(spark, data_dir)).filter(
        col("word1").isin(*NEGATORS)
    )
    counts = count_by(negated, "word1", "word2").toDF("negator", "word", "n")
    matched = lookup_join(counts, scored_words(lexicons(spark, data_dir)), "word")
    totals = matched.groupBy("negator", "word", "score").agg(F.sum("n").alias("n"))
    return totals.withColumn("contribution", expr("n * score"))


def speech_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numbered, lowercased sentences, deduplicated within each speech."""
    return explode_sentences(speeches(spark, data_dir)).drop("n_sentences")


def sentence_progress_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum scores by relative sentence position (in percent), so speeches of different lengths are comparable."""
    progress = divide_round_half_even(
        expr("100L * sentence_no"), col("n_sentences")
    ).cast("int")
    sentences = explode_sentences(speeches(spark, data_dir)).select(
        KEY, progress.alias("progress"), "sentence"
    )
    matched = lookup_join(
        explode_words(sentences, "sentence"),
        scored_words(lexicons(spark, data_dir)),
        "word",
    )
    return matched.groupBy(KEY, "progress").agg(F.sum("score").alias("score_sum"))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lexicon's size and the fraction of corpus tokens it covers."""
    totals = materialize(word_totals(spark, data_dir))
    entries = count_by(lexicons(spark, data_dir), "lexicon", "word").withColumnRenamed(
        "n", "entries"
    )
    lexicon_stats = (
        entries.join(totals, "word", "left")
        .groupBy("lexicon")
        .agg(
            expr("sum(entries) AS n_entries"),
            expr("count(*) AS n_words"),
            expr("count(n) AS n_words_found"),
            expr("coalesce(sum(n), 0) AS n_hits"),
        )
    )
    return lexicon_stats.withColumn("coverage", col("n_hits") / grand_total(totals))
