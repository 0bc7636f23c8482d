"""Streaming jobs for speeches, messages and reviews.

Each call processes the data that has arrived since the last call with the same store, and returns
the updated table. No watermark is set because late data must never be dropped, so state grows with
the result. Results do not depend on arrival order, batching or restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, posexplode_outer, sort_array

from corpuslake.functions.tokens import words
from corpuslake.functions.values import null_if_missing, utc_date, yes_no
from corpuslake.ml.word_bayes import WordNaiveBayes
from corpuslake.operators.duplicates import deduplicate_by_prefix
from corpuslake.operators.joins import lookup_join
from corpuslake.operators.sentiment import polarity_counts
from corpuslake.operators.word_lists import WordList
from corpuslake.runtime import ship_package
from corpuslake.sources.store import Store
from corpuslake.streaming.tables import StreamTable


def update_word_counts(
    speeches_df: DataFrame, stop_words: WordList, store: Store
) -> DataFrame:
    """Update ``word_counts`` with each word's total count and document frequency, excluding stop words."""
    # Sort each speech's words so that a first occurrence is any word that differs from the previous one.
    sorted_words_df = speeches_df.select(
        "speech_id", sort_array(words("text")).alias("words")
    )
    tokens_df = sorted_words_df.selectExpr(
        "speech_id",
        "inline(arrays_zip(words, concat(array(''), words))) AS (word, before)",
    )
    counts_df = (
        stop_words.drop_rows(tokens_df.filter("word IS NOT NULL"), "word")
        .groupBy("word")
        .agg(expr("count(*) AS n"), expr("count_if(word != before) AS n_speeches"))
    )
    table = StreamTable(
        store, "word_counts", "word string, n bigint, n_speeches bigint", keys=["word"]
    )
    table.catch_up(counts_df)
    return table.read()


def update_first_messages(messages_df: DataFrame, store: Store) -> DataFrame:
    """Update ``first_messages`` with the earliest message and the message count for each prefix.

    A late-arriving message with an earlier ``sent_at`` replaces the stored one. Null timestamps
    sort last, and ties are broken by the lowest id.
    """
    schema = "opening string, message_id bigint, target string, message string, n_seen bigint"
    table = StreamTable(store, "first_messages", schema, keys=["opening"])
    table.catch_up(
        deduplicate_by_prefix(
            messages_df, "message", [isnull("sent_at"), "sent_at", "message_id"]
        )
    )
    return table.read().drop("opening")


def update_predictions(
    messages_df: DataFrame, model: WordNaiveBayes, store: Store
) -> DataFrame:
    """Append each new message's log odds and predicted class to ``predictions`` exactly once."""

    def predict(batch_df: DataFrame) -> DataFrame:
        return model.log_odds(batch_df, "message_id", "message").withColumn(
            "predicted", yes_no(col("log_odds") > 0)
        )

    table = StreamTable(
        store, "predictions", "message_id bigint, log_odds double, predicted string"
    )
    table.catch_up(messages_df, predict)
    return table.read()


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch["review_id"].to_numpy(), return_index=True)[1])


def update_daily_sentiment(
    reviews_df: DataFrame, lexicon_df: DataFrame, store: Store
) -> DataFrame:
    """Update ``daily_sentiment`` with review counts and positive and negative word counts per product and day.

    Reviews are deduplicated by ``review_id``. Reviews with a null ``posted_at`` are dropped.
    """
    ship_package()
    dated_df = reviews_df.filter("posted_at IS NOT NULL").select(
        "review_id",
        "clothing_id",
        utc_date("posted_at").alias("posted_on"),
        null_if_missing("review_text").alias("text"),
    )
    # Streaming dropDuplicates shuffles all duplicates of a key to one task, so deduplicate each Arrow batch first.
    deduplicated_df = dated_df.mapInArrow(
        _deduplicate_batches, dated_df.schema
    ).dropDuplicates(["review_id"])
    tokens_df = deduplicated_df.select(
        "review_id",
        "clothing_id",
        "posted_on",
        posexplode_outer(words("text")).alias("place", "word"),
    )
    polarity_df = lexicon_df.groupBy("word").agg(*polarity_counts())
    daily_df = (
        lookup_join(tokens_df, polarity_df, "word", "left")
        .groupBy("clothing_id", "posted_on")
        .agg(
            expr("count_if(coalesce(place, 0) = 0) AS n_reviews"),
            *(
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("positive", "negative", "net")
            ),
        )
    )
    schema = "clothing_id bigint, posted_on date, n_reviews bigint, positive bigint, negative bigint, net bigint"
    table = StreamTable(
        store, "daily_sentiment", schema, keys=["clothing_id", "posted_on"]
    )
    table.catch_up(daily_df)
    return table.read()
