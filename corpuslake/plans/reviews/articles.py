"""Per-product keyword and sentiment analysis of clothing reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from corpuslake.functions.statistics import pearson
from corpuslake.functions.values import rounded_sort_key
from corpuslake.operators.frequency import count_by, top_k_per_group
from corpuslake.operators.sentiment import negation_aware_score, scored_words
from corpuslake.operators.weighting import TIE_DECIMALS, tf_idf, with_pooled_tf
from corpuslake.plans.reviews.inputs import informative_words, reviews
from corpuslake.plans.word_lists import lexicons
from corpuslake.runtime import materialize


def clothing_keywords(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` informative words by TF-IDF in each product's combined reviews, including ties."""
    tokens = informative_words(spark, data_dir, "clothing_id").filter(
        "clothing_id IS NOT NULL"
    )
    weights = tf_idf(
        with_pooled_tf(
            materialize(count_by(tokens, "clothing_id", "word")), "clothing_id"
        ),
        "word",
    )
    top_words = top_k_per_group(
        weights, ["clothing_id"], k, rounded_sort_key("tf_idf", TIE_DECIMALS)
    )
    return top_words.select("clothing_id", "word", "n", "tf_idf")


def clothing_sentiment_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between negation-aware sentiment and star rating for each product."""
    is_valid = expr("clothing_id IS NOT NULL AND rating BETWEEN 1 AND 5")
    rated_reviews = reviews(
        spark, data_dir, "clothing_id", "rating", "review_text", where=is_valid
    )
    scored = negation_aware_score(
        rated_reviews, scored_words(lexicons(spark, data_dir)), "review_text"
    )
    product_stats = scored.groupBy("clothing_id").agg(
        expr("count(*) AS n_reviews"),
        expr("avg(rating) AS mean_rating"),
        expr("avg(sentiment) AS mean_sentiment"),
        pearson("rating", "sentiment").alias("r"),
    )
    return product_stats.withColumn("r", expr("if(abs(r) <= 1e-9, 0D, r)"))
