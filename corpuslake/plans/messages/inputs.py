"""Shared input loaders for the SMS training and scoring sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from corpuslake.operators.duplicates import deduplicate_by_prefix
from corpuslake.sources.tables import (
    restore_parallelism,
    read_with_parallelism,
    read_table,
)

KEY = "message_id"


def deduplicated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the training set by message prefix, keeping the lowest ID; ``n_seen`` counts rows per prefix."""
    raw_df = read_table(spark, data_dir, "sms_train")
    return restore_parallelism(
        deduplicate_by_prefix(raw_df.drop("sent_at"), "message", [KEY]).drop("opening"),
        raw_df,
    )


def labeled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`deduplicated_messages` with target exactly ``yes`` or ``no``, adding boolean ``actual``."""
    return filter_labeled(deduplicated_messages(spark, data_dir))


def filter_labeled(messages: DataFrame) -> DataFrame:
    """Build :func:`labeled_messages` from an already deduplicated DataFrame."""
    return (
        messages.filter("target IN ('yes', 'no')")
        .drop("n_seen")
        .withColumn("actual", col("target") == "yes")
    )


def union_scoring_messages(train: DataFrame, data_dir: str) -> DataFrame:
    """Union ``train`` with the full scoring set, setting each row's ``origin`` to ``train`` or ``score``."""
    scoring = read_with_parallelism(
        train.sparkSession, data_dir, "sms_score"
    ).selectExpr("'score' AS origin", KEY, "message")
    return train.select(lit("train").alias("origin"), "*").unionByName(
        scoring, allowMissingColumns=True
    )
