"""The input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpuslake.runtime import parallelism

# The first column of each table is its key.
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "employees": (
        "employee_id bigint, attrition string, age int, monthly_income int, distance_from_home int, "
        "job_level int, total_working_years int, years_at_company int, past_employers int, "
        "standard_hours int, environment_satisfaction string, job_satisfaction string, "
        "work_life_balance string, business_travel string, overtime string, job_role string"
    ),
    "job_titles": "posting_id bigint, category string, jobtitle string",
    "movie_reviews": "review_key string, review string",
    "review_export": "record_id bigint, file_name string, record_text string",
    "reviews": (
        "review_id bigint, clothing_id bigint, age string, title string, review_text string, "
        "rating int, posted_at timestamp, received_at timestamp"
    ),
    "scored_cases": (
        "case_id bigint, actual string, p_svm double, p_boost double, p_bayes double, p_logit double"
    ),
    "sentiment_lexicon": "word string, lexicon string, sentiment string, score int",
    "sms_score": "message_id bigint, message string, sent_at timestamp",
    "sms_train": "message_id bigint, target string, message string, sent_at timestamp",
    "speeches": "speech_id bigint, file_name string, modified_at timestamp, text string",
    "stop_words": "word string, list_name string",
    "tagged_sentences": "sentence_id bigint, tokens array<struct<word: string, word_class: string>>",
}

_ROW_GROUP_BYTES = 128 << 20
_COALESCE_THRESHOLD_BYTES = 512 << 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def _file_bytes(source_df: DataFrame) -> int:
    return int(source_df._jdf.queryExecution().analyzed().stats().sizeInBytes())


def read_with_parallelism(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for CPU-heavy work, repartitioning by key only if it may have fewer row groups than cores."""
    df = read_table(spark, data_dir, name)
    num_cores = parallelism(spark)
    return (
        df.repartition(num_cores, df.columns[0])
        if _file_bytes(df) < num_cores * _ROW_GROUP_BYTES
        else df
    )


def restore_parallelism(shuffled_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Repartition ``shuffled_df`` if its source is small enough for Spark to coalesce the shuffle partitions.

    Spark sizes partitions by bytes, but even a megabyte of text is expensive to process.
    """
    num_cores = parallelism(source_df.sparkSession)
    return (
        shuffled_df.repartition(num_cores, source_df.columns[0])
        if _file_bytes(source_df) < num_cores * _COALESCE_THRESHOLD_BYTES
        else shuffled_df
    )
