"""Ingest CSV exports of reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from corpuslake.operators.wide_tables import WideTable
from corpuslake.operators.word_lists import WordList
from corpuslake.plans.reviews.inputs import KEY, MIN_COUNT
from corpuslake.plans.reviews.vocabulary import bags_of_words
from corpuslake.runtime import materialize
from corpuslake.sources.csv_files import parse_records, read_csv
from corpuslake.sources.store import Store
from corpuslake.sources.tables import SCHEMAS, read_with_parallelism

# Header line and schema of an export file.
EXPORT_HEADER = "V1,Clothing ID,Age,Title,Review Text,Rating"
EXPORT_SCHEMA = "review_id bigint, clothing_id bigint, age bigint, title string, review_text string, rating bigint"


def review_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw CSV review records and assign each a ``status`` of ``ok``, ``malformed`` or ``bad_id``.

    Writes valid, typed records to ``reviews`` and the rest to ``quarantine`` with their file name
    and raw text, so that no record is silently dropped.
    """
    store = Store.for_job(spark, out_dir, "review_csv_ingest")
    records = read_with_parallelism(spark, data_dir, "review_export").filter(
        col("record_text") != EXPORT_HEADER
    )
    parsed = parse_records(records, "record_text", EXPORT_SCHEMA)
    fields = parsed.drop(*records.columns, "well_formed").columns
    status = (
        when(~col("well_formed"), "malformed")
        .when(isnull("review_id"), "bad_id")
        .otherwise("ok")
    )
    is_valid = col("status") == "ok"
    masked_cols = {"record_text": when(~is_valid, col("record_text"))} | {
        name: when(is_valid, col(name)) for name in fields
    }
    validated = materialize(
        parsed.withColumn("status", status).withColumns(masked_cols)
    )

    store.write("reviews", validated.filter(is_valid).select("record_id", *fields))
    store.write(
        "quarantine", validated.filter(~is_valid).select(*records.columns, "status")
    )
    return validated.select("record_id", "status", *fields)


def word_columns_from_csv(
    spark: SparkSession,
    csv_dir: str,
    stop_words: WordList,
    out_dir: str | None = None,
    *,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Read review CSV files and write a feature table with one count column per frequent informative word.

    Writes ``vocabulary``, and ``word_columns`` as a :class:`WideTable` of any width. Returns statistics for each
    stored word column: its ``total``, and the number of reviews with and without the word.
    """
    store = Store.for_job(spark, out_dir, "word_columns_from_csv")
    metadata_cols = (KEY, "clothing_id", "age", "rating")
    records = materialize(
        read_csv(spark, csv_dir, SCHEMAS["reviews"])
        .select(*metadata_cols, "review_text")
        .distinct()
    )
    vectorized, vocab = bags_of_words(records, stop_words, min_count, store)
    column_stats = WideTable.write(
        store, "word_columns", materialize(vectorized), vocab, KEY
    ).figures()
    return column_stats.selectExpr(
        "term AS word",
        "int(index) + 1 AS column_no",
        "total",
        "n_positive AS n_reviews",
        "n_zero",
    )
