"""Ingest job postings from CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpuslake.operators.joins import lookup_join
from corpuslake.operators.vocabulary import assign_term_indices
from corpuslake.sources.csv_files import read_csv
from corpuslake.sources.store import Store
from corpuslake.sources.tables import SCHEMAS


def import_postings(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Read ``posting_id``, ``category`` and ``jobtitle``, ignoring header names, and label-encode the category.

    Only empty fields are treated as null; all other text is preserved. ``category_code`` indexes the categories
    from 0 in code point order. Writes the typed ``postings`` and their ``category_levels``.
    """
    store = Store.for_job(spark, out_dir, "import_postings")
    postings = read_csv(spark, folder, SCHEMAS["job_titles"], missing=[""])
    levels = assign_term_indices(
        postings.select("category").dropna().distinct(), "category"
    )
    levels = store.write(
        "category_levels", levels.selectExpr("category", "int(index) AS category_code")
    )
    encoded = lookup_join(postings, levels, "category", "left")
    return store.write(
        "postings",
        encoded.select("posting_id", "category", "category_code", "jobtitle"),
    )
