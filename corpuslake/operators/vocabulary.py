"""Build, prune and index vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, size, when

from corpuslake.functions.values import share_ceil, share_floor
from corpuslake.operators.ordering import number_rows


def vocabulary(documents: DataFrame) -> DataFrame:
    """Return each distinct ``term`` in the array column ``terms``, with its ``term_count`` and ``doc_count``.

    Only partial counts per term are shuffled, never documents.
    """
    # Append each document's distinct terms to its full term array so one aggregation computes both counts.
    with_length = documents.withColumn("length", size("terms"))
    exploded = with_length.selectExpr(
        "length", "posexplode(concat(terms, array_distinct(terms))) AS (pos, term)"
    )
    return exploded.groupBy("term").agg(
        expr("count_if(pos < length) AS term_count"),
        expr("count_if(pos >= length) AS doc_count"),
    )


def prune(
    terms: DataFrame,
    n_documents: int,
    *,
    min_count: int = 1,
    min_share: float = 0.0,
    max_share: float = 1.0,
) -> DataFrame:
    """Keep terms with at least ``min_count`` occurrences and a document frequency within the inclusive bounds."""
    min_docs = share_ceil(lit(n_documents), min_share)
    max_docs = share_floor(lit(n_documents), max_share)
    return terms.filter(
        (col("term_count") >= min_count) & col("doc_count").between(min_docs, max_docs)
    )


def merge_rare_terms(
    totals: DataFrame, term_col: str, min_count: int, bucket: str = "infrequent"
) -> DataFrame:
    """Merge terms whose ``n`` is below ``min_count`` into a single ``bucket`` term, summing all other columns."""
    merged_term = (
        when(col("n") < min_count, bucket).otherwise(col(term_col)).alias(term_col)
    )
    return totals.groupBy(merged_term).agg(
        *(F.sum(name).alias(name) for name in totals.columns if name != term_col)
    )


def assign_term_indices(terms: DataFrame, term_col: str = "term") -> DataFrame:
    """Add a 0-based ``index`` to a table of distinct terms, in code point order."""
    return number_rows(terms, [term_col], "index").withColumn("index", col("index") - 1)
