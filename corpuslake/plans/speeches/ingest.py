"""Ingest transcripts from plain text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from corpuslake.functions.tokens import words
from corpuslake.functions.values import percent_label
from corpuslake.operators.frequency import count_by, grand_total, top_with_ties
from corpuslake.operators.ordering import number_rows
from corpuslake.operators.tokenize import explode_words
from corpuslake.operators.word_lists import WordList
from corpuslake.runtime import materialize
from corpuslake.sources.store import Store
from corpuslake.sources.text_files import read_documents, read_lines


def ingest_folder(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    *,
    recursive: bool = False,
) -> DataFrame:
    """Load a folder of ``.txt`` transcripts, optionally recursively, numbered from 1 in file name order.

    Writes ``documents`` and ``words`` (one row per token). Returns the character, word and
    distinct word counts for each document.
    """
    store = Store.for_job(spark, out_dir, "ingest_folder")
    files = materialize(read_documents(spark, folder, recursive=recursive))
    # Number the file names and join the IDs back to avoid sorting the full text.
    file_ids = number_rows(files.select("file_name"), ["file_name"], "speech_no")
    documents = store.write(
        "documents",
        files.join(file_ids, "file_name").select("speech_no", "file_name", "text"),
    )
    store.write("words", explode_words(documents.select("speech_no", "text")))
    return documents.withColumn("words", words("text")).selectExpr(
        "file_name",
        "speech_no",
        "bigint(length(text)) AS n_chars",
        "bigint(size(words)) AS n_words",
        "bigint(size(array_distinct(words))) AS n_distinct",
    )


def file_top_words(
    spark: SparkSession,
    path: str,
    stop_words: WordList,
    out_dir: str | None = None,
    *,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` content words and their shares for a text file of any size, including ties.

    Writes ``word_counts``, which includes stop words.
    """
    store = Store.for_job(spark, out_dir, "file_top_words")
    counts = store.write(
        "word_counts", count_by(explode_words(read_lines(spark, path)), "word")
    )
    content_counts = stop_words.drop_rows(counts, "word")
    n, total = col("n"), col("total")
    top_words = top_with_ties(content_counts, k).withColumn(
        "total", grand_total(content_counts)
    )
    return top_words.select(
        "word", n, (n / total).alias("share"), percent_label(n, total).alias("label")
    )
