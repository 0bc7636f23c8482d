"""Tokenize documents into tidy tables with one row per word, bigram, sentence or term count.

The ``explode_*`` functions drop the text column and repeat the document's other columns in every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, posexplode, posexplode_outer, size

from corpuslake.functions.cleaning import clean_words
from corpuslake.functions.stemming import all_stemmed
from corpuslake.functions.tokens import (
    distinct_sentences,
    is_informative,
    term_frequencies,
    words,
)
from corpuslake.functions.values import ColumnOrName
from corpuslake.operators.word_lists import WordList

MIN_STEM_LENGTH = 3


def _non_text_columns(documents: DataFrame, text_col: str) -> list[str]:
    return [column for column in documents.columns if column != text_col]


def explode_words(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Return one row per word occurrence, with the 1-based ``word_no`` and the ``word``."""
    other_cols = _non_text_columns(documents, text_col)
    exploded = documents.select(
        *other_cols, posexplode(words(text_col)).alias("_place", "word")
    )
    return exploded.select(*other_cols, expr("_place + 1 AS word_no"), "word")


def explode_words_with_previous(
    documents: DataFrame, text_col: str = "text", *, keep_empty: bool = False
) -> DataFrame:
    """Like :func:`explode_words`, but add the ``previous`` word, which is null at the start of a document.

    With ``keep_empty``, a document without words produces one row whose ``word`` is null.
    """
    other_cols = _non_text_columns(documents, text_col)
    tokenized = documents.select(*other_cols, words(text_col).alias("_words"))
    paired = posexplode(expr("arrays_zip(_words, concat(array(string(NULL)), _words))"))
    exploded = tokenized.select(*other_cols, paired.alias("_place", "_pair"))
    fields = ("_place + 1 AS word_no", "_pair.`1` AS previous", "_pair._words AS word")
    tokens = exploded.select(*other_cols, *map(expr, fields))
    return tokens.filter(
        "word IS NOT NULL OR word_no = 1" if keep_empty else "word IS NOT NULL"
    )


def explode_bigrams(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Return one row per pair of adjacent words, with ``word1``, ``word2`` and the space-separated ``bigram``."""
    pairs = explode_words_with_previous(documents, text_col).filter(
        "previous IS NOT NULL"
    )
    fields = (
        "previous AS word1",
        "word AS word2",
        "concat(previous, ' ', word) AS bigram",
    )
    return pairs.select(*_non_text_columns(documents, text_col), *map(expr, fields))


def explode_sentences(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Return one row per distinct ``sentence`` in a document, with the 1-based ``sentence_no`` and ``n_sentences``."""
    other_cols = _non_text_columns(documents, text_col)
    tokenized = documents.select(
        *other_cols, distinct_sentences(text_col).alias("_sentences")
    )
    with_counts = tokenized.withColumn("n_sentences", size("_sentences"))
    # With an inner explode, Catalyst would split the text a second time to filter out empty arrays.
    exploded = with_counts.select(
        *other_cols,
        "n_sentences",
        posexplode_outer("_sentences").alias("_place", "sentence"),
    )
    numbered = exploded.select(
        *other_cols, expr("_place + 1 AS sentence_no"), "n_sentences", "sentence"
    )
    return numbered.filter("sentence IS NOT NULL")


def filter_informative(df: DataFrame, stop_words: WordList, *columns: str) -> DataFrame:
    """Keep rows where each of ``columns`` contains an informative word that is not a stop word."""
    df = stop_words.drop_rows(df, *columns)
    for column in columns:
        df = df.filter(is_informative(column))
    return df


def term_counts(
    documents: DataFrame, key: str, terms: ColumnOrName, output_col: str = "term"
) -> DataFrame:
    """Return one row per document and distinct term: ``key``, ``output_col``, count ``n`` and term frequency ``tf``.

    Terms are counted within each document's row, which avoids a shuffle.
    """
    return documents.select(
        key, inline(term_frequencies(terms)).alias(output_col, "n", "tf")
    )


def tokenize_and_clean(
    documents: DataFrame, key: str, text_col: str, stop_words: WordList
) -> DataFrame:
    """Replace the text column with ``terms``, an array of cleaned words with stop words removed."""
    return stop_words.drop_from_arrays(
        documents.withColumn("terms", clean_words(text_col)).drop(text_col),
        key,
        "terms",
    )


def tokenize_and_stem(
    documents: DataFrame,
    key: str,
    text_col: str,
    stop_words: WordList,
    min_length: int = MIN_STEM_LENGTH,
) -> DataFrame:
    """Replace the text column with ``terms``, an array of words stemmed after cleaning and stop word removal."""
    stems = tokenize_and_clean(documents, key, text_col, stop_words).withColumn(
        "terms", all_stemmed("terms")
    )
    return stems.withColumn(
        "terms", expr(f"filter(terms, term -> length(term) >= {min_length})")
    )
