"""Tokenize text into arrays of words, sentences and n-grams. Null text produces an empty array."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    zip_with,
)

from corpuslake.functions.values import ColumnOrName, as_column

# Letters and digits with inner apostrophes. The possessive quantifier avoids a stack overflow on long matches.
WORD_PATTERN = r"[\p{L}\p{N}]+(?:['’][\p{L}\p{N}]+)*+"
SENTENCE_PATTERN = r"[^.!?]+[.!?]*"
ASCII_WHITE_SPACE = " \t\n\x0b\f\r"


def extract_matches(text: ColumnOrName, pattern: str) -> Column:
    """Return all matches of a Java regular expression, in order of occurrence."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def words(text: ColumnOrName, lowercase: bool = True) -> Column:
    """Extract words without punctuation; hyphens, underscores and combining marks act as delimiters."""
    return extract_matches(lower(text) if lowercase else text, WORD_PATTERN)


def split_on_spaces(text: ColumnOrName) -> Column:
    """Split on spaces and drop empty tokens, preserving case and punctuation."""
    return array_remove(split(coalesce(text, lit("")), " "), "")


def extract_ascii_words(text: ColumnOrName, stop_words: Sequence[str] = ()) -> Column:
    """Extract lowercased ASCII words of two or more characters, excluding ``stop_words`` and words with digits."""
    tokens = extract_matches(
        lower(regexp_replace(text, r"\W+", " ")), r"(?<!\w)[a-z_]{2,}+(?!\w)"
    )
    return (
        F.filter(tokens, lambda token: ~token.isin(*stop_words))
        if stop_words
        else tokens
    )


def distinct_sentences(text: ColumnOrName) -> Column:
    """Return the distinct trimmed, lowercased sentences in order of first occurrence."""
    sentences = extract_matches(lower(text), SENTENCE_PATTERN)
    trimmed = transform(
        sentences, lambda sentence: btrim(sentence, lit(ASCII_WHITE_SPACE))
    )
    return array_distinct(array_remove(trimmed, ""))


def ngrams(tokens_col: str, n: int, separator: str = " ") -> Column:
    """Build the n-grams of the array column ``tokens_col``, joining tokens with ``separator``.

    Takes a column name because the array is read several times and an expression would be re-evaluated.
    """
    num_ngrams = greatest(size(tokens_col) - (n - 1), lit(0))
    joined = F.slice(tokens_col, 1, num_ngrams)
    for start in range(2, n + 1):
        joined = zip_with(
            joined,
            F.slice(tokens_col, start, num_ngrams),
            lambda acc, token: concat(acc, lit(separator), token),
        )
    return joined


def ngrams_up_to(tokens_col: str, max_n: int, separator: str = " ") -> Column:
    """Return the tokens followed by their n-grams of every length up to ``max_n``."""
    return concat(
        tokens_col, *(ngrams(tokens_col, n, separator) for n in range(2, max_n + 1))
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it for every array element."""
    return transform(array(value), func)[0]


def term_frequencies(tokens: ColumnOrName) -> Column:
    """Return a struct of ``term``, count ``n`` and relative frequency ``tf`` per term, in code point order."""

    def count_terms(terms: Column) -> Column:
        def build_entry(end: Column, start: Column) -> Column:
            n = (end - start).cast("bigint")
            return struct(
                terms[start].alias("term"), n.alias("n"), (n / size(terms)).alias("tf")
            )

        def build_entries(ends: Column) -> Column:
            return transform(
                ends,
                lambda end, i: build_entry(end, coalesce(get(ends, i - 1), lit(0))),
            )

        positions = sequence(lit(0), size(terms))
        run_ends = F.filter(
            positions, lambda i: (i > 0) & ~get(terms, i - 1).eqNullSafe(get(terms, i))
        )
        return _evaluate_once(run_ends, build_entries)

    return _evaluate_once(sort_array(tokens), count_terms)


def is_informative(word: ColumnOrName) -> Column:
    """Check that a word consists of two or more letters, with no letter repeated three times in a row."""
    return as_column(word).rlike(r"\A(?=\p{L}{2,}+\z)(?!.*?(.)\1\1)")
