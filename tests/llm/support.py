"""Synthetic texts and tables for testing the training-data operators."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import initial_plan

SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ta", "ri", "vo", "é", "ßa", "du", "pe")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "a",
    "x" * 3000,
    "ab" * 700 + " " * 90,
    "it's we'll they'Re I'd've 'm ''s don't'",
    "1234 ３４ ½ ²",
    "no-break\u00a0space\u200bzero\u3000wide\u0085next\x1c\x00",
    "e\u0301 İstanbul ẞ \U0001f600\U0001f3fd 漢字かな \ufffd \U0010ffff",
    "before<|endoftext|> after <|endoftext|><|endoftext|>'s <|endoftext",
    "▁marked ▁▁spaces▁",
]

# Names that operators use for their intermediate columns.
CONFLICTING_COLUMNS = [
    "record",
    "result",
    "digest",
    "copy",
    "number",
    "bytes",
    "version",
    "others",
    "spans",
    "label",
    "odd.name",
]


def random_words(
    count: int, seed: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(count: int, seed: int, syllables: Sequence[str] = SYLLABLES) -> str:
    return " ".join(random_words(count, seed, syllables))


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}x{tag}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ids and texts in up to three partitions, with extra columns set to their own names."""
    df = spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def extra_columns_preserved(rows: Sequence) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def parquet_round_trip(documents_df: DataFrame, directory: Path) -> DataFrame:
    documents_df.write.parquet(str(directory / "documents"))
    return documents_df.sparkSession.read.parquet(str(directory / "documents"))


def final_plan(df: DataFrame) -> str:
    """Return the final executed plan of a DataFrame that has already been collected."""
    return initial_plan(df).split("== Initial Plan ==")[0]
