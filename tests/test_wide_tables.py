"""Tests for wide tables (one column per term) and CSV ingestion jobs. All reviews and postings are synthetic."""

from __future__ import annotations

import csv
from itertools import product

import numpy as np
import pytest

from corpuslake.operators.matrices import vectorize
from corpuslake.operators.wide_tables import WideTable
from corpuslake.operators.word_lists import WordList
from corpuslake.plans.reviews.ingest import word_columns_from_csv
from corpuslake.plans.titles.ingest import import_postings
from corpuslake.runtime import materialize
from tests.support import initial_plan, collect_sorted

TERMS = ["ID", "a.b", "back`tick", "id", "never", "zeal", "é"]
COUNTS = np.array(
    [[1, 0, 0, 2, 0, 0, 1], [0, 0, 3, 0, 0, 1, 0], [0] * 7, [1, 1, 1, 1, 0, 1, 4]]
)


def write_csv_folder(folder, *files):
    folder.mkdir()
    for i, rows in enumerate(files):
        with open(folder / f"{i}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator="\n").writerows(
                [["any header"] * len(rows[0]), *rows]
            )
    return str(folder)


def review(review_id, text, age="34"):
    return [review_id, 7, age, "a title", text, 5, "", "2024-01-01T00:00:00Z"]


@pytest.fixture
def table(spark, store):
    rows = [
        (doc_id, "own", [*np.repeat(TERMS, counts).tolist(), "other"])
        for doc_id, counts in enumerate(COUNTS)
    ]
    documents = spark.createDataFrame(rows, "id int, note string, terms array<string>")
    vocab_df = materialize(
        spark.createDataFrame(list(enumerate(TERMS)), "index long, term string")
    )
    WideTable.write(
        store,
        "wide",
        materialize(vectorize(documents, vocab_df, "id")),
        vocab_df,
        "id",
        group_width=3,
    )
    return WideTable.open(store, "wide")


def test_column_groups_reconstruct_full_matrix(table):
    assert [table.group(group_id).columns for group_id in table.groups] == [
        ["id", "note", "w1_ID", "w2_a.b", "w3_back`tick"],
        ["id", "w4_id", "w5_never", "w6_zeal"],
        ["id", "w7_é"],
    ]
    assert collect_sorted(table.select(TERMS)) == [
        (doc_id, "own", *counts) for doc_id, counts in enumerate(COUNTS)
    ]
    expected_stats = zip(
        range(7),
        TERMS,
        COUNTS.sum(axis=0),
        (COUNTS > 0).sum(axis=0),
        (COUNTS == 0).sum(axis=0),
    )
    assert collect_sorted(table.figures()) == list(expected_stats)


def test_select_prunes_unused_groups_and_columns(table):
    result = table.select(["é", "ID"])
    assert result.columns == ["id", "note", "w7_é", "w1_ID"]
    assert not any(
        "group-00001" in file for file in result.inputFiles()
    ) and "w2_" not in initial_plan(result)
    with pytest.raises(KeyError, match="other"):
        table.select(["id", "other"])


def test_word_columns_from_csv_handles_duplicates_quotes_and_newlines(
    spark, store, tmp_path
):
    duplicate = review(1, 'Age, "age"\nand RATING sooo x b2b', age=" 41.5 ")
    rows = [
        duplicate,
        review(2, "rating the rating sooo x b2b", "forty"),
        review(3, "NA"),
        review(4, "once"),
    ]
    folder = write_csv_folder(tmp_path / "reviews", [duplicate], rows)
    result = word_columns_from_csv(
        spark, folder, WordList.standard(spark), store.root, min_count=2
    )
    assert collect_sorted(result) == [("age", 1, 2, 1, 1), ("rating", 2, 3, 2, 0)]
    stored = WideTable.open(store, "word_columns").group(0)
    assert stored.columns == [
        "review_id",
        "clothing_id",
        "age",
        "rating",
        "w1_age",
        "w2_rating",
    ]
    assert collect_sorted(stored) == [(1, 7, 41, 5, 2, 1), (2, 7, None, 5, 0, 2)]
    assert word_columns_from_csv(spark, folder, WordList.standard(spark)).isEmpty()


@pytest.mark.slow
def test_word_columns_scale_to_thirty_thousand_words(spark, store, tmp_path):
    words = [
        "q" + "".join(letters) for letters in product(*["bcdfghjklm", "aeiou"] * 3)
    ][:30_000]
    reviews = [review(i, " ".join(words[i::20] * 10)) for i in range(20)]
    folder = write_csv_folder(tmp_path / "reviews", [*reviews, review(20, words[-1])])
    result = word_columns_from_csv(spark, folder, WordList.standard(spark), store.root)
    expected = [
        (word, position, 10, 1, 20) for position, word in enumerate(words[:-1], 1)
    ]
    assert collect_sorted(result) == [*expected, (words[-1], 30_000, 11, 2, 19)]
    stored = WideTable.open(store, "word_columns").select([words[0], words[-1]])
    assert [(row[0], *row[-2:]) for row in collect_sorted(stored) if any(row[-2:])] == [
        (0, 10, 0),
        (19, 0, 10),
        (20, 0, 1),
    ]


def test_import_postings_preserves_text_and_encodes_categories(spark, store, tmp_path):
    first = [[1, "trades", ' Cook, "nights"\nC:\\new '], [2, "", "NA"]]
    second = [
        [3, "Trades", ""],
        [4, "école", "Tutor"],
        [5, "trades", "Tutor"],
        [6, "NA", "x"],
    ]
    result = import_postings(
        spark, write_csv_folder(tmp_path / "postings", first, second), store.root
    )
    assert (
        collect_sorted(result)
        == collect_sorted(store.read("postings"))
        == [
            (1, "trades", 2, ' Cook, "nights"\nC:\\new '),
            (2, None, None, "NA"),
            (3, "Trades", 1, None),
            (4, "école", 3, "Tutor"),
            (5, "trades", 2, "Tutor"),
            (6, "NA", 0, "x"),
        ]
    )
    assert collect_sorted(store.read("category_levels")) == [
        ("NA", 0),
        ("Trades", 1),
        ("trades", 2),
        ("école", 3),
    ]


def test_large_table_is_written_and_aggregated_without_building_wide_rows(
    spark, table, store, monkeypatch
):
    monkeypatch.setattr("corpuslake.operators.wide_tables._MOST_CELLS_ROW_BY_ROW", 0)
    monkeypatch.delattr("corpuslake.operators.wide_tables.to_wide")
    rows = [
        (doc_id, "own", np.repeat(TERMS, counts).tolist())
        for doc_id, counts in enumerate(COUNTS)
    ]
    vectors_df = vectorize(
        spark.createDataFrame(rows, "id int, note string, terms array<string>"),
        table.terms,
        "id",
    )
    WideTable.write(
        store, "large", materialize(vectors_df), table.terms, "id", group_width=3
    )
    large_table = WideTable.open(store, "large")
    assert [large_table.group(i).dtypes for i in large_table.groups] == [
        table.group(i).dtypes for i in table.groups
    ]
    assert collect_sorted(large_table.select(TERMS)) == collect_sorted(
        table.select(TERMS)
    )
    assert collect_sorted(large_table.figures()) == collect_sorted(table.figures())
