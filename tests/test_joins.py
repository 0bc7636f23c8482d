"""Test that broadcast and salted lookup joins return the same rows, and that salting distributes hot keys."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import explode, spark_partition_id

from corpuslake.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    lookup_join,
)
from corpuslake.operators.word_lists import WordList
from tests.support import initial_plan, collect_sorted, settings_changed


@pytest.fixture
def skewed(spark):
    return spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 500 END AS key", "id"
    )


@pytest.fixture
def table(spark):
    return (
        spark.range(400)
        .union(spark.range(7, 9))
        .selectExpr("id AS key", "id * 2 AS value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join(skewed, table, either_size, how):
    assert collect_sorted(lookup_join(skewed, table, "key", how)) == collect_sorted(
        skewed.join(table, "key", how)
    )


def test_hot_and_null_keys_are_distributed_across_partitions(
    skewed, table, nothing_fits
):
    partition_sizes_df = (
        lookup_join(skewed, table, "key", "left").groupBy(spark_partition_id()).count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) < 2000


def test_salting_does_not_overwrite_existing_columns(skewed, table, nothing_fits):
    left_df = skewed.withColumnRenamed("id", "_salt")
    right_df = table.withColumnRenamed("value", "_pieces")
    assert collect_sorted(lookup_join(left_df, right_df, "key")) == collect_sorted(
        left_df.join(right_df, "key")
    )


def test_broadcast_depends_on_measured_table_size(spark, skewed, table):
    wide_df = spark.range(10).selectExpr(
        "id AS key", "array_repeat(repeat('x', 1000), 10) AS texts"
    )
    with settings_changed(spark, {BROADCAST_LIMIT_SETTING: "50000"}):
        assert fits_broadcast(table) and not fits_broadcast(wide_df)
        assert "SortMergeJoin" not in initial_plan(lookup_join(skewed, table, "key"))
        assert "SortMergeJoin" in initial_plan(lookup_join(skewed, wide_df, "key"))


def test_word_list_filter_preserves_order_and_duplicates(spark, either_size):
    stop_words = WordList(
        spark.createDataFrame([("the",), ("the",), ("it's",)], "word string"),
        extra=["get"],
    )
    docs_df = spark.createDataFrame(
        [(1, ["b", "the", "a", "get", "b"]), (2, ["it's"]), (3, [])],
        "id int, words array<string>",
    )
    assert collect_sorted(stop_words.drop_from_arrays(docs_df, "id", "words")) == [
        (1, ["b", "a", "b"]),
        (2, []),
        (3, []),
    ]
    tokens_df = docs_df.select("id", explode("words").alias("word"))
    assert collect_sorted(stop_words.drop_rows(tokens_df, "word")) == [
        (1, "a"),
        (1, "b"),
        (1, "b"),
    ]
