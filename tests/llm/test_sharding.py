"""Tests for building the shard lookup table and assigning rows to shards."""

from __future__ import annotations

from collections import Counter

import pytest
import xxhash

from corpuslake.llm import jobs
from corpuslake.llm.sharding import (
    assign_shards,
    build_lookup_table,
    slot_preferences,
    shard_names,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    extra_columns_preserved,
)
from tests.support import initial_plan, read_pandas


def test_slots_are_assigned_round_robin_by_preference():
    preferences = {shard: list(slot_preferences(shard, 31)) for shard in "abc"}
    expected = [None] * 31
    assert all(sorted(slots) == list(range(31)) for slots in preferences.values())
    for i in range(31):
        shard = "abc"[i % 3]
        expected[
            next(slot for slot in preferences[shard] if expected[slot] is None)
        ] = shard
    assert build_lookup_table("cab", 31) == expected


def test_shards_are_balanced_and_adding_a_shard_remaps_few_slots():
    before = build_lookup_table(shard_names(50))
    after = build_lookup_table(shard_names(51))
    assert set(Counter(before).values()) == {1310, 1311}
    assert sum(old != new for old, new in zip(before, after)) / len(before) < 1.5 / 51


@pytest.mark.parametrize(
    ("shards", "slots"),
    [("ab", 65_536), ("ab", 1), ("", 7), ("aa", 7), ("abc", 2), ("a", 2**31 - 1)],
)
def test_lookup_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_assigns_edge_case_rows_without_shuffle(spark):
    documents_df = make_documents_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS, -3),
            (None, "a"),
            (None, "b"),
            (2, "again"),
            (2, "again"),
        ],
    )
    lookup_table = build_lookup_table("abc", 31)
    sharded_df = assign_shards(
        documents_df.selectExpr("*", "1 AS Slot", "2 AS shard"), "abc", slots=31
    )
    assert "BroadcastHashJoin" in initial_plan(
        sharded_df
    ) and "hashpartitioning" not in initial_plan(sharded_df)
    rows = sharded_df.collect()
    assert sharded_df.columns == [*documents_df.columns, "slot", "shard"]
    assert len(rows) == documents_df.count() and extra_columns_preserved(rows)
    for row in rows:
        digest = xxhash.xxh64_digest(str(row.doc_id).encode(), 42)
        id_hash = 42 if row.doc_id is None else int.from_bytes(digest, signed=True)
        assert (row.slot, row.shard) == (id_hash % 31, lookup_table[id_hash % 31])


def test_job_writes_every_document_to_its_shard(spark, small_dir, store):
    rows = jobs.document_shards(
        spark, small_dir, shards=4, out_dir=store.root
    ).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        read_pandas(small_dir, "documents").doc_id
    )
    stored_rows = spark.read.parquet(
        f"{store.path('shards')}/shard=shard-00002"
    ).collect()
    assert {row.doc_id for row in stored_rows} == {
        row.doc_id for row in rows if row.shard == "shard-00002"
    }
