"""Test deduplication when one id has at least a third of the rows: complete results, and no task gets all its rows."""

from __future__ import annotations

import re

from corpuslake.llm import near_duplicates
from corpuslake.llm.minhash import overlaps
from corpuslake.llm.repeats import remove_repeats
from tests.llm.support import (
    make_documents_df,
    replace_words,
    extra_columns_preserved,
    final_plan,
    random_text,
    parquet_round_trip,
)
from tests.support import settings_changed

# Lower the thresholds so that AQE treats a partition of a few kilobytes as skewed.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def test_texts_sharing_an_id_are_compared_only_with_their_own_candidates(
    spark, monkeypatch, either_size
):
    comparison_count = spark.sparkContext.accumulator(0)

    def overlaps_spy(width, left_texts, right_texts):
        comparison_count.add(len(left_texts))
        return overlaps(width, left_texts, right_texts)

    monkeypatch.setattr(near_duplicates, "overlaps", overlaps_spy)
    hot_rows = [(7, random_text(120, seed)) for seed in range(100)]
    duplicate_rows = [
        (100 + i, replace_words(text, [60])) for i, (_, text) in enumerate(hot_rows)
    ]
    unique_rows = [(doc_id, random_text(120, doc_id)) for doc_id in range(200, 300)]
    documents = make_documents_df(
        spark, [*hot_rows, *duplicate_rows, *unique_rows, (None, hot_rows[0][1])]
    )
    deduped_df = near_duplicates.drop_near_duplicates(documents)
    rows = deduped_df.collect()
    assert sorted((row[:2] for row in rows), key=str) == sorted(
        [min(hot_rows), *unique_rows, (None, hot_rows[0][1])], key=str
    )
    assert deduped_df.columns == documents.columns and extra_columns_preserved(rows)
    assert comparison_count.value == len(duplicate_rows)
    assert re.search(r"WindowGroupLimit .* Partial", final_plan(deduped_df))


def test_remove_repeats_uses_skew_joins_for_heavily_duplicated_row(
    spark, tmp_path, nothing_fits
):
    passage = random_text(40, 1)
    prefix = random_text(30, 2)
    rows = [
        (1, passage),
        *[(2, f"{prefix}|{passage}")] * 6000,
        *((doc_id, random_text(3, doc_id)) for doc_id in range(3, 60)),
    ]
    with settings_changed(spark, LOW_SKEW_THRESHOLD_CONF):
        deduped_df = remove_repeats(
            parquet_round_trip(make_documents_df(spark, rows), tmp_path)
        )
        actual = sorted(
            (row.doc_id, bytes(row.kept).decode()) for row in deduped_df.collect()
        )
    assert actual == [
        (doc_id, f"{prefix}|" if doc_id == 2 else text) for doc_id, text in rows
    ]
    assert final_plan(deduped_df).count("skew=true") == 2
