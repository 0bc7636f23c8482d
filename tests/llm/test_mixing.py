"""Test source mixing against an iterative water-filling reference implementation."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import lit

from corpuslake.llm import jobs, mixing
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    extra_columns_preserved,
    random_text,
)
from tests.support import initial_plan, read_pandas, collect_sorted, write_tables


def plain_size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(sizes, weights, scale, max_repeats):
    targets, budget = dict.fromkeys(sizes, 0.0), scale * sum(sizes.values())
    uncapped = {source for source in sizes if (weights[source] or 0) > 0}
    while uncapped:
        total_weight = sum(weights[source] for source in uncapped)
        targets |= {
            source: budget * weights[source] / total_weight for source in uncapped
        }
        if not (
            capped := {
                source
                for source in uncapped
                if targets[source] > max_repeats * sizes[source]
            }
        ):
            break
        targets |= {source: max_repeats * sizes[source] for source in capped}
        budget, uncapped = (
            budget - sum(targets[source] for source in capped),
            uncapped - capped,
        )
    return targets


def check_report(report_rows, input_rows):
    sizes = Counter()
    for _, text, source in input_rows:
        sizes[source] += plain_size(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, dict(zip(sorted_sources, cycle((5, 2, 1)))), 1.5, 2
    )
    expected = Counter(
        (doc_id, plain_size(text), sizes[source], source)
        for doc_id, text, source in input_rows
    )
    assert (
        Counter(
            (row.doc_id, row.size, row.source_size, row.source) for row in report_rows
        )
        == expected
    )
    for row in report_rows:
        rate = targets[row.source] / max(row.source_size, 1)
        assert row.target == pytest.approx(targets[row.source])
        assert (
            row.taken in (row.size * math.floor(rate), row.size * math.ceil(rate))
            and row.taken <= 2 * row.size
        )
    return targets


def test_word_count_handles_edge_case_and_very_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\vb\fc\x1cd",
        "\U0001f600 \U0001f600\U0001f600",
        "word " * 1_000_000,
    ]
    counts_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", mixing.word_count("text")
    )
    assert collect_sorted(counts_df) == list(enumerate(map(plain_size, texts)))


@pytest.mark.parametrize("scale, most", [(0.3, 1), (1.5, 2), (3.7, 4), (3, 2), (0, 2)])
def test_targets_match_iterative_water_filling(spark, nothing_fits, scale, most):
    rng = random.Random(1)
    sizes = {
        f"s{i}": rng.choice([0, 7, 7, rng.randrange(10**9)]) for i in range(60)
    } | {None: 10**8}
    weights = {
        source: rng.choice([None, 0.0, -1.0] + [1.0, 0.25, 40.0] * 9)
        for source in sizes
    }
    rows = [(source, sizes[source], weights[source]) for source in sizes]
    sources = spark.createDataFrame(
        rows, "source string, source_size bigint, weight double"
    )
    result = mixing.repetition_rates(sources, scale=scale, max_repeats=most).collect()
    assert {row.source: row.target for row in result} == pytest.approx(
        reference_targets(sizes, weights, scale, most)
    )
    assert all(
        row.rate <= most and row.rate * row.source_size == pytest.approx(row.target)
        for row in result
    )


def test_resampling_matches_rates_with_skewed_source(spark, either_size):
    rates = {"hot": 2.25, "thin": 0.1, None: 1.0, "unwanted": 0.0}
    sources_expr = "array('hot', 'hot', 'thin', NULL, 'unwanted', 'unlisted')"
    documents = spark.range(30_000).selectExpr(
        "id AS doc_id", f"{sources_expr}[id % 6] AS source"
    )
    rates_df = spark.createDataFrame(list(rates.items()), "source string, rate double")
    mixed = collect_sorted(
        mixing.resample_documents(documents, rates_df, key=["doc_id"])
    )
    copies = Counter((source, copy) for _, source, copy in mixed)
    expected = {
        ("hot", 1): 10_000,
        ("hot", 2): 10_000,
        ("hot", 3): 2500,
        ("thin", 1): 500,
        (None, 1): 5000,
    }
    assert (
        copies == pytest.approx(expected, abs=130)
        and copies["hot", 2] == 10_000
        and len(set(mixed)) == len(mixed)
    )
    assert mixed == collect_sorted(
        mixing.resample_documents(documents.repartition(7), rates_df, key=["doc_id"])
    )
    assert mixed != collect_sorted(
        mixing.resample_documents(documents, rates_df, key=["doc_id"], seed=1)
    )


def test_resampling_preserves_extra_columns(spark):
    documents = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)).withColumns(
        {"source": lit("a"), "rate": lit("mine")}
    )
    mixed = mixing.resample_documents(
        documents, spark.createDataFrame([("a", 2.0)], "source string, rate double")
    )
    assert mixed.columns == documents.columns and extra_columns_preserved(
        mixed.withColumn("copy", lit("copy")).collect()
    )
    expected = [
        (doc_id, copy, text, "mine")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        for copy in (1, 2)
    ]
    assert collect_sorted(mixed.select("doc_id", "copy", "text", "rate")) == expected


def test_job_handles_edge_case_rows(spark, tmp_path, either_size):
    sources = cycle([None, "B", "a", "￿", "\U0001f600", "", "é"])
    texts = [*EDGE_CASE_TEXTS, *(random_text(size, size) for size in range(50))]
    rows = [(doc_id, text, next(sources)) for doc_id, text in enumerate(texts)]
    rows += [
        rows[20],
        rows[20],
        (20, "another text", "a"),
        (None, "no id", None),
        (None, None, "wordless"),
    ]
    input_dir = write_tables(
        tmp_path,
        documents=[dict(zip(("doc_id", "text", "source"), row)) for row in rows],
    )
    check_report(jobs.mixed_sources(spark, input_dir).collect(), rows)


def test_job_approximates_targets_and_writes_mix_table(spark, data_dir, store):
    documents = read_pandas(data_dir, "documents")
    report = jobs.mixed_sources(spark, data_dir, out_dir=store.root)
    report_rows = report.collect()
    targets = check_report(
        report_rows, list(zip(documents.doc_id, documents.text, documents.source))
    )
    mixed = store.read("mix").toPandas()
    for source, word_count in (
        mixed.text.map(plain_size).groupby(mixed.source).sum().items()
    ):
        source_rows = [row for row in report_rows if row.source == source]
        assert word_count == sum(row.taken for row in source_rows)
        assert abs(word_count - targets[source]) <= 2 * math.hypot(
            *(row.size for row in source_rows)
        )
    plan = initial_plan(
        mixing.resample_documents(
            jobs.read_table(spark, data_dir, "documents"), store.read("sources")
        )
    )
    assert not re.search("Python|Arrow|RDD|hashpartitioning", plan)


def test_job_handles_empty_table_and_rejects_infinite_max_repeats(spark, empty_dir):
    assert jobs.mixed_sources(spark, empty_dir).isEmpty()
    with pytest.raises(ValueError, match="max_repeats"):
        jobs.mixed_sources(spark, empty_dir, max_repeats=math.inf)
