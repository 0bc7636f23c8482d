"""Test the pipeline and the behavior shared by all jobs. All documents are synthetic."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from corpuslake.llm import jobs
from corpuslake.llm.__main__ import main
from corpuslake.plans.statements import load_sql
from tests.llm.support import (
    make_documents_df,
    replace_words,
    extra_columns_preserved,
    final_plan,
    random_text,
    parquet_round_trip,
)
from tests.llm.test_tokens import library_ids
from tests.support import assert_same_table, collect_sorted


@pytest.mark.parametrize("job", [jobs.archived_pages, jobs.near_duplicate_components])
def test_job_matches_reference_sql(spark, data_dir, job):
    with duckdb.connect() as connection:
        for name in jobs.SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        assert_same_table(
            job(spark, data_dir).toArrow(), pa.table(connection.sql(load_sql(job)))
        )


def test_empty_tables_give_empty_results(spark, tmp_path):
    for name, schema in jobs.SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda job: job(spark, str(tmp_path)).collect(),
            [corpus_pipeline.run, *jobs.JOBS.values()],
        )
        assert list(results) == [[]] * (1 + len(jobs.JOBS))


def test_each_stage_processes_previous_stage_output(spark, store, tmp_path):
    item = random_text(12, 1000)
    passage = random_text(60, 1001)
    texts = {doc_id: random_text(150, doc_id) for doc_id in range(40)}
    texts |= {
        40: None,
        41: "12345 !!!",
        42: texts[1],
        43: replace_words(texts[2], [70]),
        44: f"{random_text(150, 44)}#{passage}",
        45: f"{random_text(150, 45)}.{passage}",
        46: f"{random_text(150, 46)} {item}",
        47: passage,
        48: random_text(40_000, 48),
        None: texts[3],
    }
    spark.createDataFrame([(1, item)], jobs.SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    user_columns = {
        name: lit("own")
        for name in ("score", "kept", "rejected", "contaminated", "item_id")
    }
    docs = make_documents_df(spark, [*texts.items(), (5, texts[5])])
    docs = docs.withColumns(user_columns)
    docs = docs.selectExpr(
        "*", "if(doc_id = 7, NULL, 'aa') AS lang", "bigint(length(text)) AS n_chars"
    )
    expected_dtypes, dropped_ids = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = {row.doc_id for row in docs.select("doc_id").collect()}
        docs = store.write(name, stage(spark, docs, str(tmp_path)))
        rows = docs.collect()
        dropped_ids.append(input_ids - {row.doc_id for row in rows})
        assert docs.dtypes == expected_dtypes and extra_columns_preserved(rows)
        assert all(row[column] == "own" for row in rows for column in user_columns)
    assert dropped_ids == [{40, 41}, {42, 43}, {47}, {46}]

    texts[45] = f"{random_text(150, 45)}."
    assert len(rows) == len(texts) - 6
    assert all(
        (row.text, row.n_chars) == (texts[row.doc_id], len(row.text)) for row in rows
    )
    encoded = corpus_pipeline.tokenize(spark, docs, str(tmp_path)).collect()
    assert [row.token_ids for row in encoded] == library_ids(
        [texts[row.doc_id] for row in encoded]
    )


def test_corpus_without_labeled_text_raises_instead_of_being_dropped(spark):
    unlabeled = make_documents_df(spark, [(1, "words"), (2, None)]).selectExpr(
        "*", "if(doc_id = 2, 'aa', NULL) AS lang"
    )
    with pytest.raises(ValueError, match="no language to learn"):
        corpus_pipeline.keep_identified_languages(spark, unlabeled, "")


@pytest.mark.parametrize(
    "stage",
    [corpus_pipeline.keep_one_of_near_copies, corpus_pipeline.cut_repeated_strings],
)
def test_deduplication_stages_keep_null_and_blank_texts(spark, tmp_path, stage):
    rows = [(1, None), (2, None), (3, ""), (4, ""), (5, " "), (6, random_text(60, 1))]
    deduped_df = stage(
        spark,
        parquet_round_trip(
            make_documents_df(spark, [*rows, (7, random_text(60, 1))]), tmp_path
        ),
        "",
    )
    assert collect_sorted(deduped_df.select("doc_id", "text")) == rows


def test_pipeline_resumes_from_stored_stage_output(spark, store, tmp_path):
    item = random_text(12, 1000)
    spark.createDataFrame([(1, item)], jobs.SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    store.write(
        "suffix_array_dedup",
        make_documents_df(spark, [(1, random_text(50, 1)), (2, item), (3, None)]),
    )
    encoded = corpus_pipeline.run(
        spark, str(tmp_path), out_dir=store.root, start_at="benchmark_decontamination"
    )
    assert collect_sorted(encoded.select("doc_id", "token_ids")) == list(
        zip((1, 3), library_ids([random_text(50, 1), None]))
    )
    assert collect_sorted(store.read("report")) == [
        ("benchmark_decontamination", 3, 2),
        ("bpe_encoding", 2, 2),
    ]
    with pytest.raises(FileNotFoundError, match="language_id"):
        corpus_pipeline.run(
            spark, str(tmp_path), out_dir=store.root, start_at="minhash_near_dedup"
        )
    with pytest.raises(ValueError, match="no stage"):
        corpus_pipeline.run(spark, str(tmp_path), start_at="spelling")


def test_cli_lists_and_runs_jobs(spark, small_dir, store, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        jobs.JOBS
    )
    main(
        ["run", "document_shards", small_dir, "--out", store.root, "--set", "shards=2"]
    )
    assert collect_sorted(store.read("result").select("shard").distinct()) == [
        ("shard-00000",),
        ("shard-00001",),
    ]


def test_substring_deduplication_shuffles_texts_once(spark, tmp_path, nothing_fits):
    documents = make_documents_df(
        spark, [(doc_id, random_text(60, doc_id % 3)) for doc_id in range(9)]
    )
    documents = parquet_round_trip(
        documents.selectExpr("*", "bigint(length(text)) AS n_chars"), tmp_path
    )
    deduped_df = corpus_pipeline.cut_repeated_strings(spark, documents, str(tmp_path))
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 1, 2]
    assert re.search(r"ReusedExchange .*bytes#", final_plan(deduped_df))
