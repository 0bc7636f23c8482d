"""Tests for file sources, storage and the shared folder."""

from __future__ import annotations

import numpy as np
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.errors import PySparkException

from corpuslake.__main__ import main
from corpuslake.operators.word_lists import WordList
from corpuslake.plans.catalog import JOBS
from corpuslake.plans.reviews import review_csv_ingest
from corpuslake.plans.speeches.ingest import file_top_words, ingest_folder
from corpuslake.runtime import shared_folder
from corpuslake.sources import manifest
from corpuslake.sources.csv_files import read_csv, write_csv
from corpuslake.sources.manifest import file_manifest
from corpuslake.sources.store import Store
from corpuslake.sources.text_files import read_documents
from tests.support import initial_plan, collect_sorted

FILES = {
    "b [1] (2)%20.txt": "\ufeffOne two\r\ntwo\n",
    "Empty.txt": "",
    "_draft.txt": "three",
    ".note: é.txt": "three",
    "loud.TXT": "skipped",
}


def test_folder_ingest_reads_whole_text_files_and_is_idempotent(spark, tmp_path, store):
    folder = tmp_path / "my talks"
    (folder / "folder.txt").mkdir(parents=True)
    for name, text in FILES.items():
        (folder / name).write_bytes(text.encode())

    for _ in range(2):
        assert collect_sorted(ingest_folder(spark, str(folder), store.root)) == [
            (".note: é.txt", 1, 5, 1, 1),
            ("Empty.txt", 2, 0, 0, 0),
            ("_draft.txt", 3, 5, 1, 1),
            ("b [1] (2)%20.txt", 4, 14, 3, 2),
        ]
        assert all(
            FILES[row.file_name] == row.text
            for row in store.read("documents").collect()
        )
        assert collect_sorted(store.read("words")) == [
            (1, 1, "three"),
            (3, 1, "three"),
            (4, 1, "one"),
            (4, 2, "two"),
            (4, 3, "two"),
        ]


def test_read_documents_uses_native_reader_for_regular_files_and_skips_subfolders(
    spark, tmp_path
):
    folder = tmp_path / "talks [2024] {a,b}"
    (folder / "year=2023").mkdir(parents=True)
    (folder / "year=2023" / "older.txt").write_text("left out")
    (folder / "empty.txt").touch()
    # The invalid UTF-8 byte is synthetic test data.
    (folder / "a+b.txt").write_bytes(b"one \xff two")
    documents = read_documents(spark, str(folder))
    assert collect_sorted(documents) == [
        ("a+b.txt", "one \ufffd two"),
        ("empty.txt", ""),
    ]
    assert "binaryFile" in initial_plan(documents) and "MapInArrow" not in initial_plan(
        documents
    )

    for name in ("_part=1.txt", "_metadata.txt", "at 10:30.txt"):
        (folder / name).write_text(name)
    assert collect_sorted(
        read_documents(spark, f"{folder}/").where("text = file_name").select("text")
    ) == [("_metadata.txt",), ("_part=1.txt",), ("at 10:30.txt",)]


def test_recursive_listing_includes_empty_and_hidden_files(spark, tmp_path):
    folder = tmp_path / "my talks"
    files = {
        f"{prefix}{name}": text
        for prefix in ("", "_2023/", "2024/may=1/.deep/")
        for name, text in FILES.items()
    }
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    (folder / "nothing").mkdir()
    generic_fs_entries = manifest._list_entries(
        SubTreeFileSystem(str(tmp_path), LocalFileSystem()), "my talks/"
    )
    assert dict(generic_fs_entries) == dict(
        manifest._list_entries(LocalFileSystem(), str(folder))
    )

    (folder / "loop").symlink_to(folder)
    sizes = sorted((name, len(text.encode())) for name, text in files.items())
    assert collect_sorted(file_manifest(spark, str(folder), recursive=True)) == sizes
    assert collect_sorted(file_manifest(spark, str(folder))) == [
        row for row in sizes if "/" not in row[0]
    ]
    texts = sorted(
        (name, text) for name, text in files.items() if name.endswith(".txt")
    )
    assert collect_sorted(read_documents(spark, str(folder), recursive=True)) == texts
    ingested_df = ingest_folder(spark, str(folder), recursive=True).select(
        "speech_no", "file_name"
    )
    assert collect_sorted(ingested_df) == list(enumerate(dict(texts), 1))
    with pytest.raises(FileNotFoundError):
        file_manifest(spark, str(tmp_path / "missing"))


def test_large_folder_read_matches_indexed_read_and_avoids_per_file_py4j_calls(
    spark, tmp_path, monkeypatch
):
    def read_with_call_count(**options):
        with monkeypatch.context() as patch:
            calls = []
            client = spark.sparkContext._gateway._gateway_client
            send = client.send_command
            patch.setattr(
                client,
                "send_command",
                lambda *args, **kwargs: calls.append(1) or send(*args, **kwargs),
            )
            documents = read_documents(spark, str(tmp_path), **options)
        return len(calls), documents

    # The invalid UTF-8 byte is synthetic test data.
    contents = {name: text.encode() for name, text in FILES.items()} | {
        "broken.txt": b"one \xff two"
    }
    for name, content in (
        contents | {f"{i}.txt": b"x" * (i % 2) for i in range(5000)}
    ).items():
        (tmp_path / name).write_bytes(content)
    (calls, indexed), (unindexed_calls, unindexed) = (
        read_with_call_count(),
        read_with_call_count(max_indexed_files=100),
    )
    assert max(calls, unindexed_calls) < 2500 and "binaryFile" not in initial_plan(
        unindexed
    )
    assert (
        collect_sorted(unindexed) == collect_sorted(indexed)
        and unindexed.count() == 5005
    )


def test_empty_folder_has_no_documents(spark, tmp_path):
    assert ingest_folder(spark, str(tmp_path)).isEmpty()


def test_top_words_of_one_file(spark, tmp_path, store):
    (tmp_path / "talk.txt").write_text("The ship, the SHIP\nand a sail\r\nrope")
    result = file_top_words(
        spark, str(tmp_path / "talk.txt"), WordList.standard(spark), store.root, k=2
    )
    assert collect_sorted(result) == [
        ("rope", 1, 0.25, "25.0%"),
        ("sail", 1, 0.25, "25.0%"),
        ("ship", 2, 0.5, "50.0%"),
    ]
    assert ("the", 2) in collect_sorted(store.read("word_counts"))


def test_malformed_records_are_quarantined_with_raw_text(spark, odd_dir, store):
    statuses = review_csv_ingest(spark, odd_dir, store.root).toPandas().status
    quarantine = store.read("quarantine").toPandas()
    assert store.read("reviews").count() == (statuses == "ok").sum()
    assert len(quarantine) == (statuses != "ok").sum()
    assert (
        quarantine.set_index("record_text").status["x8,7,1,bad id,text,5"] == "bad_id"
    )


def test_read_csv_applies_declared_schema(spark, tmp_path):
    (tmp_path / "in.csv").write_text('A,B,C\n1.0,"say ""hi"",\nplease",0.5\nx,NA,\n')
    result = read_csv(spark, str(tmp_path / "in.csv"), "id int, text string, p double")
    assert collect_sorted(result) == [(None, None, None), (1, 'say "hi",\nplease', 0.5)]


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, ' a "b",\nc ', [1, 2]), (2, None, None)],
        "id int, text string, list array<int>",
    )
    write_csv(df, str(tmp_path / "out"))
    result = read_csv(spark, str(tmp_path / "out"), "id int, text string, list string")
    assert collect_sorted(result) == [(1, ' a "b",\nc ', "[1,2]"), (2, None, None)]


def test_store_overwrites_tables_and_round_trips_arrays_and_json(spark, store):
    store.write("numbers", spark.range(5))
    store.write_rows("numbers", [(7,)], "id bigint")
    store.write_arrays("model", {"weights": np.eye(2)})
    store.write_json("setting", {"rate": 0.5})
    assert collect_sorted(store.read("numbers")) == [(7,)]
    assert np.array_equal(store.read_arrays("model")["weights"], np.eye(2))
    assert store.read_json("setting") == {"rate": 0.5}


def test_failed_write_preserves_existing_table(spark, store):
    original_df = store.write("numbers", spark.range(5))
    with pytest.raises(PySparkException):
        store.write("numbers", spark.range(9).selectExpr("id div (id - 8) AS id"))
    assert store.read("numbers").count() == original_df.count() == 5
    with pytest.raises(FileNotFoundError):
        store.read("letters")


def test_each_run_gets_unique_path_in_shared_folder(spark):
    first, second = (Store.for_job(spark, None, "job").root for _ in range(2))
    assert first != second and first.startswith(shared_folder(spark))


def test_command_line_lists_and_runs_jobs(spark, small_dir, store, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    main(
        ["run", "speech_bigram_report", small_dir, "--out", store.root, "--set", "k=1"]
    )
    assert {row.scope for row in store.read("result").collect()} == {"all", "content"}
    assert store.read("bigram_counts").count() > 100
    with pytest.raises(SystemExit):
        main(["run", "zipf_curve", small_dir, "--set", "k=1"])
