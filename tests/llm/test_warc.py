"""Tests for the WARC format, index and byte-range reads. All pages and URLs are synthetic."""

from __future__ import annotations

import gzip
import hashlib
from datetime import UTC, datetime

import pytest

from corpuslake.llm import warc
from tests.llm.support import random_text
from tests.support import collect_sorted

DUPLICATE_PAYLOAD = "<p>" + "é" * 48 + "!"
NESTED_WARC_PAYLOAD = "WARC/1.1\r\nContent-Length: 5\r\n\r\n" * 9
PAGES = [
    (7, "http://a.example/7", DUPLICATE_PAYLOAD),
    (3, "http://a.example/3", DUPLICATE_PAYLOAD),
    (3, "http://a.example/3", DUPLICATE_PAYLOAD),
    (9, "http://a.example/é b\r\nX: 1", DUPLICATE_PAYLOAD),
    (None, "http://a.example/none", DUPLICATE_PAYLOAD),
    (10, None, DUPLICATE_PAYLOAD[:-1]),
    (11, "", DUPLICATE_PAYLOAD[:-1]),
    (12, "http://a.example/12", None),
    (13, "http://a.example/13", ""),
    (14, "http://a.example/14", NESTED_WARC_PAYLOAD),
    (15, "http://a.example/15", random_text(900_000, 1)),
    *(
        (page_id, f"http://b.example/{page_id}", random_text(200, page_id))
        for page_id in range(20, 60)
    ),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("warc") / "with space"
    pages_df = spark.createDataFrame(
        PAGES, "page_id bigint, url string, html string"
    ).coalesce(2)
    pages_df = pages_df.selectExpr("*", "1 AS payload", "2 AS first", "3 AS refers_to")
    warc.write_archives(
        pages_df,
        str(output_dir),
        file_bytes=100_000,
        captured_at=datetime(2024, 5, 6, tzinfo=UTC),
    )
    return output_dir


def test_round_trip_with_edge_case_pages(spark, folder):
    records = warc.read_records(
        warc.read_index(spark, str(folder)), str(folder)
    ).collect()
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    assert len(records) == len(PAGES)
    for record in records:
        expected = (
            ("revisit", 3, b"")
            if record.page_id in (7, 9)
            else ("response", None, payloads[record.page_id])
        )
        assert (record.record_type, record.refers_to, bytes(record.payload)) == expected
        assert (
            record.payload_digest
            == hashlib.sha256(payloads[record.page_id]).hexdigest()
        )
    urls = {record.page_id: record.url for record in records}
    assert (urls[9], urls[10], urls[11]) == (
        "http://a.example/%C3%A9%20b%0D%0AX:%201",
        "about:blank",
        "about:blank",
    )


def test_archives_can_be_read_sequentially_without_index(folder):
    records = []
    files = list((folder / "archives").iterdir())
    for path in files:
        with gzip.open(path) as file:
            while version := file.readline():
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(file.readline, b"\r\n")
                )
                file.read(int(headers["Content-Length"]))
                assert (version, file.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                assert headers["WARC-Date"] == "2024-05-06T00:00:00Z"
                records.append(headers)
    assert len(files) > 2 and len(records) == len(PAGES) + len(files)
    records_by_id = {headers["WARC-Record-ID"]: headers for headers in records}
    revisits = [headers for headers in records if headers["WARC-Type"] == "revisit"]
    assert [
        records_by_id[headers["WARC-Refers-To"]]["Page-ID"] for headers in revisits
    ] == ["3", "3"]


def test_selection_includes_responses_referenced_by_revisits(spark, folder):
    index_df = warc.read_index(spark, str(folder))
    records_df = warc.read_records(
        warc.include_referenced_responses(
            index_df.filter("page_id IN (7, 25)"), index_df
        ),
        str(folder),
        max_gap=0,
    )
    assert collect_sorted(records_df.select("page_id").distinct()) == [
        (3,),
        (7,),
        (25,),
    ]


def test_reads_only_selected_ranges_and_raises_on_corrupt_record(
    spark, tmp_path, nothing_fits
):
    pages_df = spark.createDataFrame(
        PAGES[-5:], "page_id bigint, url string, html string"
    )
    index_df = warc.write_archives(pages_df, str(tmp_path))
    # Corrupt one record and add an orphaned file to simulate partial output from a failed task attempt.
    index_entry = index_df.filter("page_id = 57").first()
    with open(tmp_path / "archives" / index_entry.file, "r+b") as file:
        file.seek(index_entry.offset + 30)
        file.write(b"damage")
    (tmp_path / "archives" / "pages-00000-lost.warc.gz").write_bytes(b"cut short")
    assert (
        warc.read_records(index_df.filter("page_id != 57"), str(tmp_path)).count() == 4
    )
    with pytest.raises(Exception, match="is damaged"):
        warc.read_records(index_df, str(tmp_path)).count()


def test_nearby_ranges_are_coalesced():
    ranges = [(0, 10), (10, 20), (25, 30), (36, 40), (41, 200), (200, 210)]
    reads = warc.coalesce_ranges(ranges, max_gap=5, max_bytes=100)
    assert list(reads) == [ranges[:3], ranges[3:4], ranges[4:5], ranges[5:]]
    assert list(warc.coalesce_ranges([], 5, 100)) == []
