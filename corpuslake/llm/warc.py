"""Write WARC archives and read them through a Parquet index.

Writing produces an index with the file, offset, length, URL and digest of every record. To read,
select index rows with any DataFrame operation; their byte ranges are sorted, nearby ranges are
coalesced, and only those ranges are fetched.

The index also acts as the commit manifest. Each task attempt writes its own files, and Spark commits
the index rows of only one attempt, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, length, lit, sha2

from corpuslake.llm.texts import chunks
from corpuslake.llm.warc_records import (
    RESPONSE,
    PageRecord,
    build_warcinfo_record,
    target_uri,
)
from corpuslake.llm.workers import Batches, map_batches
from corpuslake.operators.joins import lookup_join, shuffle_partitions
from corpuslake.runtime import materialize_as_table
from corpuslake.sources import filesystem

_PAGE_FIELDS = ("page_id", "url", "record_type", "payload_digest", "refers_to")
_PAGE_SCHEMA = "page_id bigint, url string, record_type string, payload_digest string, refers_to bigint"
_INDEX_SCHEMA = f"{_PAGE_SCHEMA}, file string, offset bigint, length bigint"
_PAGE_TYPES = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64())

_WRITE_BYTES = 4 << 20
_READ_BYTES = 2 << 20


def _page_columns(records: list[PageRecord]) -> dict[str, pa.Array]:
    return {
        name: pa.array([getattr(record, name) for record in records], arrow_type)
        for name, arrow_type in zip(_PAGE_FIELDS, _PAGE_TYPES)
    }


def _page_records(batches: Batches) -> Iterator[list[PageRecord]]:
    for batch in batches:
        for chunk in chunks(batch["payload"], limit=_WRITE_BYTES):
            yield [
                PageRecord(**page | {"url": target_uri(page["url"])})
                for page in batch[chunk].to_pylist()
            ]


def _write_files(uri: str, date: str, file_bytes: int, batches: Batches) -> Batches:
    fs, folder = filesystem.open_folder(uri)
    fs.create_dir(folder)
    record_chunks = _page_records(batches)
    records = next(record_chunks, None)
    while records:
        file_name = (
            f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        )
        with fs.open_output_stream(
            f"{folder}/{file_name}", compression=None, buffer_size=_WRITE_BYTES
        ) as file:
            bytes_written = file.write(build_warcinfo_record(file_name, date))
            while records:
                locations = {
                    "file": [file_name] * len(records),
                    "offset": [],
                    "length": [],
                }
                for record in records:
                    locations["offset"].append(bytes_written)
                    locations["length"].append(file.write(record.to_member(date)))
                    bytes_written += locations["length"][-1]
                yield pa.record_batch(_page_columns(records) | locations)
                records = next(record_chunks, None)
                if bytes_written >= file_bytes:
                    break


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new folder and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID is stored
    as a response and the others as revisits of it. Each task rolls over to a new file after about ``file_bytes``.

    The payload is the full HTML in UTF-8, or empty if null. A missing URL becomes ``about:blank``. A page with a
    null ID is stored as a response and is never referenced. Duplicate rows each get a record, and all are responses
    if they have the lowest ID. Other columns are ignored, and empty input produces an empty index.
    """
    spark = pages.sparkSession
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    records = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        payload.alias("payload"),
    )
    records = records.withColumn("payload_digest", sha2("payload", 256))
    dedup_candidates = records.filter(length("payload") >= min_revisit_bytes)
    id_bounds = dedup_candidates.groupBy("payload_digest").agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("last")
    )
    duplicate_digests = materialize_as_table(
        id_bounds.filter("first < last").drop("last")
    )
    records = lookup_join(records, duplicate_digests, "payload_digest", "left")
    records = records.withColumn(
        "refers_to", expr("if(page_id > first, first, NULL)")
    ).drop("first")

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_files,
        filesystem.qualify_path(spark, f"{folder}/archives"),
        date,
        file_bytes,
    )
    map_batches(records, write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``page_id``, ``url``, ``record_type``, ``payload_digest``, ``refers_to`` and file location."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def coalesce_ranges(
    sorted_ranges: Iterable[tuple[int, int]], max_gap: int, max_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Group (start, end) ranges into reads with gaps of at most ``max_gap`` and a span of at most ``max_bytes``."""
    range_group: list[tuple[int, int]] = []
    for start, end in sorted_ranges:
        if range_group and (
            start - range_group[-1][1] > max_gap or end - range_group[0][0] > max_bytes
        ):
            yield range_group
            range_group = []
        range_group.append((start, end))
    if range_group:
        yield range_group


def _read_ranges(uri: str, max_gap: int, batches: Batches) -> Batches:
    fs, folder = filesystem.open_folder(uri)
    locations = (
        location for batch in batches for location in zip(*batch.to_pydict().values())
    )
    for file_name, file_locations in groupby(locations, itemgetter(0)):
        with fs.open_input_file(f"{folder}/{file_name}") as file:
            for range_group in coalesce_ranges(
                (location[1:] for location in file_locations), max_gap, _READ_BYTES
            ):
                read_start, read_end = range_group[0][0], range_group[-1][1]
                content = memoryview(file.read_at(read_end - read_start, read_start))
                try:
                    records = [
                        PageRecord.from_member(
                            content[start - read_start : end - read_start]
                        )
                        for start, end in range_group
                    ]
                except ValueError as error:
                    raise ValueError(
                        f"{file_name} is damaged between bytes {read_start} and {read_end}"
                    ) from error
                payloads = pa.array([record.payload for record in records], pa.binary())
                yield pa.record_batch(_page_columns(records) | {"payload": payloads})


def read_records(
    selected: DataFrame, folder: str, *, max_gap: int = 64 << 10
) -> DataFrame:
    """Read the distinct records for the selected index rows, including their ``payload`` (empty for a revisit).

    All columns come from the archives. Records up to ``max_gap`` bytes apart are fetched in one read.
    Rows with a null file, offset or length are skipped, and a corrupt record raises an error.
    """
    spark = selected.sparkSession
    locations = (
        selected.selectExpr("file", "offset", "offset + length AS end")
        .dropna()
        .distinct()
    )
    # Distribute large files across tasks in splits of a few reads each.
    partitioned_locations = locations.repartition(
        shuffle_partitions(spark), "file", expr(f"offset DIV {4 * _READ_BYTES}")
    )
    read_partition = partial(
        _read_ranges, filesystem.qualify_path(spark, f"{folder}/archives"), max_gap
    )
    return map_batches(
        partitioned_locations.sortWithinPartitions("file", "offset"),
        read_partition,
        f"{_PAGE_SCHEMA}, payload binary",
    )


def include_referenced_responses(selected: DataFrame, index: DataFrame) -> DataFrame:
    """Return the selected index rows plus the response rows that hold the payloads for any selected revisits."""
    referenced_keys = (
        selected.select(col("refers_to").alias("page_id"), "payload_digest")
        .dropna()
        .distinct()
    )
    responses = index.filter(col("record_type") == RESPONSE).join(
        referenced_keys, referenced_keys.columns, "semi"
    )
    return selected.select(index.columns).unionByName(responses).distinct()
