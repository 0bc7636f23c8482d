"""Read plain text files as documents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from pathlib import PurePosixPath
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, parse_url, regexp_count

from corpuslake.runtime import ship_package
from corpuslake.sources import filesystem
from corpuslake.sources.manifest import file_manifest

# Spark's file source keeps an index of all its files on the driver.
MAX_INDEXED_FILES = 100_000

_BYTES_PER_TASK = 128 << 20
# Opening a file takes about as long as reading this many bytes.
_OPEN_COST = 256 << 10
# File names that Spark treats as hidden or in progress, or that Hadoop cannot open.
_SPECIAL_NAME_PATTERN = r"^[_.]|:|\._COPYING_$"
_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")
_DECODE_TEXT_SQL = "make_valid_utf8(string(content)) AS text"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file of any size as one ``text`` row per line. Each task reads its own byte range."""
    return spark.read.text(path).withColumnRenamed("value", "text")


def _read_with_file_source(
    spark: SparkSession, directory: str, suffix: str
) -> DataFrame:
    """Read the top-level files that Spark's file source supports: non-empty files without special names."""
    escaped_dir, escaped_suffix = (
        _GLOB_CHARACTERS.sub(r"\\\g<0>", literal) for literal in (directory, suffix)
    )
    files_df = spark.read.load(
        escaped_dir,
        "binaryFile",
        pathGlobFilter=f"*{escaped_suffix}",
        recursiveFileLookup=True,
    )
    depth = len(
        PurePosixPath(urlsplit(filesystem.qualify_path(spark, directory)).path).parts
    )
    is_top_level = (
        regexp_count(parse_url("_metadata.file_path", lit("PATH")), lit("/")) == depth
    )
    supported_df = files_df.filter(
        is_top_level & ~col("_metadata.file_name").rlike(_SPECIAL_NAME_PATTERN)
    )
    return supported_df.selectExpr(
        "substring_index(path, '/', -1) AS file_name", _DECODE_TEXT_SQL
    )


def _read_files_by_name(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = filesystem.open_folder(uri)
    for batch in batches:
        for name in batch["file_name"].to_pylist():
            with fs.open_input_file(f"{root}/{name}") as stream:
                yield pa.record_batch(
                    {"file_name": [name], "content": [stream.readall()]}
                )


def read_manifest_files(manifest_df: DataFrame, directory: str) -> DataFrame:
    """Read the files in any subset of a :func:`file_manifest` as ``file_name`` and ``text``, in balanced tasks."""
    spark = manifest_df.sparkSession
    non_empty_df = manifest_df.filter("size > 0")
    empty_files_df = manifest_df.filter("size = 0").selectExpr(
        "file_name", "'' AS text"
    )
    if not (cost_bytes := non_empty_df.agg(F.sum(col("size") + _OPEN_COST)).first()[0]):
        return empty_files_df
    ship_package()
    read_files = partial(_read_files_by_name, filesystem.qualify_path(spark, directory))
    partitioned_df = non_empty_df.repartition(
        cost_bytes // _BYTES_PER_TASK + 1, "file_name"
    )
    return empty_files_df.union(
        partitioned_df.mapInArrow(
            read_files, "file_name string, content binary"
        ).selectExpr("file_name", _DECODE_TEXT_SQL)
    )


def read_documents(
    spark: SparkSession,
    directory: str,
    suffix: str = ".txt",
    *,
    recursive: bool = False,
    max_indexed_files: int = MAX_INDEXED_FILES,
) -> DataFrame:
    """Read each UTF-8 file in ``directory`` whose name ends in ``suffix`` as a (``file_name``, ``text``) row.

    Line breaks and byte order marks are preserved. Subdirectories are skipped unless ``recursive`` is set, in which
    case ``file_name`` is the path relative to ``directory``. Files are listed on the executors. Spark's file source
    handles non-recursive reads of up to ``max_indexed_files`` files, but skips empty files and special names.
    All other files are read by name from the manifest.
    """
    manifest_df = file_manifest(spark, directory, recursive=recursive)
    matching_df = manifest_df.filter(col("file_name").endswith(suffix))
    if recursive or manifest_df.count() > max_indexed_files:
        return read_manifest_files(matching_df, directory)
    unsupported_df = matching_df.filter(
        (col("size") == 0) | col("file_name").rlike(_SPECIAL_NAME_PATTERN)
    )
    return _read_with_file_source(spark, directory, suffix).union(
        read_manifest_files(unsupported_df, directory)
    )
