"""Build file manifests by listing directories on executors, without collecting file names to the driver."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from corpuslake.operators.joins import shuffle_partitions
from corpuslake.runtime import materialize, ship_package, small_table
from corpuslake.sources import filesystem

_ENTRIES_PER_BATCH = 10_000


def _list_entries(fs: FileSystem, folder: str) -> Iterator[tuple[str, int | None]]:
    """Yield the name and size of each directory entry. The size is ``None`` for subdirectories."""
    if not isinstance(fs, LocalFileSystem):
        for entry in fs.get_file_info(FileSelector(folder)):
            if entry.type in (FileType.File, FileType.Directory):
                yield entry.base_name, entry.size
        return
    # Arrow loads the whole listing at once, so stream it with scandir on mounted file systems.
    # Directory symlinks are skipped to avoid cycles.
    with os.scandir(folder) as listing:
        for entry in listing:
            if entry.is_file() or entry.is_dir(follow_symlinks=False):
                yield entry.name, entry.stat().st_size if entry.is_file() else None


def _list_folders(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = filesystem.open_folder(uri)
    prefixes = (prefix for batch in batches for prefix in batch["prefix"].to_pylist())
    entries = (
        (prefix + name, size)
        for prefix in prefixes
        for name, size in _list_entries(fs, f"{root}/{prefix}")
    )
    while page := list(islice(entries, _ENTRIES_PER_BATCH)):
        names, sizes = zip(*page)
        yield pa.record_batch({"file_name": names, "size": pa.array(sizes, pa.int64())})


def file_manifest(
    spark: SparkSession, folder: str, *, recursive: bool = False
) -> DataFrame:
    """Return a materialized listing of ``file_name`` and ``size`` for a directory, including empty and hidden files.

    If ``recursive``, files in subdirectories are included with relative paths such as ``2024/may/talk.txt``.
    Directories at the same depth are listed in parallel by tasks using Arrow file systems.
    """
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    ship_package()
    list_folders = partial(_list_folders, filesystem.qualify_path(spark, folder))
    pending_dirs = small_table(spark, [("",)], "prefix string").coalesce(1)
    listings = []
    while True:
        listings.append(
            materialize(
                pending_dirs.mapInArrow(list_folders, "file_name string, size bigint")
            )
        )
        pending_dirs = (
            listings[-1].filter("size IS NULL").selectExpr("file_name || '/' AS prefix")
        )
        if not (recursive and (n_dirs := pending_dirs.count())):
            return reduce(DataFrame.union, listings).filter("size IS NOT NULL")
        pending_dirs = pending_dirs.repartition(
            min(n_dirs, shuffle_partitions(spark)), "prefix"
        )
