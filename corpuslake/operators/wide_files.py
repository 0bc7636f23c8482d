"""Columnar Parquet reads and writes for wide tables, using PyArrow inside Spark tasks.

These tables are almost all zeros, and Spark's row-based writer spends as much on a zero as on a non-zero count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema

from corpuslake.functions.arrays import SparseRows, to_numpy
from corpuslake.operators.matrices import column_name
from corpuslake.runtime import parallelism, ship_package
from corpuslake.sources import filesystem

COLUMN_STATS_SCHEMA = "index bigint, total bigint, n_positive bigint, n_zero bigint"

_ROWS_PER_FILE = 120_000
_ROWS_PER_ROW_GROUP = 1 << 15


def _write_file(
    uri: str,
    passthrough: pa.Table,
    counts: SparseRows,
    count_cols: Sequence[str],
    buffer: np.ndarray,
) -> None:
    """Write one Parquet file, filling and resetting the zeroed ``buffer`` (columns x rows) for each row group."""
    fs, path = filesystem.open_folder(uri)
    fs.create_dir(path.rpartition("/")[0])
    schema = pa.schema(
        [
            *passthrough.schema,
            *(pa.field(name, pa.int32(), nullable=False) for name in count_cols),
        ]
    )
    options = {
        "compression": "zstd",
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    with pq.ParquetWriter(path, schema, fs, **options) as writer:
        for start in range(0, counts.size, buffer.shape[1]):
            rows = passthrough.slice(start, buffer.shape[1])
            entry_slice = slice(
                *np.searchsorted(counts.row, [start, start + len(rows)])
            )
            nonzero_idx = counts.column[entry_slice], counts.row[entry_slice] - start
            buffer[nonzero_idx] = counts.value[entry_slice]
            writer.write_table(
                pa.table(
                    [*rows.columns, *buffer[: len(count_cols), : len(rows)]],
                    schema=schema,
                )
            )
            buffer[nonzero_idx] = 0


def write_column_groups(
    df: DataFrame, key: str, terms_uri: str, group_uris: Sequence[str], group_width: int
) -> int:
    """Write rows with sparse ``cells`` to each column group's directory and return the number of files per group.

    Column names come from the table at ``terms_uri``. Files are named by partition id, so a retried task
    overwrites the output of its earlier attempt.
    """
    ship_package()
    spark = df.sparkSession
    passthrough_schema = to_arrow_schema(df.drop("cells").schema)
    n_files = max(parallelism(spark), math.ceil(df.count() / _ROWS_PER_FILE))
    sparse = df.withColumn(
        "cells",
        expr("struct(CAST(cells.index AS array<int>), CAST(cells.n AS array<int>))"),
    )
    empty_table = to_arrow_schema(sparse.schema).empty_table()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = (
            pa.Table.from_batches(batch_list)
            if (batch_list := list(batches))
            else empty_table
        )
        cells, (fs, path) = SparseRows.from_arrow(
            partition["cells"].combine_chunks()
        ), filesystem.open_folder(terms_uri)
        vocab = pq.read_table(path, filesystem=fs).sort_by("index")["term"]
        buffer = np.zeros(
            (group_width, min(len(partition) + 1, _ROWS_PER_ROW_GROUP)), np.int32
        )
        group_ids = cells.column // group_width
        for group_id, group_uri in enumerate(group_uris):
            in_group, offset = group_ids == group_id, group_id * group_width
            counts = SparseRows(
                len(partition),
                cells.row[in_group],
                cells.column[in_group] - offset,
                cells.value[in_group],
            )
            count_cols = [
                column_name(*term)
                for term in enumerate(
                    vocab.slice(offset, group_width).to_pylist(), offset
                )
            ]
            passthrough = partition.select(
                [key] if group_id else passthrough_schema.names
            )
            _write_file(
                f"{group_uri}/part-{TaskContext.get().partitionId():05d}.parquet",
                passthrough,
                counts,
                count_cols,
                buffer,
            )
        yield pa.record_batch({"n": [len(partition)]})

    sparse.repartition(n_files, key).mapInArrow(write_partition, "n bigint").collect()
    return n_files


def compute_column_stats(
    spark: SparkSession,
    group_uris: Sequence[str],
    n_files: int,
    n_terms: int,
    group_width: int,
) -> DataFrame:
    """Compute ``COLUMN_STATS_SCHEMA`` stats per count column by fully scanning :func:`write_column_groups` output."""
    ship_package()

    def compute_file_stats(file_id: int) -> pa.RecordBatch:
        partition_id, group_id = divmod(file_id, len(group_uris))
        indices = np.arange(
            group_id * group_width, min((group_id + 1) * group_width, n_terms)
        )
        stats = np.zeros((3, len(indices)), np.int64)
        fs, path = filesystem.open_folder(
            f"{group_uris[group_id]}/part-{partition_id:05d}.parquet"
        )
        with pq.ParquetFile(path, filesystem=fs) as file:
            for row_group in range(file.num_row_groups):
                columns = map(
                    to_numpy,
                    file.read_row_group(row_group, use_threads=False).columns[
                        -len(indices) :
                    ],
                )
                stats += np.array(
                    [
                        (counts.sum(), np.count_nonzero(counts), len(counts))
                        for counts in columns
                    ]
                ).T
        stats[2] -= stats[1]
        return pa.record_batch(
            [indices, *stats], ["index", "total", "n_positive", "n_zero"]
        )

    def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            compute_file_stats(file_id)
            for batch in batches
            for file_id in batch["id"].to_pylist()
        )

    file_stats = spark.range(0, n_files * len(group_uris), 1, n_files).mapInArrow(
        scan_files, COLUMN_STATS_SCHEMA
    )
    return file_stats.groupBy("index").agg(
        *(F.sum(name).alias(name) for name in file_stats.columns[1:])
    )
