"""Process Arrow batches in Python workers, limiting memory use during each task and releasing memory afterward."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from corpuslake.runtime import ship_package

# Cap the batch size in bytes. The default is 10,000 documents, and the JVM and the worker each hold two copies.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


def prepare_workers() -> None:
    """Ship this package to the workers and set the Arrow batch byte limit, unless it is already configured."""
    ship_package()
    conf = SparkSession.active().conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, None) or _BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS. Spark reuses workers across tasks, so they would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``function`` with ``mapInArrow``, preparing the workers first and releasing memory after each task."""
    prepare_workers()

    def process_partition(batches: Batches) -> Batches:
        yield from function(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def coalesce_batches(batches: Iterable[pa.RecordBatch], min_rows: int) -> Batches:
    """Concatenate batches so that each has at least ``min_rows`` rows, except possibly the last."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= min_rows:
            combined = pa.concat_batches(buffer)
            buffer = []
            n_rows = 0
            yield combined
    if n_rows:
        yield pa.concat_batches(buffer)


def split_batch(batch: pa.RecordBatch, max_rows: int) -> Batches:
    """Split a batch into slices of at most ``max_rows`` rows."""
    return (batch.slice(start, max_rows) for start in range(0, len(batch), max_rows))
