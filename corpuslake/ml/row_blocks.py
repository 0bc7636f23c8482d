"""Pack rows into blocks of arrays for iterative training that makes hundreds of passes over the data."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from corpuslake.runtime import parallelism, ship_package

SEPARATE_FITS_SETTING = "spark.corpuslake.separateFitRows"

_DEFAULT_SEPARATE_FIT_ROWS = 50_000
_BYTES_PER_BLOCK = 16 << 20


def should_fit_separately(df: DataFrame) -> bool:
    """Return whether the materialized ``df`` is small enough for Spark ML, where each fit copies and scans the data."""
    return df.count() <= int(
        df.sparkSession.conf.get(SEPARATE_FITS_SETTING, str(_DEFAULT_SEPARATE_FIT_ROWS))
    )


def _coalesce_into_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= _BYTES_PER_BLOCK:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def row_blocks(
    df: DataFrame,
    key: str,
    pack: Callable[[pa.RecordBatch], object],
    max_partitions: float = math.inf,
) -> RDD:
    """Apply ``pack`` to size-bounded batches of rows and return an RDD of the resulting blocks.

    The RDD has one partition per core, up to ``max_partitions``. Tasks stream the blocks one at a time.
    """
    ship_package()

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_into_blocks(batches):
            yield pa.record_batch({"block": [pickle.dumps(pack(batch))]})

    repartitioned = df.repartition(
        min(parallelism(df.sparkSession), max_partitions), key
    ).sortWithinPartitions(key)
    return repartitioned.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )
