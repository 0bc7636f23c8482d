"""Spark runtime utilities: session setup, shared storage and shipping this package to executors."""

from __future__ import annotations

import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corpuslake.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    # Text processing is CPU-intensive per byte, so small shuffles should still use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Use Unix domain sockets, since loopback TCP adds 40 ms to every Python task. Socket paths must be short.
_LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.unix.domain.socket.dir": "/tmp",
}

_MAX_CONCURRENT_TASKS = 16

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The jobs also work with any other session."""
    builder = SparkSession.builder.appName("corpuslake").config(map=_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=_LOCAL_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="corpuslake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{shared_folder(spark)}/corpuslake/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but round-trip through Parquet to reset size statistics. Use this in loops.

    A checkpoint inherits Catalyst's size estimate. Joins multiply estimates, so their digit count
    doubles on each iteration until planning takes longer than execution.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def small_table(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as settings or coefficients, without using Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a ``with`` block and unpersist on exit."""
    try:
        yield rows.cache()
    finally:
        rows.unpersist()


def ship_package() -> None:
    """Make this package importable on the active session's Python workers, even if it is not installed there."""
    spark = SparkSession.active()
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    package_dir = Path(__file__).parent
    # If imported from an archive, the package was shipped via --py-files and the workers already have it.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = new_scratch_path(spark, "package") + ".zip"
        filesystem.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(filesystem.qualify_path(spark, path))
    _contexts_with_package.add(sc)


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a vectorized UDF that evaluates each row only once."""
    ship_package()

    def process_batch(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    # Catalyst inlines deterministic UDFs into the filters that use them, which would evaluate them twice.
    return arrow_udf(process_batch, return_type).asNondeterministic()


def run_concurrently(
    spark: SparkSession,
    tasks: Mapping[Hashable, Callable[[], Any]],
    max_workers: int = _MAX_CONCURRENT_TASKS,
) -> dict[Hashable, Any]:
    """Run independent chains of short Spark jobs on up to ``max_workers`` threads to improve cluster utilization."""
    with ThreadPoolExecutor(max_workers) as pool:
        targets = [inheritable_thread_target(spark)(task) for task in tasks.values()]
        return dict(zip(tasks, pool.map(lambda target: target(), targets)))
