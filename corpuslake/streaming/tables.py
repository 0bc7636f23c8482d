"""Streaming sources and sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from corpuslake.runtime import small_table
from corpuslake.sources.store import Store
from corpuslake.sources.tables import SCHEMAS

_BATCHES_BEFORE_COMPACTION = 32
# State grows with the result, so store it off-heap in RocksDB unless the session config overrides this.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_inbox(
    spark: SparkSession, directory: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``directory`` and its subdirectories, using the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    ).parquet(directory)


def _batch_range(part: str) -> range:
    """Parse the batch ids a part covers from its name: ``batches/<id>`` or ``snapshots/<last>[-<first>]``."""
    kind, name = part.split("/")
    last_id, _, first_id = name.partition("-")
    return range(int(last_id if kind == "batches" else first_id or 0), int(last_id) + 1)


@dataclass(frozen=True)
class StreamTable:
    """A Parquet table that one stream appends to, or upserts into if ``keys`` are given.

    Each micro-batch writes only its own rows, to a directory named after its batch id. A batch
    replayed after a restart replaces the earlier attempt, which gives exactly-once semantics.
    Readers see the latest row for each key.
    """

    store: Store
    name: str
    schema: str
    keys: Sequence[str] = ()

    def catch_up(
        self,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Process all data that has arrived since the last call, applying ``transform`` to each micro-batch."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            output_df = transform(batch_df).withColumn(
                "_batch", lit(batch_id).cast("bigint")
            )
            self.store.write(f"{self.name}/batches/{batch_id:012d}", output_df)

        for setting, value in _STATE_SETTINGS.items():
            stream_df.sparkSession.conf.set(
                setting, stream_df.sparkSession.conf.get(setting, None) or value
            )
        writer = stream_df.writeStream.outputMode(
            "update" if self.keys else "append"
        ).foreachBatch(write_batch)
        writer = writer.option(
            "checkpointLocation", f"{self.store.root}/{self.name}/progress"
        )
        writer.trigger(availableNow=True).start().awaitTermination()
        if len(self._live_parts()) > _BATCHES_BEFORE_COMPACTION:
            self.compact()

    def _live_parts(self) -> list[str]:
        snapshots: list[str] = []
        for name in self.store.names_in(f"{self.name}/snapshots"):
            covered_ids = _batch_range(f"snapshots/{name}")
            snapshots = [
                *(
                    part
                    for part in snapshots
                    if _batch_range(part)[0] not in covered_ids
                ),
                f"snapshots/{name}",
            ]
        last_compacted_id = (
            f"{_batch_range(snapshots[-1])[-1]:012d}" if snapshots else ""
        )
        return snapshots + [
            f"batches/{batch_id}"
            for batch_id in self.store.names_in(
                f"{self.name}/batches", last_compacted_id
            )
        ]

    def _latest(self, parts: Sequence[str]) -> DataFrame:
        reader = self.store.spark.read.schema(f"{self.schema}, _batch bigint")
        df = reader.parquet(*(self.store.path(f"{self.name}/{part}") for part in parts))
        if not self.keys:
            return df
        return (
            df.groupBy(*self.keys)
            .agg(max_by(struct("*"), "_batch").alias("row"))
            .select("row.*")
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        parts = self._live_parts()
        return (
            self._latest(parts).drop("_batch")
            if parts
            else small_table(self.store.spark, [], self.schema)
        )

    def compact(self) -> None:
        """Compact the committed batches into a snapshot so that readers no longer scan them.

        An append-only table rewrites a snapshot only once it is followed by at least as many batches as it
        covers. This keeps the part count low and rewrites each row only a logarithmic number of times.
        """
        parts = self._live_parts()
        while (
            not self.keys
            and parts
            and len(_batch_range(parts[0]))
            > sum(len(_batch_range(part)) for part in parts[1:])
        ):
            parts.pop(0)
        if len(parts) > 1:
            first_id = _batch_range(parts[0])[0]
            last_id = _batch_range(parts[-1])[-1]
            name = f"{last_id:012d}-{first_id:012d}" if first_id else f"{last_id:012d}"
            self.store.write(f"{self.name}/snapshots/{name}", self._latest(parts))
