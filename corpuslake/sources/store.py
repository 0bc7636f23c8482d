"""Versioned storage for a job's output tables and model artifacts."""

from __future__ import annotations

import io
import json
import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from corpuslake.runtime import new_scratch_path, small_table
from corpuslake.sources import filesystem

logger = logging.getLogger(__name__)

_VERSION = re.compile(r"v\d{6}")
_SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class Store:
    """Named Parquet tables and small model files under one root directory.

    Each write creates a new version (``<root>/<name>/v000001`` and so on), and reads return the latest
    committed version. Writes are therefore atomic and never delete earlier versions.
    """

    spark: SparkSession
    root: str

    @classmethod
    def for_job(cls, spark: SparkSession, out_dir: str | None, job_name: str) -> Store:
        """Return the store at ``out_dir``, or a new one named after the job in the shared scratch directory."""
        store = cls(
            spark,
            str(out_dir).rstrip("/") if out_dir else new_scratch_path(spark, job_name),
        )
        logger.info("%s writes to %s", job_name, store.root)
        return store

    def _versions(self, name: str) -> list[str]:
        return list(
            filter(
                _VERSION.fullmatch,
                filesystem.child_names(self.spark, f"{self.root}/{name}"),
            )
        )

    def _latest(self, name: str) -> str | None:
        paths = (
            f"{self.root}/{name}/{version}"
            for version in reversed(self._versions(name))
        )
        return next(
            (
                path
                for path in paths
                if filesystem.exists(self.spark, f"{path}/{_SUCCESS_MARKER}")
            ),
            None,
        )

    def path(self, name: str) -> str:
        """Return the path of the latest committed version of ``name``."""
        if path := self._latest(name):
            return path
        raise FileNotFoundError(f"{self.root} holds nothing called {name}")

    def names_in(self, directory: str, start_after: str = "") -> list[str]:
        """List the committed ``<directory>/<name>`` entries that sort after ``start_after``, in name order."""
        names = filesystem.child_names(self.spark, f"{self.root}/{directory}")
        return [
            name
            for name in names
            if name > start_after and self._latest(f"{directory}/{name}")
        ]

    @contextmanager
    def new_version(self, name: str) -> Iterator[str]:
        """Yield the path for a new version and commit it when the ``with`` block exits successfully."""
        next_version = 1 + max(
            (int(version[1:]) for version in self._versions(name)), default=0
        )
        path = f"{self.root}/{name}/v{next_version:06d}"
        yield path
        if not filesystem.exists(self.spark, f"{path}/{_SUCCESS_MARKER}"):
            filesystem.write_bytes(self.spark, f"{path}/{_SUCCESS_MARKER}", b"")

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        with self.new_version(name) as path:
            df.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_rows(
        self, name: str, rows: Sequence[Sequence[Any]], schema: str
    ) -> DataFrame:
        """Write a few driver-side rows, such as model coefficients, as a table."""
        return self.write(name, small_table(self.spark, rows, schema))

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.spark.read.parquet(self.path(name))

    def write_arrays(self, name: str, arrays: Mapping[str, np.ndarray]) -> None:
        """Save model parameters as one ``.npz`` file."""
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **arrays)
        with self.new_version(name) as path:
            filesystem.write_bytes(self.spark, f"{path}/arrays.npz", buffer.getvalue())

    def read_arrays(self, name: str) -> dict[str, np.ndarray]:
        """Load model parameters saved by :meth:`write_arrays`."""
        return dict(
            np.load(
                io.BytesIO(
                    filesystem.read_bytes(self.spark, f"{self.path(name)}/arrays.npz")
                )
            )
        )

    def write_json(self, name: str, value: Any) -> None:
        """Save settings or summary metrics as one ``.json`` file."""
        with self.new_version(name) as path:
            filesystem.write_bytes(
                self.spark, f"{path}/value.json", json.dumps(value, indent=1).encode()
            )

    def read_json(self, name: str) -> Any:
        """Load a value saved by :meth:`write_json`."""
        return json.loads(
            filesystem.read_bytes(self.spark, f"{self.path(name)}/value.json")
        )
