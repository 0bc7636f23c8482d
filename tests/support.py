"""Helpers for building test inputs and computing expected results with reference implementations."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corpuslake.operators.joins import BROADCAST_LIMIT_SETTING
from corpuslake.sources.tables import SCHEMAS

# Disable broadcast joins and AQE partition coalescing, so even small shuffles span many partitions.
NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings_changed(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_table(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Write rows as Parquet using the named input table's schema. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables and return their directory. Tables not provided are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_pandas(data_dir: str, table_name: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and floating-point rounding."""

    def to_sorted_rows(table: pa.Table) -> list[tuple]:
        non_float_indices = [
            i
            for i, field in enumerate(table.schema)
            if not pa.types.is_floating(field.type)
        ]
        rows = zip(*(column.to_pylist() for column in table.columns))
        return sorted(
            rows,
            key=lambda row: [(row[i] is not None, row[i]) for i in non_float_indices],
        )

    assert actual.column_names == expected.column_names
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for actual_value, expected_value in zip(actual_row, expected_row):
            both_floats = isinstance(actual_value, float) and isinstance(
                expected_value, float
            )
            matches = (
                math.isclose(actual_value, expected_value, rel_tol=1e-8, abs_tol=1e-11)
                if both_floats
                else actual_value == expected_value
            )
            assert matches, f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def initial_plan(df: DataFrame) -> str:
    """Return the physical plan before execution."""
    return df._jdf.queryExecution().executedPlan().toString()


def reference_tokenize(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}]+(?:['’][\p{L}\p{N}]+)*", (text or "").lower())


def reference_auc(labels: Sequence, scores: Sequence) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive/negative pairs, counting ties as half."""
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores, float)
    return float(
        (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2
    )


def balanced_accuracy(actual: pd.Series, predicted: pd.Series) -> float:
    return float((actual == predicted).groupby(actual).mean().mean())
