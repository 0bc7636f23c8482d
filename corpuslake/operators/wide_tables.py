"""Tables with one count column per term, for vocabularies too large for a single Spark plan or Parquet file.

Tables are vertically partitioned into column groups, each containing all rows under the same key. No plan is
wider than one group unless a reader requests more, and readers skip the groups they don't need.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, expr, lit, posexplode

from corpuslake.operators.matrices import to_wide, quoted_column_name
from corpuslake.operators.wide_files import (
    COLUMN_STATS_SCHEMA,
    compute_column_stats,
    write_column_groups,
)
from corpuslake.runtime import new_scratch_path, run_concurrently, small_table
from corpuslake.sources import filesystem
from corpuslake.sources.store import Store

GROUP_WIDTH = 1000

_MOST_CELLS_ROW_BY_ROW = 20_000_000


@dataclass(frozen=True)
class WideTable:
    """A stored table of ``n_terms`` count columns, split into groups of ``group_width``.

    Group 0 starts with all non-count columns, so a narrow table needs only that group. Later groups start with ``key``.
    Large tables on Arrow-accessible storage are written and aggregated by column, with ``n_files`` files per group.
    """

    spark: SparkSession
    path: str
    key: str
    n_terms: int
    group_width: int
    n_files: int | None = None

    @classmethod
    def write(
        cls,
        store: Store,
        name: str,
        df: DataFrame,
        vocab: DataFrame,
        key: str,
        group_width: int = GROUP_WIDTH,
    ) -> WideTable:
        """Atomically write all groups in :func:`to_wide` format. ``df`` must be materialized and unique on ``key``."""
        with store.new_version(name) as path:
            layout = {"key": key, "n_terms": vocab.count(), "group_width": group_width}
            table = cls(store.spark, path, **layout)

            def write_group(group_id: int) -> None:
                group_terms = vocab.filter(expr(f"index div {group_width}") == group_id)
                to_wide(
                    df.select(key, "cells") if group_id else df, group_terms
                ).write.parquet(table._folder(group_id))

            vocab.selectExpr("bigint(index)", "term").write.parquet(f"{path}/terms")
            terms_uri = filesystem.qualify_path(store.spark, f"{path}/terms")
            if (
                df.count() * table.n_terms > _MOST_CELLS_ROW_BY_ROW
                and filesystem.is_arrow_accessible(terms_uri)
            ):
                layout["n_files"] = write_column_groups(
                    df, key, terms_uri, table._uris(), group_width
                )
            else:
                run_concurrently(
                    store.spark,
                    {
                        group_id: partial(write_group, group_id)
                        for group_id in table.groups
                    },
                )
            filesystem.write_bytes(
                store.spark, f"{path}/layout.json", json.dumps(layout).encode()
            )
        return cls(store.spark, path, **layout)

    @classmethod
    def open(cls, store: Store, name: str) -> WideTable:
        """Open the latest table version written by :meth:`write`."""
        path = store.path(name)
        return cls(
            store.spark,
            path,
            **json.loads(filesystem.read_bytes(store.spark, f"{path}/layout.json")),
        )

    @property
    def groups(self) -> range:
        """The column group ids."""
        return range(max(math.ceil(self.n_terms / self.group_width), 1))

    @property
    def terms(self) -> DataFrame:
        """The vocabulary: each ``term`` with its 0-based ``index`` among the count columns."""
        return self.spark.read.schema("index bigint, term string").parquet(
            f"{self.path}/terms"
        )

    def _folder(self, group_id: int) -> str:
        return f"{self.path}/group-{group_id:05d}"

    def _uris(self) -> list[str]:
        return [
            filesystem.qualify_path(self.spark, self._folder(group_id))
            for group_id in self.groups
        ]

    def group(self, group_id: int) -> DataFrame:
        """Read one column group as stored."""
        return self.spark.read.parquet(self._folder(group_id))

    def select(self, terms: Sequence[str]) -> DataFrame:
        """Select the non-count columns, then the counts of ``terms`` in order. Unknown terms raise ``KeyError``."""
        requested = small_table(self.spark, [(term,) for term in terms], "term string")
        indices = dict(
            self.terms.join(requested, "term", "semi").select("term", "index").collect()
        )
        if unknown := [term for term in terms if term not in indices]:
            raise KeyError(f"{self.path} has no column for {unknown[0]!r}")
        first_group = self.group(0)
        other_groups = map(
            self.group,
            sorted({index // self.group_width for index in indices.values()} - {0}),
        )
        joined = reduce(
            lambda acc, group: acc.join(group.hint("merge"), self.key),
            other_groups,
            first_group,
        )
        other_cols = first_group.columns[
            : len(first_group.columns) - min(self.n_terms, self.group_width)
        ]
        return joined.select(
            *other_cols, *(quoted_column_name(indices[term], term) for term in terms)
        )

    def _figures_of(self, group_id: int) -> DataFrame:
        offset = group_id * self.group_width
        group = self.group(group_id)
        other_cols = group.columns[
            : len(group.columns) - min(self.n_terms - offset, self.group_width)
        ]
        count_vector = array_to_vector(array("*").cast("array<int>"))
        summary = Summarizer.metrics("sum", "numNonZeros", "count").summary(
            count_vector
        )
        # Group by a constant so an empty table produces no rows instead of an undefined summary.
        stats = group.drop(*other_cols).groupBy(lit("all")).agg(summary.alias("of"))
        column_stats = arrays_zip(
            vector_to_array("of.sum").alias("total"),
            vector_to_array("of.numNonZeros").alias("n"),
        )
        return stats.select("of.count", posexplode(column_stats)).selectExpr(
            f"{offset}L + pos AS index",
            "bigint(round(col.total)) AS total",
            "bigint(col.n) AS n_positive",
            "count - n_positive AS n_zero",
        )

    def figures(self) -> DataFrame:
        """Return statistics per count column: ``index``, ``term``, ``total``, ``n_positive`` and ``n_zero``."""
        if self.n_files:
            stats = compute_column_stats(
                self.spark, self._uris(), self.n_files, self.n_terms, self.group_width
            )
            return self.terms.join(stats, "index")
        scratch_path = new_scratch_path(self.spark, "figures")

        def write_group_stats(group_id: int) -> None:
            self._figures_of(group_id).write.parquet(f"{scratch_path}/group={group_id}")

        run_concurrently(
            self.spark,
            {
                group_id: partial(write_group_stats, group_id)
                for group_id in self.groups
            },
        )
        return self.terms.join(
            self.spark.read.schema(COLUMN_STATS_SCHEMA)
            .parquet(scratch_path)
            .drop("group"),
            "index",
        )
