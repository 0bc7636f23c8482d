"""A vocabulary built by incremental monthly loads, without reprocessing earlier texts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from corpuslake.operators.frequency import count_by
from corpuslake.runtime import small_table
from corpuslake.sources import filesystem
from corpuslake.sources.store import Store

_SCHEMA = "word string, n bigint, n_reviews bigint, entered string"


def _month_end(month: str) -> datetime:
    year, month_number = map(int, month.split("-"))
    return datetime(year + month_number // 12, month_number % 12 + 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class MonthlyVocabulary:
    """Cumulative word counts, including rare words, persisted in a store.

    ``counts/<month>`` holds the totals as of that month. A month is loaded once its commit marker
    exists in ``loaded/``. The marker is written last, so an interrupted load can safely be rerun.
    The latest month is not committed unless it is known to have ended. Its totals are provisional,
    and the next load recomputes them from the previous month's totals.
    """

    store: Store
    min_count: int

    def loaded_months(self) -> list[str]:
        """Return the committed months as ``YYYY-MM``, oldest first."""
        return self.store.names_in("loaded")

    def is_due(self, timestamp_col: str, end_month: str | None = None) -> Column:
        """Build a pushdown predicate for timestamps after the loaded months, up to and including ``end_month``."""
        predicate = (
            col(timestamp_col) < _month_end(end_month) if end_month else lit(True)
        )
        months = self.loaded_months()
        return (
            predicate & (col(timestamp_col) >= _month_end(months[-1]))
            if months
            else predicate
        )

    def counts(self) -> DataFrame:
        """Return each loaded word's ``n``, ``n_reviews`` and ``entered`` month (null while below ``min_count``)."""
        months = self.loaded_months()
        if not months:
            return small_table(self.store.spark, [], _SCHEMA)
        return self.store.spark.read.schema(_SCHEMA).parquet(
            self.store.path(f"counts/{months[-1]}")
        )

    def load(
        self, tokens_df: DataFrame, key_col: str, all_ended: bool = False
    ) -> DataFrame:
        """Merge tokens (``key_col``, ``month``, ``word``) newer than the loaded months, and return the totals."""
        new_tokens_df = tokens_df.filter(
            col("month") > max(self.loaded_months(), default="")
        )
        monthly_df = (
            count_by(new_tokens_df, key_col, "month", "word")
            .groupBy("month", "word")
            .agg(expr("sum(n) AS n"), expr("count(*) AS n_reviews"))
        )
        # Stage the counts so the texts are scanned once and each merge reads a single month partition.
        staged_df = self.store.write("staged", monthly_df, partition_by=["month"])
        staged_entries = filesystem.child_names(
            self.store.spark, self.store.path("staged")
        )
        totals_df = self.counts()
        months = [
            name.removeprefix("month=")
            for name in staged_entries
            if name.startswith("month=")
        ]
        for month in months:
            increment_df = staged_df.filter(f"month = '{month}'").selectExpr(
                "word", "n", "n_reviews", "string(NULL)"
            )
            merged_df = (
                totals_df.union(increment_df)
                .groupBy("word")
                .agg(
                    expr("sum(n) AS n"),
                    expr("sum(n_reviews) AS n_reviews"),
                    expr(
                        f"coalesce(min(entered), if(sum(n) >= {self.min_count}, '{month}', NULL)) AS entered"
                    ),
                )
            )
            totals_df = self.store.write(f"counts/{month}", merged_df)
            marker_name = (
                f"loaded/{month}" if all_ended or month != months[-1] else "provisional"
            )
            self.store.write_json(
                marker_name, {"month": month, "min_count": self.min_count}
            )
        return totals_df
