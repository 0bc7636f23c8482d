"""Match words against a table-backed word list, such as stop words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    posexplode,
)

from corpuslake.functions.values import to_sql_literals
from corpuslake.operators.joins import broadcast_limit, lookup_join
from corpuslake.runtime import materialize, small_table

_MAX_INLINE_WORDS = 4000
_BYTES_PER_WORD = 64


class WordList:
    """A word list built from a table's ``word`` column plus any ``extra`` words.

    Short lists are inlined as an ``IN`` predicate to avoid a shuffle. Longer lists use a join.
    """

    def __init__(self, df: DataFrame, extra: Sequence[str] = ()):
        words = df.select("word").filter("word IS NOT NULL")
        if extra:
            words = words.union(
                small_table(df.sparkSession, [(word,) for word in extra], "word string")
            )
        inline_limit = min(
            _MAX_INLINE_WORDS, broadcast_limit(df.sparkSession) // _BYTES_PER_WORD
        )
        head = words.take(inline_limit + 1)
        self._table = (
            materialize(words.distinct()) if len(head) > inline_limit else None
        )
        self._literals = to_sql_literals(sorted({row.word for row in head}))

    @classmethod
    def standard(cls, spark: SparkSession, language: str = "english") -> WordList:
        """Load Spark's default stop words for ``language``, for use when there is no custom table."""
        return cls(
            small_table(spark, [], "word string"),
            StopWordsRemover.loadDefaultStopWords(language),
        )

    def _holds(self, column: str) -> str:
        return f"`{column}` IN ({self._literals})" if self._literals else "false"

    def flag(self, df: DataFrame, column: str, flag_col: str) -> DataFrame:
        """Add the boolean column ``flag_col``, indicating whether the word in ``column`` is in the list."""
        if self._table is None:
            return df.withColumn(flag_col, expr(self._holds(column)))
        lookup = self._table.select(
            col("word").alias(column), lit(True).alias(flag_col)
        )
        return lookup_join(df, lookup, column, "left").select(
            *df.columns, isnotnull(flag_col).alias(flag_col)
        )

    def drop_rows(self, df: DataFrame, *columns: str) -> DataFrame:
        """Drop rows where any of ``columns`` contains a listed word."""
        for column in columns:
            df = self.flag(df, column, "_listed").filter("NOT _listed").drop("_listed")
        return df

    def blank_in_arrays(self, documents: DataFrame, key: str, column: str) -> DataFrame:
        """Replace listed words in the array ``column`` with null, so the words around them don't become adjacent."""
        if self._table is None:
            mask_expr = (
                f"transform(`{column}`, word -> if({self._holds('word')}, NULL, word))"
            )
            return documents.withColumn(column, expr(mask_expr))
        tokens = self.flag(documents.select(key, posexplode(column)), "col", "listed")
        collect_expr = "sort_array(collect_list(struct(pos, if(listed, NULL, col) AS word))).word AS _blanked"
        joined = documents.join(
            tokens.groupBy(key).agg(expr(collect_expr)).hint("merge"), key, "left"
        )
        return joined.withColumn(column, coalesce("_blanked", array())).drop("_blanked")

    def drop_from_arrays(
        self, documents: DataFrame, key: str, column: str
    ) -> DataFrame:
        """Remove listed words from each document's array ``column``, preserving the order of the rest."""
        return self.blank_in_arrays(documents, key, column).withColumn(
            column, array_compact(column)
        )
