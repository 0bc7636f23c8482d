"""Document-term matrices in sparse (vocabulary-based or hashed), long and wide formats."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
)

from corpuslake.functions.arrays import SparseRows, split_into_chunks, to_numpy
from corpuslake.functions.tokens import term_frequencies
from corpuslake.functions.values import ColumnOrName
from corpuslake.operators.joins import fits_broadcast, lookup_join, salted_join
from corpuslake.operators.tokenize import term_counts
from corpuslake.runtime import ship_package

MAX_WIDE_COLUMNS = 20_000

_TERMS_PER_RUN = 200_000


def _count_indices(lists: pa.Array, indices: np.ndarray) -> SparseRows:
    """Count the occurrences of each index per list, given one index per element. Negative indices are ignored."""
    row_indices = to_numpy(lists.value_parent_indices()).astype(np.int64)
    cell_keys, counts = np.unique(
        (row_indices << 32 | indices)[indices >= 0], return_counts=True
    )
    return SparseRows(len(lists), cell_keys >> 32, cell_keys.astype(np.int32), counts)


def _find_term_indices(terms: pa.Array, sorted_vocab: pa.ChunkedArray) -> np.ndarray:
    """Return each term's index in ``sorted_vocab``, or -1 if absent. Binary search avoids a full scan per batch."""
    unique_terms = pc.unique(terms).drop_null()
    low = np.zeros(len(unique_terms), np.int64)
    for bit in reversed(range(len(sorted_vocab).bit_length())):
        mid = np.minimum(low + (1 << bit), len(sorted_vocab) - 1)
        low = np.where(
            to_numpy(pc.less_equal(sorted_vocab.take(mid), unique_terms)), mid, low
        )
    candidates = np.unique(low)[: len(sorted_vocab)]
    return np.append(candidates, -1)[
        to_numpy(pc.index_in(terms, sorted_vocab.take(candidates)).fill_null(-1))
    ]


def _vectorize_by_broadcast(documents: DataFrame, vocab: DataFrame) -> DataFrame:
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(
        vocab.toArrow().sort_by("term").combine_chunks()
    )

    def vectorize_chunk(terms: pa.Array) -> pa.Array:
        vocab_table = broadcast_vocab.value
        counts = _count_indices(
            terms, _find_term_indices(terms.flatten(), vocab_table["term"])
        )
        term_attributes = [
            column.combine_chunks()
            for column in vocab_table.take(counts.column).columns
        ]
        fields = [*term_attributes, counts.value, counts.normalized().value]
        return counts.by_row(
            pa.StructArray.from_arrays(fields, [*vocab_table.column_names, "n", "tf"])
        )

    def vectorize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            vectorize_chunk(chunk)
            for terms in batches
            for chunk in split_into_chunks(terms, _TERMS_PER_RUN)
        )

    ship_package()
    fields_ddl = ", ".join(
        f"{name}: {dtype}"
        for name, dtype in [*vocab.dtypes, ("n", "bigint"), ("tf", "double")]
    )
    vectorize_udf = arrow_udf(
        vectorize_batches, f"array<struct<{fields_ddl}>>"
    ).asNondeterministic()
    return documents.withColumn("cells", vectorize_udf("terms"))


def _vectorize_by_join(documents: DataFrame, vocab: DataFrame, key: str) -> DataFrame:
    counts = salted_join(
        term_counts(documents, key, "terms").drop("tf"), vocab, ["term"]
    )
    frequencies = counts.withColumn(
        "tf", col("n") / F.sum("n").over(Window.partitionBy(key))
    )
    cells = sort_array(collect_list(struct(*vocab.columns, "n", "tf")))
    vectors = frequencies.groupBy(key).agg(cells.alias("cells"))
    return documents.join(vectors.hint("merge"), key, "left").withColumn(
        "cells", coalesce("cells", array())
    )


def vectorize(documents: DataFrame, vocab: DataFrame, key: str) -> DataFrame:
    """Replace each document's ``terms`` array with ``cells``, a sparse vector over ``vocab``.

    ``cells`` has one struct per distinct in-vocabulary term, in code point order: the columns of ``vocab``,
    the count ``n``, and ``tf``, its fraction of the row total. If ``vocab`` is small enough to
    broadcast, the documents are not shuffled; otherwise it is joined on term.
    """
    vocab = vocab.select("term", *vocab.drop("term").columns)
    if fits_broadcast(vocab):
        return _vectorize_by_broadcast(documents, vocab).drop("terms")
    return _vectorize_by_join(documents, vocab, key).drop("terms")


def explode_cells(df: DataFrame, key: str) -> DataFrame:
    """Explode a :func:`vectorize` result into one row per document and cell."""
    return df.select(key, inline("cells"))


def sparse_to_long(matrix: DataFrame, vocab: DataFrame, key: str) -> DataFrame:
    """Convert ``indices`` and ``counts`` arrays to (``key``, ``term``, ``n``) rows, looking up terms in ``vocab``."""
    cells = matrix.select(
        key, inline(arrays_zip("indices", "counts")).alias("index", "n")
    )
    return lookup_join(cells, vocab.select("index", "term"), "index").select(
        key, "term", "n"
    )


def column_name(index: int, term: str) -> str:
    """Return the name of a term's count column.

    The name combines a number and the term, e.g. ``w1_able``, to avoid collisions with other columns and between
    terms that Spark would resolve to the same name.
    """
    return f"w{index + 1}_{term}"


def quoted_column_name(index: int, term: str) -> str:
    """Return the :func:`column_name` quoted as a Spark SQL identifier."""
    return "`{}`".format(column_name(index, term).replace("`", "``"))


def to_wide(
    df: DataFrame, vocab: DataFrame, max_columns: int = MAX_WIDE_COLUMNS
) -> DataFrame:
    """Replace the ``cells`` of a :func:`vectorize` result with one zero-filled count column per term in ``vocab``.

    Terms have a 0-based ``index`` in code point order, and ``vocab`` may be any contiguous slice of the vocabulary.
    """
    terms = sorted(vocab.select("index", "term").take(max_columns + 1))
    if len(terms) > max_columns:
        raise ValueError(
            f"more than {max_columns} terms: keep this matrix as sparse rows or as a WideTable"
        )
    start_index = terms[0][0] if terms else 0
    cells_in_range = F.filter(
        "cells",
        lambda cell: cell["index"].between(start_index, start_index + len(terms) - 1),
    )
    # Left-pad each count with zeros for the indices skipped since the previous cell.
    gap_sql = f"int(cell.index - coalesce(get(cells, at - 1).index + 1, {start_index}))"
    zero_fill_sql = f"flatten(transform(cells, (cell, at) -> array_repeat(0, {gap_sql}) || array(int(cell.n))))"
    dense = df.withColumn("cells", cells_in_range).withColumn(
        "cells", expr(zero_fill_sql)
    )
    count_exprs = (
        f"coalesce(get(cells, {index - start_index}), 0) AS {quoted_column_name(index, term)}"
        for index, term in terms
    )
    return dense.selectExpr(*df.drop("cells").columns, *count_exprs)


def hashed_counts(terms: ColumnOrName, n_buckets: int) -> Column:
    """Convert an array of terms to a fixed-size sparse vector by feature hashing, with no vocabulary or shuffle.

    Each struct has a bucket from 0 to ``n_buckets - 1`` as its ``term``, in ascending order, and its count ``n``.
    """
    return term_frequencies(
        transform(terms, lambda term: pmod(F.hash(term), lit(n_buckets)))
    )
