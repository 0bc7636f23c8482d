"""Moving vector columns between Arrow and numpy inside tasks."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_numpy(values: pa.Array) -> np.ndarray:
    """A flat column as an array; nulls among numbers become NaN."""
    return values.to_numpy(zero_copy_only=False)


def to_matrix(lists: pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix with one row each."""
    return to_numpy(lists.flatten()).reshape(len(lists), -1 if len(lists) else 0)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """A matrix as a column of arrays, one per row."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def split_into_chunks(lists: pa.Array, elements: int) -> list[pa.Array]:
    """A column of arrays cut between rows. Beside its first row, no run has more than so many elements."""
    run_of = np.cumsum(to_numpy(lists.value_lengths().fill_null(0))) // elements
    bounds = [0, *np.flatnonzero(np.diff(run_of)) + 1, len(lists)]
    return [lists[start:end] for start, end in zip(bounds, bounds[1:])]


@dataclass(frozen=True)
class SparseRows:
    """A batch of ``size`` vectors as the ``row``, ``column`` and ``value`` of each stored entry, by row."""

    size: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    @classmethod
    def from_arrow(cls, vectors: pa.Array) -> SparseRows:
        """From structs of an array of indices and an array of values."""
        indices, values = vectors.flatten()
        return cls(
            len(vectors),
            *map(
                to_numpy,
                (values.value_parent_indices(), indices.flatten(), values.flatten()),
            ),
        )

    @classmethod
    def from_terms(cls, terms: pa.Array, known: pa.Array) -> SparseRows:
        """A 1 for each occurrence in arrays of terms; a term's column is its place among the ``known`` ones."""
        column = pc.index_in(terms.flatten(), known)
        row, column = (
            to_numpy(part.filter(column.is_valid()))
            for part in (terms.value_parent_indices(), column)
        )
        return cls(len(terms), row, column, np.ones(len(row)))

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """The product with a dense matrix."""
        product = np.zeros((matrix.shape[1], self.size))
        row = self.row.astype(np.intp)
        column = self.column.astype(np.intp)
        value = self.value.astype(float)
        for sums, factors in zip(product, np.ascontiguousarray(matrix.T)):
            sums += np.bincount(row, value * factors.take(column), self.size)
        return product.T

    def normalized(self) -> SparseRows:
        """Each row divided by its sum."""
        return replace(
            self, value=self.value / np.bincount(self.row, self.value)[self.row]
        )

    def by_row(self, entries: pa.Array | np.ndarray) -> pa.Array:
        """One value per entry as a column with one array per row."""
        offsets = np.searchsorted(self.row, np.arange(self.size + 1))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), entries)

    def transposed(self, width: int) -> SparseRows:
        """The same entries with rows and columns swapped."""
        return SparseRows(width, self.column, self.row, self.value)
