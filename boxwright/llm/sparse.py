"""Integer matrices in compressed sparse row (CSR) format, with Gustavson's multiplication."""

from dataclasses import dataclass

import numpy as np

from boxwright.llm.arrays import lengths_to_offsets, owners


@dataclass
class CsrMatrix:
    """A CSR matrix. Row i's ``values`` and sorted ``columns`` span ``offsets[i]:offsets[i+1]``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_spans(cls, offsets: np.ndarray) -> "CsrMatrix":
        """Build the incidence matrix of consecutive spans (rows) and their positions (columns)."""
        width = int(offsets[-1])
        return cls(offsets, np.arange(width), np.ones(width, np.int32), width)

    @property
    def height(self) -> int:
        """The number of rows."""
        return len(self.offsets) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return owners(self.offsets)

    def transposed(self) -> "CsrMatrix":
        """Return the transpose."""
        order = np.argsort(self.columns, kind="stable")
        offsets = lengths_to_offsets(np.bincount(self.columns, minlength=self.width))
        return CsrMatrix(offsets, self.rows()[order], self.values[order], self.height)

    def __matmul__(self, other: "CsrMatrix") -> "CsrMatrix":
        """Compute the matrix product, with each output row a weighted sum of rows of ``other``.

        Each output row uses a dense accumulator spanning its first to last column. Accumulators
        are stored contiguously to vectorize across rows. Runtime is linear in the number of
        multiplications when each row's columns are clustered, as they are for overlapping spans.
        """
        starts = other.offsets[self.columns]
        lengths = other.offsets[1:][self.columns] - starts
        product_offsets = lengths_to_offsets(lengths)
        left_indices = np.repeat(np.arange(len(lengths)), lengths)
        right_indices = (
            np.arange(len(left_indices)) + (starts - product_offsets[:-1])[left_indices]
        )
        columns = other.columns[right_indices]
        products = self.values[left_indices] * other.values[right_indices]

        row_bounds = product_offsets[self.offsets]
        n_products, (column_starts, column_ends) = np.diff(row_bounds), np.zeros(
            (2, self.height), np.int64
        )
        nonempty_rows = np.flatnonzero(n_products)
        column_starts[nonempty_rows] = np.minimum.reduceat(
            columns, row_bounds[nonempty_rows]
        )
        column_ends[nonempty_rows] = (
            np.maximum.reduceat(columns, row_bounds[nonempty_rows]) + 1
        )
        accumulator_offsets = lengths_to_offsets(column_ends - column_starts)
        shifts = accumulator_offsets[:-1] - column_starts
        accumulators = np.zeros(accumulator_offsets[-1], products.dtype)
        np.add.at(accumulators, columns + shifts.repeat(n_products), products)

        is_nonzero = accumulators != 0
        nonzero_indices = np.flatnonzero(is_nonzero)
        offsets = lengths_to_offsets(is_nonzero)[accumulator_offsets]
        output_columns = nonzero_indices - shifts.repeat(np.diff(offsets))
        return CsrMatrix(
            offsets, output_columns, accumulators[nonzero_indices], other.width
        )
