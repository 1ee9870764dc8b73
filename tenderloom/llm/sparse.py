"""Compressed sparse row (CSR) matrices with row-wise multiplication (Gustavson, 1978)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tenderloom.llm.hashing import lengths_to_offsets, segment_ids, run_offsets


@dataclass(frozen=True)
class Csr:
    """A CSR matrix. Row ``i`` is stored in the slice ``starts[i]:starts[i + 1]`` of ``columns`` and ``values``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_ranges(cls, offsets: np.ndarray) -> "Csr":
        """Build an incidence matrix in which row ``i`` has ones in columns ``offsets[i]:offsets[i + 1]``."""
        return cls(
            offsets,
            np.arange(offsets[-1]),
            np.ones(offsets[-1], np.int64),
            int(offsets[-1]),
        )

    @property
    def height(self) -> int:
        """The number of rows."""
        return len(self.starts) - 1

    @property
    def rows(self) -> np.ndarray:
        """The row index of each stored entry."""
        return segment_ids(self.starts)

    def transposed(self) -> "Csr":
        """Return the transpose."""
        order = np.argsort(self.columns, kind="stable")
        column_counts = np.bincount(self.columns, minlength=self.width)
        return Csr(
            lengths_to_offsets(column_counts),
            self.rows[order],
            self.values[order],
            self.height,
        )

    def times_vector(self, vector: np.ndarray) -> np.ndarray:
        """Multiply by a dense column vector."""
        return np.diff(
            lengths_to_offsets(self.values * vector[self.columns])[self.starts]
        )

    def __matmul__(self, other: "Csr") -> "Csr":
        """Multiply by ``other``, computing each output row as a linear combination of the rows of ``other``.

        Vectorized over all rows: partial products are expanded in row order, then summed per output cell.
        """
        term_counts = np.diff(other.starts)[self.columns]
        term_offsets = lengths_to_offsets(term_counts)
        other_indices = np.repeat(
            other.starts[self.columns] - term_offsets[:-1], term_counts
        ) + np.arange(term_offsets[-1])
        cell_keys = (
            segment_ids(term_offsets[self.starts]) * other.width
            + other.columns[other_indices]
        )
        order = np.argsort(cell_keys, kind="stable")
        cell_offsets = run_offsets(cell_keys := cell_keys[order])
        sums = np.diff(
            lengths_to_offsets(
                (np.repeat(self.values, term_counts) * other.values[other_indices])[
                    order
                ]
            )[cell_offsets]
        )
        rows, columns = np.divmod(cell_keys[cell_offsets[:-1]], max(other.width, 1))
        return Csr(
            lengths_to_offsets(np.bincount(rows, minlength=self.height)),
            columns,
            sums,
            other.width,
        )

    def product_in_bands(
        self, other: "Csr", terms_per_block: int
    ) -> Iterator[tuple[int, "Csr"]]:
        """Yield ``self @ other`` as ``(start_row, block)`` pairs of about ``terms_per_block`` partial products each."""
        row_term_offsets = lengths_to_offsets(np.diff(other.starts)[self.columns])[
            self.starts[:-1]
        ]
        for start_row, end_row in pairwise(
            run_offsets(row_term_offsets // terms_per_block).tolist()
        ):
            entries = slice(self.starts[start_row], self.starts[end_row])
            block = Csr(
                self.starts[start_row : end_row + 1] - entries.start,
                self.columns[entries],
                self.values[entries],
                0,
            )
            yield start_row, block @ other
