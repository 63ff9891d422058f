"""Compute one tile of the product of a sparse binary matrix and its transpose."""

from dataclasses import dataclass

import numpy as np

from creditmart.llm.batches import segment_ids, concat_ranges

# Dense multiplication is cheaper for columns that contribute to more than this fraction of a tile.
_DENSE_SHARE = 1 / 1024
_DENSE_COLUMNS_PER_BATCH = 2048


@dataclass(frozen=True)
class Block:
    """A block of matrix rows in coordinate (COO) format, sorted by column."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, lengths: np.ndarray, columns: np.ndarray) -> "Block":
        """Build a block from row lengths and each row's distinct column indices, concatenated."""
        order = np.argsort(columns)
        return cls(len(lengths), segment_ids(lengths)[order], columns[order])

    def extents(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and number of nonzero entries for each column."""
        starts = self.columns.searchsorted(columns)
        return starts, self.columns.searchsorted(columns, "right") - starts

    def dense(self, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the columns with the given extents as a dense matrix."""
        matrix = np.zeros((self.n_rows, len(starts)), np.float32)
        matrix[self.rows[concat_ranges(starts, counts)], segment_ids(counts)] = 1
        return matrix


def count_overlaps(left: Block, right: Block) -> np.ndarray:
    """Count the columns that each row of ``left`` shares with each row of ``right``."""
    columns, left_starts, left_counts = np.unique(
        left.columns, return_index=True, return_counts=True
    )
    right_starts, right_counts = right.extents(columns)
    n_cells = left.n_rows * right.n_rows
    is_dense = left_counts * right_counts > max(n_cells * _DENSE_SHARE, 4)

    match_counts = np.repeat(np.where(is_dense, 0, right_counts), left_counts)
    matched_rows = right.rows[
        concat_ranges(np.repeat(right_starts, left_counts), match_counts)
    ]
    cell_indices = np.repeat(left.rows, match_counts) * right.n_rows + matched_rows
    overlaps = np.bincount(cell_indices, minlength=n_cells).reshape(
        left.n_rows, right.n_rows
    )

    dense_indices = np.flatnonzero(is_dense)
    for start in range(0, len(dense_indices), _DENSE_COLUMNS_PER_BATCH):
        batch = dense_indices[start : start + _DENSE_COLUMNS_PER_BATCH]
        left_dense = left.dense(left_starts[batch], left_counts[batch])
        overlaps += (
            left_dense @ right.dense(right_starts[batch], right_counts[batch]).T
        ).astype(np.int64)
    return overlaps
