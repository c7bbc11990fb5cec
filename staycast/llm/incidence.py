"""Multiply two blocks of a sparse binary matrix whose rows are given as sets of column hashes."""

from __future__ import annotations

import numpy as np

from staycast.llm.arrays import RaggedArray, batch_ranges, concat_ranges

# Columns with more non-zeros than this in the right block are multiplied as part of a dense panel.
SPARSE_COLUMN_THRESHOLD = 16
_PANEL_COLUMNS = 2_048
_PAIRS_PER_BATCH = 1 << 20


def overlap_counts(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the intersection size of every pair of ``left`` and ``right`` rows. Values must be unique within a row.

    Sparse columns add 1 per pair of entries. Dense ones are few but yield too many pairs, so they use a matrix product.
    """
    left_values, left_rows = _sort_by_column(left)
    right_values, right_rows = _sort_by_column(right)
    starts = np.searchsorted(right_values, left_values)
    column_nnz = np.searchsorted(right_values, left_values, side="right") - starts
    counts = np.zeros((len(left), len(right)), np.int64)

    sparse_entries = np.flatnonzero(
        (column_nnz > 0) & (column_nnz <= SPARSE_COLUMN_THRESHOLD)
    )
    for start, end in batch_ranges(column_nnz[sparse_entries], _PAIRS_PER_BATCH):
        entries = sparse_entries[start:end]
        matching_rows = right_rows[concat_ranges(starts[entries], column_nnz[entries])]
        flat_indices = (
            np.repeat(left_rows[entries], column_nnz[entries]) * len(right)
            + matching_rows
        )
        counts += np.bincount(flat_indices, minlength=counts.size).reshape(counts.shape)

    dense_columns = np.unique(left_values[column_nnz > SPARSE_COLUMN_THRESHOLD])
    for start in range(0, len(dense_columns), _PANEL_COLUMNS):
        columns = dense_columns[start : start + _PANEL_COLUMNS]
        left_panel = _dense_panel(left_values, left_rows, len(left), columns)
        counts += (
            left_panel @ _dense_panel(right_values, right_rows, len(right), columns).T
        ).astype(np.int64)
    return counts


def _sort_by_column(block: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(block.values)
    return block.values[order], block.owners[order]


def _dense_panel(
    values: np.ndarray, rows: np.ndarray, n_rows: int, columns: np.ndarray
) -> np.ndarray:
    """Build a dense matrix from the given sorted columns of a block. float32 counts are exact at this panel width."""
    starts = np.searchsorted(values, columns)
    column_nnz = np.searchsorted(values, columns, side="right") - starts
    panel = np.zeros((n_rows, len(columns)), np.float32)
    panel[
        rows[concat_ranges(starts, column_nnz)],
        np.repeat(np.arange(len(columns)), column_nnz),
    ] = 1
    return panel
