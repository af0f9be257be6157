"""Compute one tile of the product of a document-shingle matrix and its transpose."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from daymend.llm.arrays import lengths_to_offsets, spans

# Accumulating one pair of sparse entries costs about as much as this many cells of a dense product.
_DENSE_SPEEDUP = 256
_PANEL_COLUMNS = 1024
_MAX_PAIRS = 2**20


@dataclass(frozen=True)
class IncidenceMatrix:
    """A sparse binary matrix in coordinate (COO) format, with entries sorted by column."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray


def overlaps(
    left: IncidenceMatrix, right: IncidenceMatrix, n_columns: int
) -> np.ndarray:
    """Count the columns shared by each pair of left and right rows.

    Columns shared by many rows are multiplied as dense panels. For the remaining columns, pairs of
    nonzero entries are accumulated in batches of bounded size.
    """
    left_nnz, right_nnz = (
        np.bincount(matrix.columns, minlength=n_columns) for matrix in (left, right)
    )
    is_dense = left_nnz * right_nnz * _DENSE_SPEEDUP > left.n_rows * right.n_rows
    counts = np.zeros((left.n_rows, right.n_rows), np.int64)
    for left_panel, right_panel in zip(
        _iter_dense_panels(left, is_dense), _iter_dense_panels(right, is_dense)
    ):
        counts += (left_panel @ right_panel.T).astype(np.int64)

    pair_counts = np.where(is_dense, 0, right_nnz)[left.columns]
    right_starts = lengths_to_offsets(right_nnz)[left.columns]
    pair_offsets = lengths_to_offsets(pair_counts)
    batch_starts = np.searchsorted(
        pair_offsets, np.arange(0, pair_offsets[-1], _MAX_PAIRS)
    )
    for start, stop in pairwise([*batch_starts.tolist(), len(pair_counts)]):
        repeats = pair_counts[start:stop]
        cells = (
            np.repeat(left.rows[start:stop] * right.n_rows, repeats)
            + right.rows[spans(right_starts[start:stop], repeats)]
        )
        counts += np.bincount(cells, minlength=counts.size).reshape(counts.shape)
    return counts


def find_min_reachable_rows(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return the smallest row index in each row's connected component.

    A nonzero ``adjacency[i, j]`` is an edge between rows ``left[i]`` and ``right[j]``.
    """
    i, j = np.nonzero(adjacency)
    src = left[i]
    dst = right[j]
    root = np.arange(n_rows)
    while (is_unmerged := root[src] != root[dst]).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _iter_dense_panels(
    matrix: IncidenceMatrix, column_mask: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the columns selected by ``column_mask`` as dense matrices of bounded width."""
    entry_mask = column_mask[matrix.columns]
    rows = matrix.rows[entry_mask]
    columns = (np.cumsum(column_mask) - 1)[matrix.columns[entry_mask]]
    n_selected = np.count_nonzero(column_mask)
    for start in range(0, n_selected, _PANEL_COLUMNS):
        entries = slice(*np.searchsorted(columns, [start, start + _PANEL_COLUMNS]))
        panel = np.zeros(
            (matrix.n_rows, min(_PANEL_COLUMNS, n_selected - start)), np.float32
        )
        panel[rows[entries], columns[entries] - start] = 1
        yield panel
