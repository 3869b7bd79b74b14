"""Block products of a sparse binary matrix, and connected components of the resulting graph."""

import numpy as np

from shiftledger.llm.arrays import expand_counts, find_runs

PANEL_COLUMNS = 1024


def count_overlaps(
    counts: np.ndarray, columns: np.ndarray, left: np.ndarray, right: np.ndarray
):
    """Count the columns each row in the ``left`` mask shares with each row in the ``right`` mask.

    ``columns`` lists column indices row by row, with ``counts[r]`` entries for row ``r``. Columns
    are sorted by their first row and grouped into panels. Each panel contributes a dense product
    over only the rows that have an entry in it.
    """
    overlaps = np.zeros((left.sum(), right.sum()), np.int64)
    order = np.argsort(columns)
    rows = np.repeat(np.arange(len(counts)), counts)[order]
    starts, column_counts = find_runs(columns[order])
    shared = np.flatnonzero(column_counts > 1)
    shared = shared[np.argsort(np.minimum.reduceat(rows, starts)[shared])]
    left_idx = np.cumsum(left) - 1
    right_idx = np.cumsum(right) - 1
    for panel_start in range(0, len(shared), PANEL_COLUMNS):
        panel = shared[panel_start : panel_start + PANEL_COLUMNS]
        col_idx, offsets = expand_counts(column_counts[panel])
        row_idx = rows[starts[panel][col_idx] + offsets]
        active = np.bincount(row_idx, minlength=len(counts)) > 0
        dense = np.zeros((active.sum(), len(panel)), np.float32)
        dense[(np.cumsum(active) - 1)[row_idx], col_idx] = 1
        product = dense[left[active]] @ dense[right[active]].T
        overlaps[
            np.ix_(left_idx[active & left], right_idx[active & right])
        ] += product.astype(int)
    in_both = left & right
    overlaps[left_idx[in_both], right_idx[in_both]] = counts[in_both]
    return overlaps


def least_connected(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest row index in each row's connected component.

    ``adjacency`` marks the edges between the ``left`` rows and the ``right`` rows.
    """
    size = len(left)
    roots = np.arange(size, dtype=np.int32)
    while True:
        new_roots = roots.copy()
        for src, dst, edges in ((left, right, adjacency), (right, left, adjacency.T)):
            min_neighbour_roots = np.where(edges, roots[dst], size).min(
                axis=1, initial=size
            )
            np.minimum.at(new_roots, roots[src], min_neighbour_roots)
        while not np.array_equal(new_roots, new_roots[new_roots]):
            new_roots = new_roots[new_roots]
        if np.array_equal(new_roots, roots):
            return roots
        roots = new_roots
