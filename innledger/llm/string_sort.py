"""Multikey quicksort (Bentley and Sedgewick, 1997) for the rows of a byte matrix."""

import numpy as np

from innledger.llm.arrays import sizes_to_offsets, concat_ranges


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix whose width is a multiple of eight.

    Each segment of rows with a common prefix is three-way partitioned around a pivot on its next eight
    bytes, and only the equal partition advances to the following eight. All active segments are
    partitioned together, so each recursion level takes one vectorised pass.
    """
    keys = np.ascontiguousarray(strings).view(">u8").astype(np.uint64)
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    rows = order.copy()
    positions = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    while len(rows):
        values = keys[rows, np.repeat(depths, sizes)]
        segment_starts = sizes_to_offsets(sizes)[:-1]
        pivots = np.repeat(values[segment_starts + rng.integers(sizes)], sizes)
        less, greater = values < pivots, values > pivots
        n_less, n_greater = (
            np.add.reduceat(mask, segment_starts, dtype=np.int64)
            for mask in (less, greater)
        )
        rows = np.concatenate(
            [rows.compress(mask) for mask in (less, less == greater, greater)]
        )
        positions = np.concatenate(
            [positions, positions + n_less, positions + sizes - n_greater]
        )
        depths = np.concatenate([depths, depths + 1, depths])
        sizes = np.concatenate([n_less, sizes - n_less - n_greater, n_greater])

        is_active = (sizes > 1) & (depths < keys.shape[1])
        is_active_row = np.repeat(is_active, sizes)
        order[concat_ranges(positions[~is_active], sizes[~is_active])] = rows[
            ~is_active_row
        ]
        rows, positions, sizes, depths = (
            rows[is_active_row],
            positions[is_active],
            sizes[is_active],
            depths[is_active],
        )
    return order


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise longest common prefix (LCP) lengths of two byte matrices."""
    mismatches = left != right
    return np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), mismatches.shape[1]
    )


class SortedStrings:
    """Sort ranks of a byte matrix's rows, with the LCP length between each rank and the previous one."""

    def __init__(self, strings: np.ndarray):
        order = multikey_quicksort(strings)
        sorted_rows = strings[order]
        self.ranks = np.empty_like(order)
        self.ranks[order] = np.arange(len(order))
        self.shared = np.concatenate(
            [[0], common_prefix_lengths(sorted_rows[:-1], sorted_rows[1:]), [0]]
        )

    def longest_shared(self) -> np.ndarray:
        """Return each row's maximum LCP length with any other row."""
        return np.maximum(self.shared[self.ranks], self.shared[self.ranks + 1])

    def classes(self, rows: np.ndarray, prefix_length: int) -> np.ndarray:
        """Return group ids for `rows`, where rows with the same first `prefix_length` bytes share an id."""
        return np.cumsum(self.shared < prefix_length)[self.ranks[rows]]
