"""Multikey quicksort (Bentley and Sedgewick, 1997), vectorized across all ranges at each recursion level."""

import numpy as np

from assayline.llm.arrays import offsets, ragged_range


def multikey_quicksort(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a byte matrix using 8-byte keys. The matrix width must be a multiple of 8.

    Returns the sort order and, for each sorted row, the length in bytes of its longest common prefix (LCP) with the
    previous row, rounded down to a multiple of 8. The first row's LCP is -1.
    """
    n_rows = len(strings)
    keys_per_row = strings.shape[1] // 8
    keys = (
        np.ascontiguousarray(strings).view(">u8").T.astype(np.uint64, order="C").ravel()
    )
    order = np.arange(n_rows)
    lcp = np.full(n_rows, 8 * keys_per_row)
    lcp[:1] = -1
    rng = np.random.default_rng(0)

    # Ranges left to sort. Rows within a range have identical keys before that range's depth.
    starts = np.array([0])
    sizes = np.array([n_rows])
    depths = np.array([0])
    while (unsorted := (sizes > 1) & (depths < keys_per_row)).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        range_offsets = offsets(sizes)[:-1]
        rows = order[ragged_range(starts, sizes)]
        values = keys[np.repeat(depths * n_rows, sizes) + rows]
        pivot = np.repeat(values[range_offsets + rng.integers(sizes)], sizes)

        masks = [values < pivot, values == pivot, values > pivot]
        part_sizes = np.array(
            [np.add.reduceat(mask, range_offsets, dtype=np.int64) for mask in masks]
        )
        part_starts = starts + np.cumsum(part_sizes, axis=0) - part_sizes
        for mask, part_start, part_size in zip(
            masks, part_starts, part_sizes, strict=True
        ):
            order[ragged_range(part_start, part_size)] = rows[np.flatnonzero(mask)]
            is_boundary = (part_size > 0) & (part_start > starts)
            lcp[part_start[is_boundary]] = 8 * depths[is_boundary]
        starts = part_starts.ravel()
        sizes = part_sizes.ravel()
        depths = np.concatenate([depths, depths + 1, depths])
    return order, lcp
