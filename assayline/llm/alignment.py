"""Banded edit distance using the furthest-reaching diagonal algorithm (Ukkonen, 1985)."""

import numpy as np

_UNREACHED = -(1 << 40)
_CELLS_PER_STEP = 1 << 20


def banded_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> int | None:
    """Return the Levenshtein distance between two sequences, or None if it exceeds ``max_distance``.

    After each edit, diagonals that cannot reach the end within ``max_distance`` are pruned. The cost grows with the
    length plus the square of the distance, so even long near-duplicates are cheap to compare.
    """
    target_diagonal = len(right) - len(left)
    if abs(target_diagonal) > max_distance:
        return None
    # Track the furthest position in ``left`` reached on each diagonal, with diagonal 0 at index ``offset``.
    offset = max_distance + 1
    furthest = np.full(2 * offset + 1, _UNREACHED)
    furthest[offset] = -1
    for edits in range(max_distance + 1):
        low = offset + max(-edits, target_diagonal - (max_distance - edits), -len(left))
        high = (
            offset
            + min(edits, target_diagonal + (max_distance - edits), len(right))
            + 1
        )
        diagonals = np.arange(low - offset, high - offset)
        ends = np.minimum(len(left), len(right) - diagonals)
        rows = np.maximum(
            np.maximum(furthest[low:high], furthest[low + 1 : high + 1]) + 1,
            furthest[low - 1 : high - 1],
        )
        furthest[low:high] = _extend_diagonals(
            left, right, np.minimum(rows, ends), diagonals, ends
        )
        if furthest[offset + target_diagonal] == len(left):
            return edits
    return None


def _extend_diagonals(
    left: np.ndarray,
    right: np.ndarray,
    rows: np.ndarray,
    diagonals: np.ndarray,
    ends: np.ndarray,
):
    """Extend each diagonal while the sequences match, using increasing strides."""
    active = np.flatnonzero(rows < ends)
    active = active[left[rows[active]] == right[rows[active] + diagonals[active]]]
    stride = 32
    while len(active):
        stride = min(4 * stride, max(1, _CELLS_PER_STEP // len(active)))
        positions = rows[active, None] + np.arange(stride + 1)
        stop_mask = left.take(positions, mode="clip") != right.take(
            positions + diagonals[active, None], mode="clip"
        )
        stop_mask[:, -1] = True
        match_lengths = stop_mask.argmax(axis=1)
        rows[active] = np.minimum(rows[active] + match_lengths, ends[active])
        active = active[(match_lengths == stride) & (rows[active] < ends[active])]
    return rows
