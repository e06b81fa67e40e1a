"""Bounded edit distance between two sequences (Ukkonen, 1985)."""

import numpy as np

from seatwright.llm.support.arrays import common_prefix_length


def bounded_edit_distance(first: np.ndarray, second: np.ndarray, limit: int) -> int:
    """Return the Levenshtein distance between two sequences, or ``limit + 1`` if above ``limit``.

    For each edit count, track the furthest row reached on each diagonal of the alignment matrix.
    The band includes only diagonals that can still reach the final cell with the remaining edits.
    """
    rows, columns = len(first), len(second)
    target_diagonal = columns - rows
    if abs(target_diagonal) > limit or not rows or not columns:
        return min(abs(target_diagonal), limit + 1)
    offset = limit + 1
    furthest = np.full(2 * offset + 1, -1)
    for edits in range(limit + 1):
        remaining = limit - edits
        band = np.arange(
            max(-edits, target_diagonal - remaining, -rows),
            min(edits, target_diagonal + remaining, columns) + 1,
        )
        indices = offset + band
        last_rows = np.minimum(rows, columns - band)
        advanced = np.maximum(furthest[indices], furthest[indices + 1]) + 1
        frontier = np.minimum(np.maximum(advanced, furthest[indices - 1]), last_rows)
        matches = first.take(frontier, mode="clip") == second.take(
            frontier + band, mode="clip"
        )
        for i in np.flatnonzero(matches & (frontier < last_rows)):
            frontier[i] += common_prefix_length(
                first[frontier[i] :], second[frontier[i] + band[i] :]
            )
        furthest[indices] = frontier
        if furthest[offset + target_diagonal] == rows:
            return edits
    return limit + 1
