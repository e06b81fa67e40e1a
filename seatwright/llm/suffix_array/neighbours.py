"""Find repeats from the longest common prefixes (LCP) of adjacent suffixes.

Comparing the heads of neighbouring suffixes partitions the suffix array into *intervals*. If two
suffixes are neighbours in an interval, and so are the two that start one phrase later, the first
pair's common prefix is one phrase longer than the second's (Kärkkäinen et al., 2009). In text
order, common prefixes of any length therefore appear as *runs* of consecutive suffixes whose
neighbours are also consecutive.
"""

import numpy as np

from seatwright.llm.suffix_array.edges import WHOLE_INTERVAL
from seatwright.llm.suffix_array.phrases import PhraseSplitter
from seatwright.llm.support.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    positions_in_segments,
    row_hashes,
    run_offsets,
)
from seatwright.llm.support.exchange import Records, concatenate, take

# Intervals with more suffixes than this are split into parts of this size.
MAX_PART_ANCHORS = 2048


def compare_neighbours(bucket: int, suffixes: Records, ranks: np.ndarray) -> Records:
    """Return the ``interval``, ``part`` and neighbours of each suffix in a suffix array range.

    ``before`` and ``after`` are hashes of the neighbours' start positions relative to the suffix.
    All values are 0 if there is no such neighbour. The first and last intervals may continue in
    another range, so they are treated as split.
    """
    order = np.flatnonzero(suffixes["head"])
    order = order[np.argsort(ranks[order])]
    sizes = np.diff(run_offsets(suffixes["head"][order]))
    is_split = sizes > MAX_PART_ANCHORS
    is_split[:1] = is_split[-1:] = True
    is_candidate = is_split | (sizes > 1)
    order, sizes, is_split = (
        order[np.repeat(is_candidate, sizes)],
        sizes[is_candidate],
        is_split[is_candidate],
    )
    # Break ties by position so that duplicate texts have consistent neighbours throughout.
    order = order[
        np.lexsort([suffixes["index"][order], suffixes["strip"][order], ranks[order]])
    ]

    heads, batch_ids, indices = (
        suffixes[name][order] for name in ("head", "strip", "index")
    )
    is_same_head = heads[1:] == heads[:-1]
    index_deltas = np.diff(indices)
    part_ids = (
        WHOLE_INTERVAL
        + 1
        + (bucket << 24)
        + positions_in_segments(lengths_to_offsets(sizes)) // MAX_PART_ANCHORS
    )
    interval, part, before, after = np.zeros((4, len(ranks)), np.uint64)
    interval[order] = heads
    part[order] = np.where(np.repeat(is_split, sizes), part_ids, WHOLE_INTERVAL)
    before[order[1:]] = row_hashes(batch_ids[:-1], index_deltas) * is_same_head
    after[order[:-1]] = row_hashes(batch_ids[1:], index_deltas) * is_same_head
    return {"interval": interval, "part": part, "before": before, "after": after}


def common_prefixes(
    anchors: Records, splitter: PhraseSplitter
) -> tuple[Records, np.ndarray]:
    """Return a batch's runs that span a full window, and a mask of anchors needing boundary checks.

    A run covers the bytes from the anchor at index ``first`` up to ``end``. An anchor needs no check
    if it is in no interval, or if all its windows duplicate those of the preceding suffix.
    """
    offsets = lengths_to_offsets(anchors["sizes"])
    indices = np.arange(len(anchors["sizes"]))
    head_bytes = (
        offsets[indices + splitter.head_phrases(anchors["sizes"])] - offsets[:-1]
    )
    positions, repeats = anchors["anchor"], []
    for side in ("after", "before"):
        runs = run_offsets(anchors[side])
        run_starts = runs[:-1]
        ends = (positions + head_bytes)[runs[1:] - 1]
        is_repeat = (anchors[side][run_starts] != 0) & (
            ends - positions[run_starts] >= splitter.window_bytes
        )
        repeats.append(take({"first": run_starts, "end": ends}, is_repeat))

    run_ids = offsets_to_segment_ids(runs)
    starts = positions - anchors["lead"]
    is_covered = (positions[run_starts][run_ids] <= starts) & (
        starts + anchors["extent"] <= ends[run_ids]
    )
    return concatenate(repeats), (anchors["interval"] != 0) & ~(
        is_repeat[run_ids] & is_covered
    )
