"""Vectorized hashing, grouping and slicing of flat arrays."""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa

T = TypeVar("T")

LOW_32_MASK = np.uint64(0xFFFFFFFF)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def extend(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each sequence's running hash with its next value."""
    extended = hashes * GOLDEN_RATIO_64
    extended ^= extended >> 29
    extended += values.astype(np.uint64, copy=False)
    extended *= _MULTIPLIERS[0]
    extended ^= extended >> 32
    return extended


def row_hashes(first_column: np.ndarray, *other_columns: np.ndarray) -> np.ndarray:
    """Hash each row of the given integer columns."""
    return reduce(extend, other_columns, mix64(first_column))


def sliding_reduce(values: np.ndarray, window_size: int, merge: Callable) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values in O(log window_size) passes.

    ``merge`` combines the results of two windows, which may overlap.
    """
    if len(values) < window_size:
        return values[:0]
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = merge(values[:-step], values[step:])
        current_size += step
    return values


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes."""
    return sliding_reduce(hashes, window_size, extend)


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes uniformly onto ``0 .. num_buckets - 1``, preserving their order."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort``, several times faster when values differ in their high bits.

    Each value's low bits are replaced by its index, so a plain sort does nearly all the work.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    sort_keys = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    sort_keys.sort()
    order = (sort_keys & index_mask).view(np.int64)
    presorted = hashes[order]
    return (
        order
        if (presorted[1:] >= presorted[:-1]).all()
        else order[np.argsort(presorted, kind="stable")]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = reduce(
        np.logical_or, (column[1:] != column[:-1] for column in columns)
    )
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct hash, by ascending hash, and the inverse indices."""
    order = argsort_hashes(hashes)
    inverse = np.empty(len(hashes), np.int64)
    is_first = run_start_mask(hashes[order])
    inverse[order] = np.cumsum(is_first) - 1
    return order[is_first], inverse


def positions_in_segments(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def occurrence_numbers(keys: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of earlier occurrences of its key."""
    order = np.argsort(keys, kind="stable")
    prior_counts = np.empty(len(keys), np.int64)
    prior_counts[order] = positions_in_segments(run_offsets(keys[order]))
    return prior_counts


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def chunk_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Group consecutive items into chunks, yielding each as soon as it reaches ``target_size``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the longest common prefix length. Cost scales with the prefix, not the arrays."""
    max_length = min(len(left), len(right))
    length = 0
    step = 256
    while length < max_length:
        end = min(length + step, max_length)
        differs = left[length:end] != right[length:end]
        if differs[mismatch := differs.argmax()]:
            return length + int(mismatch)
        length, step = end, 2 * step
    return max_length
