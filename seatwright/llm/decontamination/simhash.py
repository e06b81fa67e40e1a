"""Sliding-window SimHash fingerprints and an index for exact Hamming radius search."""

from itertools import combinations

import numpy as np

from seatwright.llm.support.arrays import lengths_to_offsets, concat_ranges

_BLOCKS, _BLOCK_BITS = 4, 16


def counter_bits(window_weight: int) -> int:
    """Return the counter width in bits needed for a window's votes. Narrower is faster."""
    return 8 * np.min_scalar_type(window_weight).itemsize


class SlidingSimHash:
    """Computes any window's fingerprint from prefix sums of weighted per-bit votes."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray, counter_width: int):
        weights = weights.astype(np.uint64)
        self._weights = np.cumsum(np.pad(weights, (1, 0)))
        self._ones = np.uint64(sum(1 << bit for bit in range(0, 64, counter_width)))
        self._top = np.uint64(1 << counter_width - 1)
        # Each prefix sum packs several counters. Carries between them cancel on subtraction.
        votes = ((hashes >> bit & self._ones) * weights for bit in range(counter_width))
        self._votes = [np.cumsum(np.pad(lane, (1, 0))) for lane in votes]

    def fingerprints(self, width: int) -> np.ndarray:
        """Fingerprint each window of ``width`` features, setting bits with over half its weight."""
        half_weights = self._weights[width:] - self._weights[:-width] >> 1
        bias = (self._top - np.uint64(1) - half_weights) * self._ones
        fingerprints = np.zeros(len(bias), np.uint64)
        for votes in self._votes:
            top_bits = votes[width:] - votes[:-width]
            top_bits += bias
            top_bits &= self._ones * self._top
            fingerprints >>= 1
            fingerprints |= top_bits
        return fingerprints


class _BlockIndex:
    """Inverted index from block values to posting lists of integers."""

    def __init__(self, values: np.ndarray, numbers: np.ndarray):
        self._counts = np.bincount(values, minlength=1 << _BLOCK_BITS)
        self._offsets, self.is_filled = (
            lengths_to_offsets(self._counts),
            self._counts > 0,
        )
        self._numbers = numbers.astype(np.int32)[np.argsort(values, kind="stable")]

    def expand(
        self, query_indices: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Explode each value's posting list into parallel arrays of query indices and postings."""
        counts = self._counts[values]
        return (
            np.repeat(query_indices, counts),
            self._numbers[concat_ranges(self._offsets[values], counts)],
        )


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012).

    If two fingerprints differ in at most ``radius`` bits, one of their four blocks differs in at
    most ``radius // 4`` bits. Each block value is indexed under all neighbors within that distance,
    so searches have no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = [
            sum(1 << bit for bit in bits)
            for distance in range(radius // _BLOCKS + 1)
            for bits in combinations(range(_BLOCK_BITS), distance)
        ]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            values = np.unique(block)
            neighbors = (values[:, None] ^ np.array(flip_masks, np.uint16)).ravel()
            postings = _BlockIndex(block, np.arange(len(block)))
            self._tables.append(
                (_BlockIndex(neighbors, np.repeat(values, len(flip_masks))), postings)
            )
        self.candidates_per_query = (
            _BLOCKS * len(fingerprints) * len(flip_masks) / (1 << _BLOCK_BITS)
        )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return query and fingerprint indices of all pairs within the radius. Pairs may repeat."""
        matches = []
        for block, (neighbor_index, postings) in zip(
            _split_into_blocks(queries), self._tables
        ):
            query_indices = np.flatnonzero(neighbor_index.is_filled.take(block))
            query_indices, candidates = postings.expand(
                *neighbor_index.expand(query_indices, block[query_indices])
            )
            in_radius = (
                np.bitwise_count(
                    queries[query_indices] ^ self._fingerprints[candidates]
                )
                <= self._radius
            )
            matches.append((query_indices[in_radius], candidates[in_radius]))
        return tuple(np.concatenate(arrays) for arrays in zip(*matches))
