"""Match texts against a size-bounded block of benchmark items."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from seatwright.llm.decontamination.simhash import (
    HammingIndex,
    SlidingSimHash,
    counter_bits,
)
from seatwright.llm.support.arrays import (
    lengths_to_offsets,
    positions_in_segments,
    concat_ranges,
    window_hashes,
)
from seatwright.llm.support.texts import Texts, Words, chunk_bounds

MAX_WORD_WEIGHT = 3

# Batch sizes for query windows and for the candidates the index returns for them.
_WINDOWS_AT_ONCE = 1 << 15
_CANDIDATES_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a passage to a benchmark item.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum fraction of an item's shingle weight that a passage of the same length
            must contain.
        radius: Maximum Hamming distance between candidate fingerprints.
        exact_below_words: Items with fewer words are too short to allow edits and must match
            exactly.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 7
    exact_below_words: int = 8

    def __post_init__(self):
        if (
            min(self.shingle_words, self.exact_below_words) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "Numbers of words must be positive, and the threshold be in (0, 1]."
            )

    def window_sizes(self, num_words: int) -> list[int]:
        """Return an item's window sizes: its length if short, else the two largest that fit.

        Sizes come from a series that grows by about 25% per step, so items of similar length can
        reuse a text's fingerprints.
        """
        sizes = [min(self.exact_below_words, num_words)]
        while (next_size := sizes[-1] + max(sizes[-1] // 4, 1)) <= num_words:
            sizes.append(next_size)
        return [size for size in sizes[-2:] if size]


@dataclass(frozen=True)
class _WeightedWords:
    """Word hashes and weights. Short words tend to be common, so they get the lowest weight."""

    hashes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, words: Words) -> _WeightedWords:
        return cls(
            words.hashes(),
            np.clip((words.ends - words.starts) // 2, 1, MAX_WORD_WEIGHT),
        )

    def __getitem__(self, part: slice) -> _WeightedWords:
        return _WeightedWords(self.hashes[part], self.weights[part])

    def fingerprints(self, sizes: Collection[int]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each window size with the fingerprints of all windows of that size."""
        bits_by_size = {size: counter_bits(size * MAX_WORD_WEIGHT) for size in sizes}
        hashers = {
            n: SlidingSimHash(self.hashes, self.weights, n)
            for n in set(bits_by_size.values())
        }
        return (
            (size, hashers[bits_by_size[size]].fingerprints(size)) for size in sizes
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct shingle hashes and their word weights summed over all occurrences."""
        unique_hashes, inverse = np.unique(
            window_hashes(self.hashes, width), return_inverse=True
        )
        prefix_sums = lengths_to_offsets(self.weights)
        return unique_hashes, np.bincount(
            inverse, prefix_sums[width:] - prefix_sums[:-width]
        )


class ItemMatcher:
    """Matches texts against benchmark items, indexing all item windows by window size."""

    def __init__(self, items: pa.ChunkedArray, rule: MatchRule):
        chunks = []
        lengths = []
        windows_by_size = defaultdict(list)
        for bounds in chunk_bounds(items):
            words = Texts.of(items[bounds]).plain_words()
            chunks.append(_WeightedWords.of(words))
            lengths.append(words.counts())
            items_by_size = defaultdict(list)
            for item_idx, length in enumerate(words.counts().tolist()):
                for size in rule.window_sizes(length):
                    items_by_size[size].append(item_idx)
            for size, fingerprints in chunks[-1].fingerprints(items_by_size):
                counts = words.counts()[items_by_size[size]] - size + 1
                item_fingerprints = fingerprints[
                    concat_ranges(words.offsets[items_by_size[size]], counts)
                ]
                item_indices = bounds.start + np.repeat(items_by_size[size], counts)
                windows_by_size[size].append(
                    (
                        item_fingerprints,
                        item_indices,
                        positions_in_segments(lengths_to_offsets(counts)),
                    )
                )

        self._items = _WeightedWords(
            *map(np.concatenate, zip(*((c.hashes, c.weights) for c in chunks)))
        )
        self._rule = rule
        self._offsets = lengths_to_offsets(np.concatenate(lengths))
        self._indexes = {}
        for size, windows in windows_by_size.items():
            fingerprints, *locations = map(np.concatenate, zip(*windows))
            radius = rule.radius if size >= rule.exact_below_words else 0
            self._indexes[size] = HammingIndex(fingerprints, radius), *locations

    def _candidates(
        self, text: _WeightedWords, offsets: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return (text index, item index, item start) for windows within the Hamming radius."""
        max_fanout = max(
            (index.candidates_per_query for index, *_ in self._indexes.values()),
            default=1,
        )
        batch_size = min(_WINDOWS_AT_ONCE, int(_CANDIDATES_AT_ONCE / max_fanout) + 1)
        candidates = set()
        for chunk_start in range(0, len(text.hashes), _WINDOWS_AT_ONCE):
            chunk = text[
                chunk_start : chunk_start
                + _WINDOWS_AT_ONCE
                + max(self._indexes, default=0)
            ]
            for size, fingerprints in chunk.fingerprints(self._indexes):
                (index, item_indices, positions), queries = (
                    self._indexes[size],
                    fingerprints[:_WINDOWS_AT_ONCE],
                )
                for batch_start in range(0, len(queries), batch_size):
                    window_starts, entries = index.search(
                        queries[batch_start : batch_start + batch_size]
                    )
                    window_starts += chunk_start + batch_start
                    text_indices = (
                        np.searchsorted(offsets, window_starts, side="right") - 1
                    )
                    columns = (
                        text_indices,
                        item_indices[entries],
                        window_starts - positions[entries],
                    )
                    candidates.update(zip(*(column.tolist() for column in columns)))
        return candidates

    def _similarity(self, passage: _WeightedWords, item: _WeightedWords) -> float:
        width = len(item.hashes)
        if width >= self._rule.exact_below_words:
            width = min(width, self._rule.shingle_words)
        (passage_shingles, passage_weights), (item_shingles, item_weights) = (
            passage.shingles(width),
            item.shingles(width),
        )
        _, item_pos, passage_pos = np.intersect1d(
            item_shingles, passage_shingles, assume_unique=True, return_indices=True
        )
        return (
            np.minimum(item_weights[item_pos], passage_weights[passage_pos]).sum()
            / item_weights.sum()
        )

    def matches(self, texts: Texts) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, item index, start, similarity) for each match's best passage."""
        words, best_matches = texts.plain_words(), {}
        text = _WeightedWords.of(words)
        for text_idx, item_idx, start in sorted(self._candidates(text, words.offsets)):
            item = self._items[self._offsets[item_idx] : self._offsets[item_idx + 1]]
            text_start, text_end = words.offsets[text_idx : text_idx + 2]
            passage = text[
                max(start, text_start) : min(start + len(item.hashes), text_end)
            ]
            _, best_similarity = best_matches.get((text_idx, item_idx), (0, 0.0))
            if (
                best_similarity < 1
                and (similarity := self._similarity(passage, item)) > best_similarity
            ):
                best_matches[text_idx, item_idx] = (
                    max(start - text_start, 0),
                    similarity,
                )
        return (
            pair + match
            for pair, match in best_matches.items()
            if match[1] >= self._rule.threshold
        )
