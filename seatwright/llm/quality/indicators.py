"""Extract hashed n-gram indicator features from text."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from seatwright.llm.support.arrays import (
    extend,
    row_hashes,
    run_offsets,
    run_start_mask,
)
from seatwright.llm.support.texts import Texts, Words

WORD_FEATURES, SHAPE_FEATURES = 1 << 20, 1 << 16
NUM_FEATURES = WORD_FEATURES + SHAPE_FEATURES

WORD_ORDERS, SHAPE_ORDERS = (1, 2), (1, 2, 3)


def _build_byte_classes() -> np.ndarray:
    """Map bytes to classes: 1 for A-Z, 2 for digits, one per punctuation mark, and 0 otherwise."""
    classes = np.zeros(256, np.uint64)
    for i, chars in enumerate(
        [string.ascii_uppercase, string.digits, *string.punctuation]
    ):
        classes[list(chars.encode())] = i + 1
    return classes


_BYTE_CLASSES = _build_byte_classes()


def _hash_word_shapes(words: Words) -> np.ndarray:
    """Hash each word's byte classes, last byte's class, and whether it equals the previous word."""
    vocabulary = Texts.of(pa.array(words.spellings, pa.large_binary()))
    classes = _BYTE_CLASSES[vocabulary.data]
    class_masks = np.bitwise_or.reduceat(
        np.uint64(1) << classes, vocabulary.offsets[:-1]
    )
    shapes = row_hashes(class_masks, classes[vocabulary.offsets[1:] - 1])
    is_run_start = np.append(run_start_mask(words.codes), True)
    is_run_start[words.offsets] = True
    return extend(shapes[words.codes], is_run_start[:-1])


@dataclass(frozen=True)
class IndicatorFeatures:
    """Sparse binary features in CSR layout.

    Text ``i`` has the distinct, sorted feature indices ``features[offsets[i]:offsets[i + 1]]``.
    They represent word n-grams and word-shape n-grams; the latter generalize to unseen words.
    """

    features: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> IndicatorFeatures:
        """Extract features from full texts, splitting words on ASCII whitespace."""
        words, pair_chunks = texts.words(), []

        def add_ngrams(
            hashes: np.ndarray, orders: Sequence[int], base_index: int, num_buckets: int
        ) -> None:
            for order in orders:
                ngrams = words.windows(order, hashes)
                features = base_index + (
                    (ngrams.hashes >> 32).view(np.int64) & (num_buckets - 1)
                )
                pair_chunks.append(ngrams.owners() << 32 | features)

        add_ngrams(words.hashes(), WORD_ORDERS, 0, WORD_FEATURES)
        add_ngrams(
            _hash_word_shapes(words), SHAPE_ORDERS, WORD_FEATURES, SHAPE_FEATURES
        )
        pairs = np.sort(np.concatenate(pair_chunks))
        pairs = pairs[run_start_mask(pairs)]
        return cls(
            pairs.astype(np.int32),
            np.searchsorted(pairs, np.arange(len(texts) + 1) << 32),
        )

    def values(self) -> np.ndarray:
        """Return feature values, L2-normalizing each text's word and shape features separately."""
        is_shape = self.features >= WORD_FEATURES
        sizes = np.diff(np.union1d(run_offsets(is_shape), self.offsets))
        return np.repeat((sizes**-0.5).astype(np.float32), sizes)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by text, given one term per indicator."""
        sums = np.zeros(len(self.offsets) - 1)
        has_features = np.diff(self.offsets) > 0
        sums[has_features] = np.add.reduceat(
            terms, self.offsets[:-1][has_features], dtype=float
        )
        return sums
