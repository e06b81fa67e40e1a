"""Order MinHash sketches over a text's sequence of word k-mers."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from xxhash import xxh3_128_digest

from seatwright.llm.support.arrays import (
    LOW_32_MASK,
    extend,
    list_array,
    mix64,
    occurrence_numbers,
    lengths_to_offsets,
    row_hashes,
)
from seatwright.llm.support.texts import Texts, Windows

SKETCH_COLUMNS = "digest binary, length long, bands array<long>"


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity criteria and LSH parameters for near-duplicate detection.

    Attributes:
        kmer_words: The number of words in a k-mer.
        threshold: The minimum edit similarity of two texts: one minus their word-level edit
            distance divided by the longer length. Shared k-mers must also cover at least this
            fraction of each text's words, so isolated common words don't count. The default
            tolerates scattered edits to 10% of the words.
        kmers_per_band: The number of k-mers sampled per band. A match requires the same order.
        bands: The number of independent bands. A long text and a copy with 10% scattered edits
            match in a band with probability about 0.17, giving a false negative rate below 0.1%.
    """

    kmer_words: int = 5
    threshold: float = 0.8
    kmers_per_band: int = 2
    bands: int = 40

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.kmer_words, self.kmers_per_band, self.bands) < 1
        ):
            raise ValueError(
                "The threshold must be in (0, 1], and all counts positive."
            )

    @property
    def edit_rate(self) -> float:
        """Edits allowed per word, plus an epsilon so rounding can't drop pairs at the threshold."""
        return 1 - self.threshold + 1e-12

    def limit(self, num_words: int) -> int:
        """Return the maximum number of edits allowed in a text of ``num_words`` words."""
        return int(num_words * self.edit_rate)

    def sketch(self, texts: Texts) -> dict:
        """Compute the ``SKETCH_COLUMNS``: word sequence digest, word count and band keys."""
        words = texts.plain_words()
        hashes = words.hashes()
        kmers = words.windows(self.kmer_words, hashes)
        kmer_counts = np.diff(kmers.offsets)
        digests = [
            (
                xxh3_128_digest(hashes[start:end])
                if end > start
                else xxh3_128_digest(texts[i], 1)
            )
            for i, (start, end) in enumerate(pairwise(words.offsets))
        ]
        bands = self._bands(
            hash_kmer_occurrences(kmers), kmers.offsets[:-1][kmer_counts > 0]
        )
        band_lists = list_array(
            lengths_to_offsets((kmer_counts > 0) * self.bands),
            bands.ravel().view(np.int64),
        )
        return {"digest": digests, "length": words.counts(), "bands": band_lists}

    def _bands(self, kmers: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one row of band keys for each segment of ``kmers`` delimited by ``starts``."""
        high_bits = kmers & ~LOW_32_MASK
        positions = np.arange(len(kmers), dtype=np.uint64)
        keys = []
        for band, multiplier in enumerate(mix64(np.arange(self.bands)) | 1):
            # Store each k-mer's position in the low 32 bits so the minimum also gives the argmin.
            ranks = high_bits * multiplier
            ranks |= positions
            sampled = []
            for _ in range(self.kmers_per_band):
                sampled.append(np.minimum.reduceat(ranks, starts) & LOW_32_MASK)
                ranks[sampled[-1]] |= ~LOW_32_MASK
            ordered_kmers = kmers[np.sort(sampled, axis=0)]
            keys.append(row_hashes(np.full(len(starts), band), *ordered_kmers))
        return np.column_stack(keys)


def hash_kmer_occurrences(kmers: Windows) -> np.ndarray:
    """Hash each k-mer with its occurrence number in the text, so that repeats are distinct."""
    return extend(
        kmers.hashes, occurrence_numbers(extend(kmers.hashes, kmers.owners()))
    )
