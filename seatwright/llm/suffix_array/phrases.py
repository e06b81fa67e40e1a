"""Content-defined chunking: split identical text into identical phrases, regardless of position.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimizer: the position,
among its first ``reach``, where the next eight bytes have the lowest hash. Phrases run from one
anchor to the next. Identical windows have the same anchor offset and the same ``core_bytes`` after
it, and therefore the same first few phrases. A suffix array over phrases thus groups all repeats
together using a small fraction of the suffixes of a byte-level suffix array.
"""

from dataclasses import dataclass

import numpy as np

from seatwright.llm.support.arrays import (
    GOLDEN_RATIO_64,
    LOW_32_MASK,
    extend,
    lengths_to_offsets,
    run_start_mask,
    sliding_reduce,
)
from seatwright.llm.support.exchange import Records
from seatwright.llm.support.texts import Texts, hash_strings

MIN_WINDOW_BYTES = 16

_GRAM_BYTES = 8
_MAX_PHRASE_BYTES = 0xFF
_SLICE_BYTES = 1 << 16
_DROPPED_HASH_BITS = 16


def _hash_ngrams(data: np.ndarray) -> np.ndarray:
    ngrams = np.ndarray(len(data) - _GRAM_BYTES + 1, np.uint64, data, strides=(1,))
    hashes = np.empty(len(ngrams), np.uint32)
    for start in range(0, len(ngrams), _SLICE_BYTES):
        chunk = ngrams[start : start + _SLICE_BYTES].copy()
        hashes[start : start + _SLICE_BYTES] = (
            chunk ^ chunk >> 29
        ) * GOLDEN_RATIO_64 >> 32
    return hashes


@dataclass(frozen=True)
class PhraseSplitter:
    """Splits text into phrases for the given window ``lengths``.

    A longer window uses the anchor of the shortest window starting at the same position.
    """

    lengths: tuple[int, ...]

    def __post_init__(self):
        if self.window_bytes < MIN_WINDOW_BYTES:
            raise ValueError(f"Repeats must have at least {MIN_WINDOW_BYTES} bytes.")

    @property
    def window_bytes(self) -> int:
        """The minimum window length."""
        return min(self.lengths)

    @property
    def reach(self) -> int:
        """The number of candidate anchor positions in a window."""
        return min((self.window_bytes - _GRAM_BYTES) * 5 // 12, _MAX_PHRASE_BYTES)

    @property
    def core_bytes(self) -> int:
        """The number of bytes, starting at an anchor, shared by all of its windows."""
        return self.window_bytes - self.reach + 1

    @property
    def head_bytes(self) -> int:
        """The prefix length in which a suffix's *head* phrases start. The core determines them."""
        return self.core_bytes - self.reach - _GRAM_BYTES + 1

    def _anchors(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all anchor positions and the start of each anchor's first window."""
        anchors, window_starts = [], []
        for start in range(0, len(hashes) - self.reach + 1, _SLICE_BYTES):
            chunk = hashes[start : start + _SLICE_BYTES + self.reach - 1].astype(
                np.uint64
            )
            indexed_hashes = chunk << 32 | np.arange(len(chunk), dtype=np.uint64)
            minimizers = sliding_reduce(indexed_hashes, self.reach, np.minimum)
            run_starts = np.flatnonzero(run_start_mask(minimizers))
            anchors.append(
                start + (minimizers[run_starts] & LOW_32_MASK).view(np.int64)
            )
            window_starts.append(start + run_starts)
        anchors = np.concatenate(anchors)
        window_starts = np.concatenate(window_starts)
        is_run_start = run_start_mask(anchors)
        return anchors[is_run_start], window_starts[is_run_start]

    def parse(self, texts: Texts) -> Records:
        """Return one record per phrase. The combined texts must be at least one window long.

        ``values`` are the phrase hashes and ``sizes`` their lengths. A phrase starts at byte
        ``anchor`` of the text at index ``owner``. ``windows`` counts the consecutive windows in
        that text that share the anchor, the first of which starts ``lead`` bytes before it. The
        anchor's windows of all lengths lie within ``extent`` bytes of that start.
        """
        anchors, window_starts = self._anchors(_hash_ngrams(texts.data))
        hashes = hash_strings(Texts(texts.data, anchors).to_arrow().to_numpy(False))
        sizes, anchors = np.diff(anchors), anchors[:-1]
        text_indices = np.searchsorted(texts.offsets, anchors, side="right") - 1
        starts = np.maximum(window_starts[:-1], texts.offsets[text_indices])
        remaining_bytes = texts.offsets[text_indices + 1] - starts
        window_counts = np.minimum(
            window_starts[1:] - starts, remaining_bytes - self.window_bytes + 1
        ).clip(0)
        return {
            "values": hashes >> _DROPPED_HASH_BITS | 1,
            "sizes": sizes,
            "owner": text_indices,
            "anchor": anchors - texts.offsets[text_indices],
            "lead": anchors - starts,
            "windows": window_counts,
            "extent": np.minimum(
                window_counts - 1 + max(self.lengths), remaining_bytes
            ),
        }

    def head_phrases(self, sizes: np.ndarray) -> np.ndarray:
        """Return the number of phrases in the head of each suffix."""
        starts = lengths_to_offsets(sizes)[:-1]
        return np.searchsorted(starts, starts + self.head_bytes) - np.arange(len(sizes))

    def heads(self, symbols: Records) -> Records:
        """Return a fingerprint of each suffix's ``head``, or 0 where ``has_windows`` is false."""
        counts = self.head_phrases(symbols["sizes"])
        hashes = np.zeros(len(counts), np.uint64)
        active = np.flatnonzero(symbols["has_windows"])
        for offset in range(counts.max(initial=0)):
            active = active[counts[active] > offset]
            hashes[active] = extend(hashes[active], symbols["values"][active + offset])
        return {"head": hashes >> _DROPPED_HASH_BITS | symbols["has_windows"]}
