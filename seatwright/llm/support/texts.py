"""Batches of texts represented as flat arrays of bytes or words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from seatwright.llm.support.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    window_hashes,
)

CHUNK_BYTES = 1 << 20


def hash_strings(strings: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64)


def chunk_bounds(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices of about ``chunk_bytes`` each, without splitting any text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = run_offsets(starts // chunk_bytes).tolist()
    return map(slice, boundaries, boundaries[1:])


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Create a view of an Arrow string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> bytes:
        return self.data[self.offsets[index] : self.offsets[index + 1]].tobytes()

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return the strings as an Arrow array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Remove byte ranges, which must be sorted, non-overlapping and each within one string."""
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Texts(self.data[keep_mask], self.offsets - removed_before)

    def words(self) -> Words:
        """Tokenize on ASCII whitespace, without normalization."""
        return self._split(
            (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        )

    def lower_ascii(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data | is_upper.view(np.uint8) << 5, self.offsets)

    def plain_words(self) -> Words:
        """Tokenize into alphanumeric words, hashed case-insensitively."""
        data = self.data
        in_word = (data >= 0x80) | ((data | 0x20) - np.uint8(ord("a")) < 26)
        in_word |= data - np.uint8(ord("0")) < 10
        multibyte_starts = np.flatnonzero(data[:-1] >= 0xC2)
        prefixes = (
            data[multibyte_starts].astype(np.uint16) << 8 | data[multibyte_starts + 1]
        )
        # UTF-8 prefixes and lengths of Latin-1 symbols, general punctuation and CJK punctuation.
        for low, high, length in (
            (0xC280, 0xC2BF, 2),
            (0xE280, 0xE281, 3),
            (0xE380, 0xE380, 3),
        ):
            symbol_starts = multibyte_starts[(prefixes >= low) & (prefixes <= high)]
            in_word.put(symbol_starts[:, None] + np.arange(length), False, mode="clip")
        return self._split(in_word, fold_case)

    def _split(
        self, in_word: np.ndarray, normalize: Callable[[bytes], bytes] | None = None
    ) -> Words:
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        encoded = (
            Texts(self.data[in_word], lengths_to_offsets(ends - starts))
            .to_arrow()
            .dictionary_encode()
        )
        codes = encoded.indices.to_numpy()
        vocab = encoded.dictionary.to_numpy(False)
        vocab_hashes = hash_strings(map(normalize, vocab) if normalize else vocab)
        offsets = np.searchsorted(starts, self.offsets)
        return Words(starts, ends, offsets, codes, vocab, vocab_hashes)


def fold_case(word: bytes) -> bytes:
    """Case-fold a UTF-8 word for case-insensitive comparison."""
    return (
        word.lower()
        if word.isascii()
        else word.decode(errors="replace").casefold().encode()
    )


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order.

    Attributes:
        starts: Start byte offset of each word in the text buffer.
        ends: End byte offset of each word (exclusive).
        offsets: Text ``i`` contains the words ``offsets[i]:offsets[i + 1]``.
        codes: Index of each word in ``spellings``.
        spellings: The vocabulary of distinct words, as bytes.
        spelling_hashes: A 64-bit hash of each vocabulary entry, stable across batches.
    """

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    spellings: np.ndarray
    spelling_hashes: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return self.spelling_hashes[self.codes]

    def windows(self, window_size: int, hashes: np.ndarray | None = None) -> Windows:
        """Return each text's n-grams of ``window_size`` words, optionally with custom word hashes."""
        counts = np.maximum(self.counts() - window_size + 1, 0)
        starts = concat_ranges(self.offsets[:-1], counts)
        hashes = self.hashes() if hashes is None else hashes
        return Windows(
            window_hashes(hashes, window_size)[starts],
            starts,
            lengths_to_offsets(counts),
        )


@dataclass(frozen=True)
class Windows:
    """Word n-grams, stored as hashes, first-word indices and per-text offsets."""

    hashes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each window."""
        return offsets_to_segment_ids(self.offsets)
