"""Token ids of many texts at once, from a ``tokenizers`` file or a SentencePiece model.

Both libraries spend microseconds on every word, and most words have come before. So texts are cut
where no token can reach across, and each worker remembers the ids of the words that it has seen.
"""

from __future__ import annotations

import os
import re
from codecs import charmap_decode
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from seatwright.llm.support.arrays import (
    argsort_hashes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from seatwright.llm.support.texts import Texts, chunk_bounds, hash_strings

# Maximum size of a tokenizer file to broadcast. Published tokenizers are a few megabytes.
MAX_FILE_BYTES = 64 << 20

# When a worker's word cache exceeds this size, the newer half is evicted.
MAX_CACHE_BYTES = 64 << 20

ID_TYPE = np.dtype("<i4")

_BYTES_PER_CALL = 1 << 16
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_WHITESPACE_BYTES = [
    chr(code).encode() for code in range(0x3001) if chr(code).isspace()
] + [_SPACE_MARKER.encode()]
_PROBE_TEXT = " Once more,  it's\n the 2nd Übung: (a)\tb \n\nc  "

# The most common word pattern, and probe texts that cover its letters and punctuation.
_PUNCTUATION = ".,!?:;#$%&*"
_PLAIN_WORD = re.compile(f"([ \n][A-ZÀ-ÖØ-Þ]?[a-zß-öø-ÿ]+)([{_PUNCTUATION}]*)")
_PLAIN_WORDS = re.compile(f"(?:{_PLAIN_WORD.pattern})+")
_LETTERS = "".join(c for c in map(chr, range(256)) if _PLAIN_WORD.fullmatch(f" {c}"))
_PLAIN_PROBE_TEXTS = [
    " the",
    " Word.\nÜber,\nit...",
    f" {_LETTERS}{_PUNCTUATION}",
    f" Z{_LETTERS[::-1]}",
]

# Byte-level vocabularies map non-printable bytes to characters starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_UNICODE_TO_BYTE = dict(enumerate(_NON_PRINTABLE_BYTES, start=0x100))
_BYTE_LEVEL_ALPHABET = "".join(map(chr, range(256))).translate(
    {b: c for c, b in _UNICODE_TO_BYTE.items()}
)


def _word_offsets(texts: Texts) -> np.ndarray:
    """Return word boundaries: each text offset and each inner space not preceded by whitespace."""
    is_start = np.append(texts.data == ord(" "), False)
    is_start[texts.offsets[1:] - 1] = False
    spaces = np.flatnonzero(is_start)
    ambiguous = spaces[
        texts.data[spaces - 1] - np.uint8(ord("!")) > ord("~") - ord("!")
    ]
    preceding_bytes = np.zeros(len(ambiguous), np.int64)
    for length in (1, 2, 3):
        preceding_bytes |= (
            texts.data.take(ambiguous - length, mode="clip").astype(np.int64)
            << 8 * length - 8
        )
        whitespace_codes = [
            int.from_bytes(seq, "big")
            for seq in _WHITESPACE_BYTES
            if len(seq) == length
        ]
        is_start[ambiguous[np.isin(preceding_bytes, whitespace_codes)]] = False
    is_start[texts.offsets] = True
    return np.flatnonzero(is_start)


@dataclass(frozen=True)
class Tokens:
    """Text ``i`` has the token ids ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray


class _WordCache:
    """Cache of token ids, keyed by sorted 64-bit word hashes."""

    def __init__(self):
        self._hashes = np.zeros(0, np.uint64)
        self._ids = np.zeros(0, ID_TYPE)
        self._starts, self._lengths = np.zeros((2, 0), np.int32)

    def make_room(self) -> None:
        """Evict the newer half of an oversized cache. Frequent words tend to be cached early."""
        if 2 * self._hashes.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._ids = self._ids[: len(self._ids) // 2]
            keep_mask = self._starts + self._lengths < len(self._ids)
            self._hashes, self._starts, self._lengths = (
                c[keep_mask] for c in self._columns()
            )

    def _columns(self) -> tuple[np.ndarray, ...]:
        return self._hashes, self._starts, self._lengths

    def lacks(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that are not cached."""
        if not len(self._hashes):
            return np.ones(len(hashes), bool)
        return (
            self._hashes.take(np.searchsorted(self._hashes, hashes), mode="clip")
            != hashes
        )

    def add(self, hashes: np.ndarray, id_lists: pa.ListArray) -> None:
        """Cache the token ids for ``hashes``, which must be sorted and not yet cached."""
        positions = np.searchsorted(self._hashes, hashes)
        offsets = id_lists.offsets.to_numpy()
        inserts = zip(
            self._columns(), (hashes, len(self._ids) + offsets[:-1], np.diff(offsets))
        )
        self._hashes, self._starts, self._lengths = (
            np.insert(c, positions, values) for c, values in inserts
        )
        self._ids = np.concatenate([self._ids, id_lists.values.to_numpy()])

    def ids_of(self, hashes: np.ndarray) -> pa.ListArray:
        """Look up the token ids for ``hashes``, which must already be cached."""
        positions = np.searchsorted(self._hashes, hashes)
        starts = self._starts[positions]
        lengths = self._lengths[positions]
        return list_array(
            lengths_to_offsets(lengths), self._ids[concat_ranges(starts, lengths)]
        )


class Encoder:
    """Encodes texts word by word, or whole if splitting would change the tokenization."""

    def __init__(self, splits_on_words: bool):
        self._known = _WordCache()
        self.by_word = splits_on_words
        probe_ids = self.encode(Texts.of(pa.array([_PROBE_TEXT]))).ids.tolist()
        self.by_word &= [probe_ids] == self._encode_strings([_PROBE_TEXT])

    def _encode_strings(self, strings: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def _token_bytes(self) -> list[bytes]:
        raise NotImplementedError

    @cached_property
    def spellings(self) -> pa.LargeBinaryArray:
        """The decoded bytes of each token, indexed by token id."""
        return pa.array(self._token_bytes(), pa.large_binary())

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        hashes = hash_strings(words.to_numpy(False))
        order = argsort_hashes(hashes)
        self._known.make_room()
        if len(cache_misses := order[self._known.lacks(hashes[order])]):
            new_words, id_lists = words.take(cache_misses), []
            for bounds in chunk_bounds(new_words, _BYTES_PER_CALL):
                strings = [
                    word.decode(errors="replace")
                    for word in new_words[bounds].to_numpy(False)
                ]
                id_lists.append(
                    pa.array(self._encode_strings(strings), pa.list_(pa.int32()))
                )
            self._known.add(hashes[cache_misses], pa.concat_arrays(id_lists))
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return self._known.ids_of(hashes[order]).take(inverse_order)

    def encode(self, texts: Texts) -> Tokens:
        """Encode texts without adding special tokens. Invalid UTF-8 is treated as U+FFFD."""
        if not len(texts.data):
            return Tokens(np.zeros(0, ID_TYPE), texts.offsets)
        boundaries = _word_offsets(texts) if self.by_word else np.unique(texts.offsets)
        words = (
            Texts(texts.data, boundaries)
            .to_arrow()
            .cast(pa.binary())
            .dictionary_encode()
        )
        id_lists = self._ids_of(words.dictionary).take(words.indices)
        offsets = id_lists.offsets.to_numpy()[
            np.searchsorted(boundaries, texts.offsets)
        ]
        return Tokens(id_lists.values.to_numpy(), offsets.astype(np.int64))


class _TokenizersEncoder(Encoder):
    def __init__(self, content: bytes, plain_specials: bool):
        # Disable parallelism, or the library starts one thread per CPU core in every task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_specials
        pre_tokenizer = self._tokenizer.pre_tokenizer
        splits_on_words = (
            pre_tokenizer is not None and len(pre_tokenizer.pre_tokenize_str("a b")) > 1
        )
        self._spell = self._plain_spelling() if splits_on_words else None
        super().__init__(splits_on_words)

    def _encode_whole(self, string: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([string], add_special_tokens=False)[
            0
        ].ids

    def _plain_spelling(self) -> Callable[[str], str] | None:
        """Return a function that matches the tokenizer's preprocessing of plain words, or None.

        Preprocessing dominates the library's runtime, so these words go directly to the model.
        """
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if any(
            set(token.lower()) <= set(f"{_LETTERS}{_PUNCTUATION} \n")
            for token in added_tokens
        ):
            return None
        expected = list(map(self._encode_whole, _PLAIN_PROBE_TEXTS))
        for normalize in (
            str,
            str.lower,
            str.lstrip,
            lambda word: word.lstrip().lower(),
        ):
            if self._encode_with(normalize, _PLAIN_PROBE_TEXTS) == expected:
                return normalize
        return None

    def _encode_with(
        self, normalize: Callable | None, strings: list[str]
    ) -> list[list[int]]:
        tokenize = self._tokenizer.model.tokenize

        def encode(string: str) -> list[int]:
            if not (normalize and _PLAIN_WORDS.fullmatch(string)):
                return self._encode_whole(string)
            tokens = []
            for word, punctuation in _PLAIN_WORD.findall(string):
                tokens += tokenize(
                    charmap_decode(
                        normalize(word).encode(), "strict", _BYTE_LEVEL_ALPHABET
                    )[0]
                )
                if punctuation:
                    tokens += tokenize(punctuation)
            return [token.id for token in tokens]

        return list(map(encode, strings))

    def _encode_strings(self, strings: list[str]) -> list[list[int]]:
        return self._encode_with(self._spell, strings)

    def _token_bytes(self) -> list[bytes]:
        entries = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return [
            (e or "").translate(_UNICODE_TO_BYTE).encode("latin-1", "ignore")
            for e in entries
        ]


class _SentencePieceEncoder(Encoder):
    """SentencePiece encoder that treats a text's leading space as the model's dummy prefix."""

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        self._pieces = self._model.id_to_piece(
            list(range(self._model.get_piece_size()))
        )
        super().__init__(
            not any(
                map(
                    re.compile(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}").search,
                    self._pieces,
                )
            )
        )

    def _encode_strings(self, strings: list[str]) -> list[list[int]]:
        return self._model.encode(
            [string.removeprefix(" ") for string in strings], num_threads=1
        )

    def _token_bytes(self) -> list[bytes]:
        is_byte = self._model.is_byte
        return [
            (
                bytes.fromhex(piece[3:5])
                if is_byte(piece_id)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for piece_id, piece in enumerate(self._pieces)
        ]


class SharedTokenizer:
    """A tokenizer file at any path that Spark can read, broadcast to the workers.

    A ``.json`` file is loaded with the ``tokenizers`` library, and any other as a SentencePiece
    model. With ``plain_specials``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, path: str, plain_specials: bool = False):
        files = spark.read.format("binaryFile").load(path)
        rows = files.filter(F.col("length") <= MAX_FILE_BYTES).select("content").take(2)
        if len(rows) != 1:
            raise ValueError(
                f"{path} must be one file of at most {MAX_FILE_BYTES} bytes."
            )
        self._shared = spark.sparkContext.broadcast({"content": bytes(rows[0].content)})
        self._is_json = path.endswith(".json")
        self._plain_specials = plain_specials

    def encoder(self) -> Encoder:
        """Return this process's encoder, cached on the broadcast value for reuse across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = (
                _TokenizersEncoder(state["content"], self._plain_specials)
                if self._is_json
                else _SentencePieceEncoder(state["content"])
            )
        return state["encoder"]
