"""SentencePiece encoding and decoding of a corpus, without a shuffle."""

import os
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from seatwright.llm.pieces.backend import (
    SPACE_MARKER,
    build_decoder,
    build_normalizer,
    build_segmenter,
)
from seatwright.llm.pieces.model_file import (
    BPE,
    CONTROL,
    IDENTITY_NORMALIZER_SPEC,
    NORMAL,
    PieceModel,
)
from seatwright.llm.support.arrays import list_array, lengths_to_offsets, run_offsets
from seatwright.llm.support.batches import annotate_column
from seatwright.llm.support.documents import text_or_empty
from seatwright.llm.support.texts import Texts, chunk_bounds

# Maximum model size to broadcast. Published models are a few megabytes.
MAX_MODEL_BYTES = 64 << 20

# A task clears its cache of encoded words when it exceeds this size.
MAX_CACHE_BYTES = 16 << 20

_CHUNK_BYTES = 4 << 20
_DECODE_CHUNK_PIECES = 200_000
_WORDS_PER_BATCH, _WORDS_PER_STRING = 4096, 16


class ParityError(RuntimeError):
    """Raised when the rebuilt tokenizer and the SentencePiece library encode a text differently."""


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    files = spark.read.format("binaryFile").load(path)
    rows = files.filter(F.col("length") <= MAX_MODEL_BYTES).select("content").take(2)
    if len(rows) != 1:
        raise ValueError(
            f"{path} must be one model file of at most {MAX_MODEL_BYTES} bytes."
        )
    model_proto = bytes(rows[0].content)
    # Fail fast on the driver if the model is unusable, rather than in every task.
    PieceModel.parse(model_proto)
    return spark.sparkContext.broadcast(model_proto)


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return Texts(data, offsets).to_arrow().view(pa.large_string())


def _limit_tokenizer_threads() -> None:
    """Prevent ``tokenizers`` from starting one thread per machine core in every Spark task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"


def _has_tied_merges(model: PieceModel) -> bool:
    """Return whether BPE merges tie on score. Position breaks ties, so no fixed ranking works."""
    merged_ids = (
        i for piece, i in model.of_type(NORMAL).items() if piece[1:].strip(SPACE_MARKER)
    )
    scores = [model.scores[i] for i in merged_ids]
    return model.model_type == BPE and len(set(scores)) < len(scores)


class _Encoder:
    """Encoder that caches the ids of each distinct word, including its leading spaces.

    This is equivalent to encoding whole texts as long as no piece spans a word boundary. If the
    model has such pieces, each text is treated as a single word.
    """

    def __init__(self, model_proto: bytes, pool: ThreadPoolExecutor, verify: bool):
        _limit_tokenizer_threads()
        model = PieceModel.parse(model_proto)
        self._pool = pool
        self._prefix = " " if model.add_dummy_prefix else ""
        self._normalizer = build_normalizer(model)
        self._segmenter = build_segmenter(model)
        spans_words = re.compile(f"[^{SPACE_MARKER}]{SPACE_MARKER}").search
        self._by_word = SPACE_MARKER in model.of_type(NORMAL) and not any(
            map(spans_words, model.pieces)
        )
        self._opens_word = np.array(
            [piece.startswith(SPACE_MARKER) for piece in model.pieces]
        )
        self._is_blank = np.array(
            [piece.endswith(SPACE_MARKER) for piece in model.pieces]
        )
        self._original = self._original_segmenter = None
        self._has_ties = _has_tied_merges(model)
        if verify or self._has_ties:
            self._original = SentencePieceProcessor(model_proto=model_proto)
            self._original_segmenter = SentencePieceProcessor(
                model_proto=model_proto + IDENTITY_NORMALIZER_SPEC
            )
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.list_(pa.int32()))

    def _normalize(self, texts: pa.Array) -> Texts:
        normalized = texts
        if self._normalizer is not None:
            normalized = pa.array(
                map(self._normalizer.normalize_str, texts.to_pylist()), pa.string()
            )
        prefixed = pc.binary_join_element_wise(self._prefix, normalized, "")
        normalized = pc.replace_substring(
            pc.if_else(pc.equal(normalized, ""), "", prefixed), SPACE_MARKER, " "
        )
        if self._original is not None and self._normalizer is not None:
            for text, actual in zip(texts.to_pylist(), normalized.to_pylist()):
                if self._original.normalize(text).replace(SPACE_MARKER, " ") != actual:
                    raise ParityError(f"Normalized differently: {text[:80]!r}")
        return Texts.of(normalized)

    def _encode_words(self, column: pa.Array) -> pa.ListArray:
        """Encode concatenated words and split the ids by word, to amortize per-string overhead."""
        words = Texts.of(column)
        is_space = words.data == ord(" ")
        boundaries = words.offsets[1:-1]
        is_joined = (
            np.pad(is_space[boundaries] > is_space[boundaries - 1], 1) & self._by_word
        )
        is_joined[::_WORDS_PER_STRING] = False
        strings = _to_string_array(words.data, words.offsets[~is_joined]).to_pylist()

        encodings = self._segmenter.encode_batch_fast(strings, add_special_tokens=False)
        id_lists = [encoding.ids for encoding in encodings]
        if self._original_segmenter is not None:
            reference_ids = self._original_segmenter.encode(strings, num_threads=1)
            mismatches = [
                s
                for s, actual, expected in zip(strings, id_lists, reference_ids)
                if actual != expected
            ]
            if mismatches and not self._has_ties:
                raise ParityError(f"Encoded differently: {mismatches[0][:400]!r}")
            id_lists = reference_ids

        id_lists = pa.array(id_lists, self._word_ids.type)
        ids = id_lists.values.to_numpy()
        is_boundary = (
            np.pad(self._opens_word[ids[1:]] > self._is_blank[ids[:-1]], 1)
            & self._by_word
        )
        is_boundary[id_lists.offsets] = True
        return list_array(np.flatnonzero(is_boundary), ids)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the piece ids of distinct words, encoding cache misses in parallel batches."""
        if self._words.nbytes + self._word_ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        is_new = cache_indices < 0
        new_words = words.filter(is_new)
        starts = range(0, len(new_words), _WORDS_PER_BATCH)
        batches = (new_words.slice(start, _WORDS_PER_BATCH) for start in starts)
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        encoded = self._pool.map(self._encode_words, batches)
        self._word_ids = pa.concat_arrays([self._word_ids, *encoded])
        return self._word_ids.take(cache_indices)

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Return the piece ids of each text."""
        texts = self._normalize(column.cast(pa.string()))
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._by_word:
            is_space = texts.data == ord(" ")
            is_boundary[1:-1] = is_space[1:] > is_space[:-1]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _to_string_array(texts.data, boundaries).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        word_offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        return list_array(
            word_offsets[np.searchsorted(boundaries, texts.offsets)], ids.flatten()
        )


class _Decoder:
    """Decoder that converts piece ids to text and strips the model's dummy prefix."""

    def __init__(self, model: PieceModel):
        _limit_tokenizer_threads()
        self._tokenizer = build_decoder(model)
        self._is_printed = np.array(model.types) != CONTROL
        strip_prefix = model.add_dummy_prefix or model.remove_extra_whitespace
        self._has_prefix = [
            strip_prefix and piece.startswith(SPACE_MARKER) for piece in model.pieces
        ]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text."""
        starts = lengths_to_offsets(id_lists.value_lengths().to_numpy())[:-1]
        chunks = pairwise(run_offsets(starts // _DECODE_CHUNK_PIECES))
        texts = (
            text
            for start, end in chunks
            for text in self._decode_some(id_lists[start:end])
        )
        return pa.array(texts, pa.string())

    def _decode_some(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self._is_printed))
        printable_indices = np.flatnonzero(
            in_vocab & self._is_printed.take(ids, mode="clip")
        )
        offsets = np.searchsorted(
            printable_indices, lengths_to_offsets(id_lists.value_lengths().to_numpy())
        )
        sequences = [
            ids[printable_indices[start:end]].tolist()
            for start, end in pairwise(offsets)
        ]
        texts = self._tokenizer.decode_batch(sequences, skip_special_tokens=False)
        return [
            text[1:] if sequence and self._has_prefix[sequence[0]] else text
            for sequence, text in zip(sequences, texts)
        ]


def encode_pieces(
    docs: DataFrame, model_path: str, verify: bool = True, round_trip: bool = False
) -> DataFrame:
    """Add ``piece_ids`` by encoding each full text with a SentencePiece unigram or BPE model.

    Each task encodes batches on ``spark.task.cpus`` threads. With ``verify``, all output is checked
    against the SentencePiece library, and any mismatch fails the job with a ``ParityError`` to keep
    incorrect ids out of training data. ``round_trip`` adds a boolean column of the same name that
    indicates whether decoding the ids reproduces the text.

    When merge scores tie, the SentencePiece library's choice of the leftmost merge is used. Null
    and empty texts yield no pieces. Control piece names in the input are treated as ordinary text,
    and invalid UTF-8 is replaced with U+FFFD. Rows are processed independently, so duplicates are
    preserved and empty input yields empty output.
    """
    broadcast_model = _broadcast_model(docs.sparkSession, model_path)
    num_threads = int(docs.sparkSession.conf.get("spark.task.cpus", "1"))

    def encode(batches: Iterator[pa.Array]) -> Iterator[dict]:
        encoder = decoder = None
        with ThreadPoolExecutor(num_threads) as pool:
            for texts in (
                b[bounds] for b in batches for bounds in chunk_bounds(b, _CHUNK_BYTES)
            ):
                encoder = encoder or _Encoder(broadcast_model.value, pool, verify)
                columns = {"piece_ids": encoder.encode(texts)}
                if round_trip:
                    decoder = decoder or _Decoder(
                        PieceModel.parse(broadcast_model.value)
                    )
                    columns["round_trip"] = pc.equal(
                        decoder.decode(columns["piece_ids"]), texts
                    )
                yield columns

    schema = "piece_ids array<int>" + (", round_trip boolean" if round_trip else "")
    return annotate_column(docs, F.make_valid_utf8(text_or_empty()), schema, encode)


def decode_pieces(rows: DataFrame, model_path: str, output: str = "text") -> DataFrame:
    """Decode ``piece_ids`` into the text column named by ``output``.

    The result is the original text after model normalization, with U+2581 replaced by a space. A
    null or empty list yields an empty string. Control pieces, nulls and out-of-range ids are
    skipped.
    """
    broadcast_model = _broadcast_model(rows.sparkSession, model_path)

    def decode(batches: Iterator[pa.ListArray]) -> Iterator[dict]:
        decoder = None
        for id_lists in batches:
            decoder = decoder or _Decoder(PieceModel.parse(broadcast_model.value))
            yield {output: decoder.decode(id_lists)}

    ids = F.coalesce(F.col("piece_ids").cast("array<int>"), F.array())
    return annotate_column(rows, ids, f"`{output}` string", decode)
