"""Build training sequences using dataset decomposition (Pouransari et al., 2024).

A document of 5,003 tokens is split into pieces of 2048, 2048, 512, 256, 128, 8, 2 and 1 tokens.
Each piece is a separate sequence, and sequences of equal length form a bucket from which batches
are sampled. No padding is needed, and no sequence crosses a document boundary.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seatwright.llm.support.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from seatwright.llm.support.batches import annotate
from seatwright.llm.support.documents import unique_column_name
from seatwright.llm.support.texts import Texts
from seatwright.llm.support.tokenizing import ID_TYPE, SharedTokenizer
from seatwright.session import get_shuffle_partitions
from seatwright.sources.scratch import materialize

_PIECE_FIELDS = {
    "start": "long",
    "length": "long",
    "doc_tokens": "long",
    "ids": "binary",
}
_CHUNK_BYTES = 6 << 20


def decompose_into_powers_of_two(
    totals: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the powers of two that sum to each total, largest first, and per-total offsets."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = totals[:, None] // powers
    counts[:, 1:] %= 2
    return np.repeat(np.tile(powers, len(totals)), counts.ravel()), lengths_to_offsets(
        counts.sum(axis=1)
    )


def split_into_pieces(
    docs: DataFrame, tokenizer: SharedTokenizer, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and return one row per piece.

    A piece has ``length`` tokens, a power of two up to ``max_length``, and begins at position
    ``start`` in a document of ``doc_tokens`` tokens. ``ids`` replaces ``text`` and holds the token
    ids as little-endian 32-bit integers. Other columns are repeated for each piece. No shuffle is
    required.

    A null or empty text yields one piece containing only ``end_id``. Rows are processed
    independently, so document ids may be null or duplicated, duplicate rows yield duplicate pieces,
    and empty input yields empty output.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("The longest sequence must have a power of two as its length.")
    pieces_col = unique_column_name(docs, "pieces")

    def tokenize_and_split(texts: Texts) -> dict:
        tokens = tokenizer.encoder().encode(texts)
        ids = np.insert(tokens.ids, tokens.offsets[1:], end_id)
        totals = np.diff(tokens.offsets) + 1
        lengths, offsets = decompose_into_powers_of_two(totals, max_length)
        boundaries = lengths_to_offsets(lengths)
        doc_indices = offsets_to_segment_ids(offsets)
        packed = (
            Texts(ids.view(np.uint8), boundaries * ID_TYPE.itemsize)
            .to_arrow()
            .cast(pa.binary())
        )
        columns = [
            boundaries[:-1] - lengths_to_offsets(totals)[doc_indices],
            lengths,
            totals[doc_indices],
            packed,
        ]
        return {
            pieces_col: list_array(
                offsets, pa.StructArray.from_arrays(columns, list(_PIECE_FIELDS))
            )
        }

    fields = ", ".join(
        f"{field}: {data_type}" for field, data_type in _PIECE_FIELDS.items()
    )
    with_pieces = annotate(
        docs,
        f"{pieces_col} array<struct<{fields}>>",
        lambda: tokenize_and_split,
        _CHUNK_BYTES,
    )
    return (
        with_pieces.drop("text", *_PIECE_FIELDS)
        .select("*", F.inline(pieces_col))
        .drop(pieces_col)
    )


def assign_sequences(
    pieces: DataFrame, batch_tokens: int = 1 << 19, seed: int = 0
) -> DataFrame:
    """Assign each piece a sequence id and a batch within its length bucket.

    Adds ``sequence_id`` (contiguous, from the longest bucket to the shortest), ``offset`` (the
    piece's position in its sequence, always 0) and ``batch`` (zero-based within each bucket). Every
    batch but a bucket's last has ``batch_tokens`` tokens, or as close as the length allows.

    The order within a bucket is pseudorandom and depends only on the pieces and the ``seed``.
    Pieces with the same ``doc_id``, ``start`` and ``length`` get consecutive ids. Each bucket is
    split into hash-range partitions (``lane``) that are numbered in parallel, so only their row
    counts need to be combined.
    """
    num_partitions = get_shuffle_partitions(pieces.sparkSession)
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "start"), 1)
    row = F.struct(pieces.drop("sequence_id", "offset", "batch")["*"])
    keyed = materialize(
        pieces.select("length", sort_key.alias("lot"), row.alias("row")), "pieces"
    )
    keyed = keyed.withColumn("lane", F.expr(f"((lot >> 32) * {num_partitions}) >> 31"))

    def count_preceding(window: WindowSpec) -> Column:
        return F.sum("count").over(window) - F.col("count")

    # One row per partition and power of two, regardless of the number of pieces.
    partition_offsets = (
        keyed.groupBy("length", "lane")
        .count()
        .withColumn(
            "overall", count_preceding(Window.orderBy(F.desc("length"), "lane"))
        )
        .withColumn(
            "in_bucket", count_preceding(Window.partitionBy("length").orderBy("lane"))
        )
    )
    row_index = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("lot")) - 1
    )
    return (
        keyed.withColumn("place", row_index)
        .join(F.broadcast(partition_offsets), ["length", "lane"])
        .selectExpr(
            "row.*",
            "overall + place AS sequence_id",
            "0L AS offset",
            f"(in_bucket + place) div greatest({batch_tokens} div length, 1) AS batch",
        )
    )


def write_buckets(sequences: DataFrame, output_dir: str) -> None:
    """Write sequences to a new Parquet directory, partitioned by length and sorted by id per file.

    Empty input produces no partition directories.
    """
    ordered = sequences.sortWithinPartitions("length", "sequence_id")
    ordered.write.partitionBy("length").parquet(output_dir)
