"""Tests for power-of-two sequence packing against a pure Python reference."""

import struct
import zlib
from collections import Counter

import pytest

from seatwright.llm import queries
from seatwright.llm.packing import assign_sequences, split_into_pieces, write_buckets
from seatwright.llm.support.tokenizing import SharedTokenizer
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    generate_prose,
    read_pairs,
    with_colliding_columns,
)
from tests.llm.test_tokenizing import load_library_encoder

PIECE_COLUMNS = ["doc_id", "start", "length", "doc_tokens"]


@pytest.fixture
def tokenizer(spark):
    return SharedTokenizer(spark, queries.tokenizer_path(queries.WORD_TOKENIZER_FILE))


def reference_pieces(records, max_length: int):
    """Greedily split each document's token ids into power-of-two pieces of at most max_length."""
    encode = load_library_encoder(queries.WORD_TOKENIZER_FILE)
    for doc_id, text in records:
        ids, start = [*encode(text or ""), 1], 0
        while start < len(ids):
            length = min(1 << (len(ids) - start).bit_length() - 1, max_length)
            packed = struct.pack(f"<{length}I", *ids[start : start + length])
            yield doc_id, start, length, len(ids), packed
            start += length


def test_sample_corpus_is_packed_without_padding(spark, sample_dir):
    packed = queries.power_of_two_packing(spark, sample_dir).toArrow()
    expected = reference_pieces(
        read_pairs(sample_dir, "documents", "doc_id", "text"), 2048
    )
    expected = sorted((*piece, zlib.crc32(ids)) for *piece, ids in expected)
    assert rows(packed, *PIECE_COLUMNS, "ids_crc32") == expected
    lengths = sorted((length for _, _, length, *_ in expected), reverse=True)
    expected_sequences = [
        (sequence_id, length, 0) for sequence_id, length in enumerate(lengths)
    ]
    assert rows(packed, "sequence_id", "length", "offset") == expected_sequences


def test_packing_matches_reference_for_edge_cases(spark, tokenizer):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "twice"),
        (20, "twice"),
        (20, "other"),
    ]
    records += [(21, "a <|endoftext|> b"), (22, generate_prose(200_000, 1))]
    pieces = split_into_pieces(
        with_colliding_columns(make_documents_df(spark, records)), tokenizer, end_id=1
    )
    packed = assign_sequences(pieces).toArrow()
    assert Counter(rows(packed, *PIECE_COLUMNS, "ids")) == Counter(
        reference_pieces(records, 2048)
    )
    assert sorted(packed["sequence_id"].to_pylist()) == list(range(packed.num_rows))
    assert_colliding_columns_preserved(packed, "length", "batch")


def test_batches_are_full_and_independent_of_partitioning(
    spark, settings, tokenizer, tmp_path
):
    docs = make_documents_df(
        spark, [(seed, generate_prose(seed, seed)) for seed in range(90)]
    )
    pieces = split_into_pieces(docs, tokenizer, end_id=1, max_length=32)
    write_buckets(assign_sequences(pieces, batch_tokens=64), str(tmp_path / "buckets"))
    assert len(list(tmp_path.glob("buckets/length=*"))) == 6
    columns = "sequence_id", "length", "batch", "doc_id", "ids"
    written = rows(spark.read.parquet(str(tmp_path / "buckets")), *columns)

    batch_sizes = Counter((length, batch) for _, length, batch, *_ in written)
    for (length, batch), num_sequences in batch_sizes.items():
        is_last = (length, batch + 1) not in batch_sizes
        assert num_sequences * length == 64 or (is_last and num_sequences * length < 64)
    settings("spark.sql.shuffle.partitions", "7")
    assert rows(assign_sequences(pieces, batch_tokens=64), *columns) == written
    assert rows(assign_sequences(pieces, batch_tokens=64, seed=1), *columns) != written


def test_empty_input_produces_no_sequences(spark, tokenizer):
    assert (
        rows(
            assign_sequences(
                split_into_pieces(make_documents_df(spark, []), tokenizer, 1)
            )
        )
        == []
    )


def test_max_length_must_be_a_power_of_two(spark, tokenizer):
    with pytest.raises(ValueError, match="power of two"):
        split_into_pieces(make_documents_df(spark, []), tokenizer, 1, max_length=1000)
