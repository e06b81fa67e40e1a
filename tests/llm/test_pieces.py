"""Tests for SentencePiece encoding and decoding against the SentencePiece library."""

import struct
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from seatwright.llm import queries
from seatwright.llm.pieces import codec, model_file
from seatwright.llm.pieces.codec import decode_pieces, encode_pieces
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_colliding_columns_preserved,
    make_documents_df,
    generate_prose,
    read_pairs,
    table,
    with_colliding_columns,
)

TOKENIZER_EDGE_CASES = [
    "<s> </s><unk> <0x41>",
    "a▁b",
    " lead",
    "trail  ",
    "ﬁ ① Ａ",
    "1234 ----- 🧿",
]
TOKENIZER_EDGE_CASES += [
    f"a{' ' * run_length}b{' ' * run_length}" for run_length in range(2, 40)
]


def field(number: int, value: int | float | bytes) -> bytes:
    """Serialize one field of a protocol buffer message."""

    def encode_varint(n: int) -> bytes:
        return (
            bytes([n]) if n < 0x80 else bytes([n & 0x7F | 0x80]) + encode_varint(n >> 7)
        )

    if isinstance(value, bytes):
        return encode_varint(number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(number << 3) + encode_varint(value)


def write_test_model(
    path, model_type, scores, byte_fallback=False, normalizer=b""
) -> str:
    """Write a model with synthetic pieces and scores, and return its path."""
    pieces = [("<unk>", 0.0, model_file.UNKNOWN), ("<s>", 0.0, model_file.CONTROL)]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, model_file.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [(piece, score, model_file.NORMAL) for piece, score in scores.items()]
    piece_fields = (
        field(1, field(1, p.encode()) + field(2, s) + field(3, t)) for p, s, t in pieces
    )
    trainer_spec = field(3, model_type) + field(35, byte_fallback)
    path.write_bytes(
        b"".join(piece_fields) + field(2, trainer_spec) + field(3, normalizer)
    )
    return str(path)


def assert_matches_library(spark, model_path, texts):
    records = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    encoded = encode_pieces(
        with_colliding_columns(make_documents_df(spark, records)), model_path
    )
    result = decode_pieces(encoded, model_path, "decoded").toArrow()
    assert result.num_rows == len(records)
    assert_colliding_columns_preserved(result)
    processor = SentencePieceProcessor(model_file=model_path.removeprefix("file://"))
    for text, ids, decoded in rows(result, "text", "piece_ids", "decoded"):
        assert ids == processor.encode(text or ""), text
        assert decoded == processor.decode(ids), text


def test_published_bpe_model_matches_library_for_edge_cases_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *TOKENIZER_EDGE_CASES,
        generate_prose(300_000, 1),
        "x" * 50_000,
    ]
    assert_matches_library(spark, queries.default_piece_model_path(), texts)


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_unigram_model_with_character_map_matches_library(
    spark, tmp_path, byte_fallback
):
    pieces = [
        "▁",
        *"abefghilnorstuy<>0x41A",
        *SYLLABLES[:8],
        *(f"▁{s}" for s in SYLLABLES),
    ]
    scores = {piece: -2 - (i * 0.618) % 3 for i, piece in enumerate(pieces)}
    model_proto = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    character_map = model_file._parse_singular_fields(
        *model_file._fields(model_proto)[3]
    )[2]
    path = write_test_model(
        tmp_path / "m.model",
        model_file.UNIGRAM,
        scores,
        byte_fallback,
        field(2, character_map),
    )
    assert_matches_library(
        spark, path, [*EDGE_CASE_TEXTS, *TOKENIZER_EDGE_CASES, generate_prose(500, 2)]
    )


def test_multithreaded_encoding_matches_library():
    model_proto = Path(
        queries.default_piece_model_path().removeprefix("file://")
    ).read_bytes()
    texts = [generate_prose(30_000, seed) for seed in range(3)]
    with ThreadPoolExecutor(4) as pool:
        encoded = codec._Encoder(model_proto, pool, verify=False).encode(
            pa.array(texts)
        )
    assert encoded.to_pylist() == SentencePieceProcessor(
        model_proto=model_proto
    ).encode(texts)


def test_merge_ties_break_by_position_and_parity_errors_fail_the_job(
    spark, tmp_path, monkeypatch
):
    tied_scores = {"▁": -1.0, "a": -1.0, "b": -1.0, "c": -1.0, "bc": -2.0, "ab": -2.0}
    path = write_test_model(tmp_path / "m.model", model_file.BPE, tied_scores)
    assert_matches_library(spark, path, ["abc", "bcab", "cab abc", "a"])
    monkeypatch.setattr(codec, "_has_tied_merges", lambda _: False)
    with pytest.raises(PythonException, match="ParityError"):
        encode_pieces(make_documents_df(spark, [(1, "abc")]), path).collect()


def test_decoding_skips_null_control_and_out_of_range_ids(spark):
    path = queries.default_piece_model_path()
    [word_id] = SentencePieceProcessor(model_file=path.removeprefix("file://")).encode(
        "word"
    )
    records = [(None,), ([],), ([1, None, -4, word_id, 10**6, 2],)]
    decoded = decode_pieces(table(spark, records, piece_ids=pa.list_(pa.int32())), path)
    assert rows(decoded, "text") == [("",), ("",), ("word",)]


def test_empty_input_produces_no_rows_and_corrupt_model_is_rejected(spark, tmp_path):
    path = queries.default_piece_model_path()
    empty_docs = make_documents_df(spark, [])
    assert decode_pieces(encode_pieces(empty_docs, path), path).collect() == []
    (tmp_path / "broken").write_bytes(b"\x0a\x7fcut short")
    with pytest.raises(ValueError, match="Not a SentencePiece model"):
        encode_pieces(empty_docs, str(tmp_path / "broken"))


def test_sample_documents_round_trip(spark, sample_dir):
    result = queries.sentencepiece_round_trip(spark, sample_dir)
    path = queries.default_piece_model_path().removeprefix("file://")
    encode = SentencePieceProcessor(model_file=path).encode
    records = sorted(read_pairs(sample_dir, "documents", "doc_id", "text"))
    expected = [(doc_id, encode(text), True) for doc_id, text in records]
    assert rows(result, "doc_id", "piece_ids", "round_trip") == expected
