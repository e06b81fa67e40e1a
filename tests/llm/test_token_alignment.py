"""Tests for token alignment against a reference that maps each byte to its two tokens."""

import hashlib
import os
import re
from collections import Counter
from functools import cache
from itertools import groupby

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from seatwright.llm import queries
from seatwright.llm.support.tokenizing import SharedTokenizer
from seatwright.llm.token_alignment import pair_counts
from seatwright.llm.token_alignment.overlaps import align_tokens
from seatwright.llm.token_alignment.pair_counts import count_id_pairs, score_links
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

TOKENIZER_FILES = queries.BYTE_TOKENIZER_FILE, queries.PIECE_MODEL_FILE


@pytest.fixture
def tokenizers(spark):
    return [
        SharedTokenizer(spark, queries.tokenizer_path(file), True)
        for file in TOKENIZER_FILES
    ]


@cache
def plain_tokenizers():
    """Return a (text to token IDs, token ID to bytes) function pair for each tokenizer."""
    bpe_path, spm_path = (
        os.path.join(os.environ["TOKENIZER_DIR"], file) for file in TOKENIZER_FILES
    )
    id_to_token = Tokenizer.from_file(bpe_path).id_to_token
    id_to_piece = SentencePieceProcessor(spm_path).IdToPiece
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {
        chr(0x100 + i): b
        for i, b in enumerate(sorted(set(range(256)) - set(printable)))
    }

    def decode_piece(token_id):
        if byte_match := re.fullmatch("<0x(..)>", id_to_piece(token_id)):
            return bytes.fromhex(byte_match[1])
        return id_to_piece(token_id).replace("▁", " ").encode()

    encode = load_library_encoder(TOKENIZER_FILES[0], plain_specials=True)
    return [
        (
            lambda text: encode(" " + text),
            cache(lambda n: bytes(map(char_to_byte.get, id_to_token(n)))),
        ),
        (load_library_encoder(TOKENIZER_FILES[1]), cache(decode_piece)),
    ]


def plain_alignment(text: str | None) -> tuple[list, list, list, str]:
    """Return both tokenizers' token IDs, the alignment links and the serialized groups."""
    ids, byte_to_token = [], []
    for encode, decode in plain_tokenizers():
        ids.append(encode(text or ""))
        if not text or b"".join(map(decode, ids[-1])) != f" {text}".encode():
            return [], [], [], ""
        byte_to_token.append(
            [pos for pos, token_id in enumerate(ids[-1]) for _ in decode(token_id)]
        )
    links = [link for link, _ in groupby(zip(*byte_to_token))]
    groups = []
    for link, prev_link in zip(links, [(-1, -1), *links]):
        if link[0] != prev_link[0] and link[1] != prev_link[1]:
            groups.append(({}, {}))
        for side in (0, 1):
            groups[-1][side][link[side]] = str(ids[side][link[side]])
    serialized = ";".join(
        "|".join(",".join(side.values()) for side in group) for group in groups
    )
    return *ids, links, serialized


def reference_scores(alignments: list[tuple]) -> list[tuple[int, int]]:
    pairs_by_doc = [[(a[i], b[j]) for i, j in links] for a, b, links, _ in alignments]
    counts = Counter(pair for pairs in pairs_by_doc for pair in set(pairs))
    max_counts = Counter()
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    return [
        (
            sum(counts[pair] == max_counts[pair[0]] for pair in pairs),
            sum(map(counts.get, pairs)),
        )
        for pairs in pairs_by_doc
    ]


def test_alignment_matches_reference_on_sample_corpus(spark, sample_dir):
    records = sorted(read_pairs(sample_dir, "documents", "doc_id", "text"))
    alignments = [plain_alignment(text) for _, text in records]
    expected = []
    for record, (a, b, links, groups), scores in zip(
        records, alignments, reference_scores(alignments)
    ):
        digest = groups and hashlib.sha256(groups.encode()).hexdigest()
        expected.append(
            (record[0], len(a), len(b), groups.count("|"), len(links), *scores, digest)
        )
    assert rows(queries.cross_tokenizer_alignment(spark, sample_dir)) == expected


@pytest.mark.parametrize("shared_pairs", [0, 300, 500_000])
def test_edge_cases_match_reference_for_any_broadcast_limit(
    spark, tokenizers, monkeypatch, shared_pairs
):
    monkeypatch.setattr(pair_counts, "MAX_SHARED_PAIRS", shared_pairs)
    texts = [
        *EDGE_CASE_TEXTS,
        "a ▁ b",
        "<s> <|endoftext|> <0x41>",
        "  wide   gaps ",
        "🦉鬱 ½",
    ]
    texts += [
        generate_prose(50_000, 1),
        *(generate_prose(40, seed) for seed in range(30)),
        "same",
    ]
    records = [(None if text == "one" else len(text or ""), text) for text in texts]
    scored = score_links(
        align_tokens(
            with_colliding_columns(make_documents_df(spark, records)), *tokenizers
        )
    ).toArrow()

    alignments = list(map(plain_alignment, texts))
    expected = [
        (*alignment, *scores)
        for alignment, scores in zip(alignments, reference_scores(alignments))
    ]
    columns = "ids_a", "ids_b", "links", "groups", "n_best", "count_sum"
    assert rows(scored, *columns) == sorted(expected)
    assert_colliding_columns_preserved(scored)


def test_pairs_tied_for_highest_count_are_all_marked_best(spark):
    records = [([(1, 7, 5), (1, 8, 1), (1, 9, 9)],), ([(1, 7, 1), (1, 8, 1)],), (None,)]
    schema = "id_pairs array<struct<id_a: int, id_b: int, links: int>>"
    counts = count_id_pairs(spark.createDataFrame(records, schema))
    assert rows(counts) == [(1, 7, 2, True), (1, 8, 2, True), (1, 9, 1, False)]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_tokens_has_no_links(spark, tokenizers, texts):
    scored = score_links(
        align_tokens(make_documents_df(spark, enumerate(texts)), *tokenizers)
    )
    assert rows(scored, "n_links", "groups", "count_sum") == [(0, "", 0)] * len(texts)
