"""Tests that word-by-word encoding matches the tokenizer libraries' full-text encoding."""

import json
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from seatwright.llm import queries
from seatwright.llm.support import tokenizing
from seatwright.llm.support.tokenizing import SharedTokenizer
from tests.llm.corpus import flatten_texts, generate_prose

TOKENIZER_FILES = [
    queries.BYTE_TOKENIZER_FILE,
    queries.WORD_TOKENIZER_FILE,
    queries.PIECE_MODEL_FILE,
]

TEXT_FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "▁",
    "́",
]
TEXT_FRAGMENTS += [
    "a",
    "The",
    "'s",
    "12",
    ".",
    "Σ",
    "à",
    "語",
    "😀",
    "\x00",
    "<|endoftext|>",
    "<s>",
]
TEXT_FRAGMENTS += [" word", " Straße", "ÿ", "í", ","]


def load_library_encoder(file: str, plain_specials: bool = False):
    """Return a function that encodes text to token IDs using the tokenizer library directly."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    if not file.endswith(".json"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain_specials
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def encode_to_lists(encoder, *texts: str) -> list[list[int]]:
    tokens = encoder.encode(flatten_texts(*texts))
    return [
        tokens.ids[start:end].tolist()
        for start, end in zip(tokens.offsets, tokens.offsets[1:])
    ]


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_per_word_encoding_matches_full_text_encoding(spark, file):
    encoder = SharedTokenizer(spark, queries.tokenizer_path(file)).encoder()
    reference_encode = load_library_encoder(file)
    prefix = "" if file.endswith(".json") else " "
    assert encoder.by_word

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
            max_size=4,
        )
    )
    def assert_ids_match(texts):
        assert encode_to_lists(encoder, *(prefix + text for text in texts)) == list(
            map(reference_encode, texts)
        )

    assert_ids_match()


def test_encoding_is_correct_after_full_cache_resets(spark, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_CACHE_BYTES", 1000)
    encoder = SharedTokenizer(
        spark, queries.tokenizer_path(TOKENIZER_FILES[0])
    ).encoder()
    for text in (generate_prose(300, seed) for seed in range(3)):
        assert encode_to_lists(encoder, text) == [
            load_library_encoder(TOKENIZER_FILES[0])(text)
        ]


def test_prepend_normalizer_falls_back_to_full_text_encoding(spark, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILES[0])) as file:
        config = json.load(file) | {"normalizer": {"type": "Prepend", "prepend": "#"}}
    path = tmp_path / "marking.json"
    path.write_text(json.dumps(config))
    encoder = SharedTokenizer(spark, str(path)).encoder()
    assert not encoder.by_word
    assert encode_to_lists(encoder, "a b c", "") == [
        load_library_encoder(str(path))("a b c"),
        [],
    ]
