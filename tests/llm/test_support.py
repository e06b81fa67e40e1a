"""Tests for the helpers shared by the LLM operators."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seatwright.llm.support import exchange
from seatwright.llm.support.components import connected_components, with_more_links
from tests.comparing import rows
from tests.llm.corpus import flatten_texts, table


@settings(deadline=None)
@given(st.lists(st.text("ab é\t\n\x0b\x1c ", max_size=12), max_size=5))
def test_words_are_split_on_ascii_whitespace_and_text_boundaries(texts):
    words = flatten_texts(*texts).words()
    actual = np.split(words.spellings[words.codes], words.offsets[1:])[:-1]
    assert [list(text_words) for text_words in actual] == [
        text.encode().split() for text in texts
    ]


def test_plain_words_ignore_case_and_punctuation():
    first = flatten_texts("«Über»—die STRASSE, 2…")
    second = flatten_texts("über die Straße 2")
    assert list(first.plain_words().hashes()) == list(second.plain_words().hashes())


@settings(deadline=None)
@given(st.lists(st.text("ab ", max_size=30), max_size=4), st.integers(1, 7))
def test_window_hashes_match_iff_words_match(texts, width):
    tokenized = [re.findall("[ab]+", text) for text in texts]
    expected = [
        tuple(w[pos : pos + width])
        for w in tokenized
        for pos in range(len(w) - width + 1)
    ]
    hashes = flatten_texts(*texts).words().windows(width).hashes
    assert (
        len(set(zip(hashes, expected, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )


@pytest.mark.parametrize("length", [0, 1, 1000])
def test_pack_unpack_round_trip(length):
    rng = np.random.default_rng(length)
    records = {
        "signed": rng.integers(-5, 5, length),
        "wide": rng.integers(0, 2**64, length, np.uint64),
        "sorted": np.sort(rng.integers(-(2**63), 2**63, length)),
        "zero": np.zeros(length, np.int32),
        "flag": rng.random(length) < 0.5,
        "bytes": rng.integers(0, 256, (length, 3), np.uint8),
    }
    unpacked = exchange.unpack(exchange.pack(records))
    for name, column in records.items():
        np.testing.assert_array_equal(unpacked[name], column, strict=True)


@pytest.mark.parametrize("fan_out", [3, 100])
def test_each_bucket_receives_all_its_records_for_any_fan_out(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", fan_out)

    def scatter_batches(batches):
        for numbers in (batch["id"].to_numpy() for batch in batches):
            yield exchange.scatter({"number": numbers}, numbers % 20, 20)

    def sum_bucket(bucket, records):
        yield pa.record_batch(
            {"bucket": [bucket], "total": [int(records["number"].sum())]}
        )

    blocks_df = spark.range(1000, numPartitions=2).mapInArrow(
        scatter_batches, exchange.BLOCK_SCHEMA
    )
    sums = exchange.gather(blocks_df, 20, sum_bucket, "bucket long, total long")
    assert rows(sums) == [
        (bucket, sum(range(bucket, 1000, 20))) for bucket in range(20)
    ]


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(20), 20)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (300, 300),
    ]
    roots = connected_components(table(spark, edges, a=pa.int64(), b=pa.int64()))
    assert rows(roots) == [(n, 0) for n in range(1, 20)] + [
        (n, 100) for n in range(101, 200)
    ]


@pytest.mark.parametrize(
    "links, expected",
    [
        ([], [(2, 1), (4, 3), (5, 3), (7, 6)]),
        (
            [(2, 5), (4, 5), (4, 0), (8, 9)],
            [*((n, 0) for n in range(1, 6)), (7, 6), (9, 8)],
        ),
    ],
)
def test_new_edges_merge_existing_components(spark, links, expected):
    roots = table(
        spark, [(2, 1), (4, 3), (5, 3), (7, 6)], node=pa.int64(), root=pa.int64()
    )
    assert (
        rows(with_more_links(roots, table(spark, links, a=pa.int64(), b=pa.int64())))
        == expected
    )
