"""Tests for benchmark contamination detection. All benchmark items are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from seatwright.llm import queries
from seatwright.llm.decontamination import leaks
from seatwright.llm.decontamination.leaks import drop_leaks, find_leaks, mark_leaks
from seatwright.llm.decontamination.simhash import (
    HammingIndex,
    SlidingSimHash,
    counter_bits,
)
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    apply_random_edits,
    plain_words,
    generate_prose,
    read_pairs,
    table,
    with_colliding_columns,
)


def make_benchmark_df(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


@pytest.mark.parametrize("width", [1, 8, 85, 86, 400])
def test_sliding_simhash_matches_weighted_bit_majority(width):
    rng = np.random.default_rng(width)
    hashes = np.append(
        rng.integers(0, 2**64, 500, np.uint64), np.full(100, 2**64 - 2, np.uint64)
    )
    weights = np.append(rng.integers(1, 4, 500), np.full(100, 3))
    signs = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int) * 2 - 1
    weighted_sums = [
        weights[i : i + width] @ signs[i : i + width] for i in range(601 - width)
    ]
    expected = np.packbits(np.array(weighted_sums) > 0).view(np.uint64)
    for bits in (counter_bits(3 * width), 32):
        actual = SlidingSimHash(hashes, weights, bits).fingerprints(width)
        np.testing.assert_array_equal(actual, expected)


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed, probes = (
        np.packbits(rng.random((n, 64)) < 0.05).view(np.uint64) for n in (200, 300)
    )
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert (
        set(zip(*HammingIndex(indexed, radius).search(probes)))
        == set(zip(*expected))
        != set()
    )


@pytest.mark.parametrize("block_bytes", [4000, 1 << 20])
def test_finds_items_of_varying_length_at_correct_offsets(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(leaks, "BLOCK_BYTES", block_bytes)
    items = [(n, generate_prose(n, n)) for n in [*range(2, 40), 77, 300, 5000]]
    docs = [
        (n, f"{generate_prose(n % 3, 0)}\n{text.upper().replace(' ', ', ')}")
        for n, text in items
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, docs), make_benchmark_df(spark, items)
    )
    expected = [(n, n, n % 3, 1.0) for n, _ in items]
    assert rows(leaks_df, "doc_id", "item_id", "first_word", "similarity") == expected


def test_similarity_separates_minor_edits_from_fragments_and_reordered_text(spark):
    words = [f"word{n:02}" for n in range(54)]
    variants = [
        [*words[:30], "change", *words[31:]],
        words[:44],
        words[:43],
        words[::-1],
    ]
    docs = [
        (n, f"{generate_prose(20, n)} {' '.join(v)} {generate_prose(20, 9)}")
        for n, v in enumerate(variants)
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, docs), make_benchmark_df(spark, [(1, " ".join(words))])
    )
    assert rows(leaks_df, "doc_id", "similarity") == [(0, 0.9), (1, 0.8)]


def reference_similarity(text: str, item: str) -> float:
    """Return the item's maximum weighted shingle containment over all item-length windows."""

    def get_shingle_weights(words):
        weights = Counter()
        for shingle in zip(*(words[i:] for i in range(5))):
            weights[shingle] += sum(
                min(max(len(word.encode()) // 2, 1), 3) for word in shingle
            )
        return weights

    words = plain_words(text)
    item_length = len(plain_words(item))
    item_weights = get_shingle_weights(plain_words(item))
    windows = (
        get_shingle_weights(words[i : i + item_length]) for i in range(len(words))
    )
    return (
        max((window & item_weights).total() for window in windows)
        / item_weights.total()
    )


def test_finds_edited_items_with_high_recall_and_no_false_positives(spark):
    items = [(n, generate_prose(30 + n % 120, n)) for n in range(400)]
    docs = [
        (
            n,
            f"{generate_prose(5, -n)} {apply_random_edits(text, 1 + n % 4, n)} {generate_prose(5, 0)}",
        )
        for n, text in items
    ]
    expected = {
        (n, n) for n, text in docs if reference_similarity(text, items[n][1]) >= 0.8
    }
    actual = find_leaks(make_documents_df(spark, docs), make_benchmark_df(spark, items))
    actual = set(rows(actual, "doc_id", "item_id"))
    assert actual <= expected and len(actual) >= 0.9 * len(expected) > 250


def test_searches_20mb_benchmark_in_single_pass(spark, monkeypatch):
    words_expr = "transform(sequence(1, 60), n -> conv(abs(hash(id, n)), 10, 36))"
    items_df = spark.range(50_000).selectExpr(
        "id AS item_id", f"array_join({words_expr}, ' ') AS text"
    )
    docs_df = items_df.filter("item_id % 10000 = 9").selectExpr(
        "item_id AS doc_id", "text"
    )
    calls, original_search = [], leaks._search
    monkeypatch.setattr(
        leaks, "_search", lambda *args: calls.append(1) or original_search(*args)
    )
    assert (
        rows(find_leaks(docs_df, items_df), "item_id") == rows(docs_df, "doc_id")
        and len(calls) == 1
    )


def test_breaks_similarity_ties_by_earliest_offset(spark):
    item = generate_prose(30, 1)
    docs_df = make_documents_df(
        spark, [(1, f"{apply_random_edits(item, 1, 1)} and so {item} and {item}")]
    )
    [(first_word,)] = rows(
        find_leaks(docs_df, make_benchmark_df(spark, [(1, item)])), "first_word"
    )
    assert first_word == len(apply_random_edits(item, 1, 1).split()) + 2


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    item = generate_prose(30, 1)
    other_item = generate_prose(30, 2)
    items_df = make_benchmark_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (20, item), (20, item), (None, other_item)]
    )
    base_docs = [*enumerate(EDGE_CASE_TEXTS), (20, "shares an id")]
    contaminated_docs = [
        (20, item),
        (20, item),
        (None, other_item),
        (21, f"{generate_prose(400_000, 3)} {other_item} {item}"),
    ]
    docs_df = with_colliding_columns(
        make_documents_df(spark, base_docs + contaminated_docs)
    )
    marked = mark_leaks(docs_df, items_df).toArrow()
    assert_colliding_columns_preserved(marked)
    leak_counts = [row for row in rows(marked, "doc_id", "n_leaks") if row[1]]
    assert leak_counts == [
        (None, 1),
        (3, 1),
        (5, 1),
        (6, 2),
        (7, 2),
        (20, 1),
        (20, 1),
        (21, 2),
    ]
    assert rows(drop_leaks(docs_df, items_df), "doc_id", "text") == [
        base_docs[n] for n in (0, 1, 2, 4, 8)
    ]


def test_finds_no_leaks_when_either_input_is_empty(spark):
    records = [(1, generate_prose(30, 1))]
    assert (
        find_leaks(
            make_documents_df(spark, []), make_benchmark_df(spark, records)
        ).collect()
        == []
    )
    assert (
        rows(
            drop_leaks(make_documents_df(spark, records), make_benchmark_df(spark, []))
        )
        == records
    )


def test_sample_contamination_flags_match_shingle_containment(spark, sample_dir):
    def get_shingles(text):
        words = plain_words(text)
        return set(zip(*(words[i:] for i in range(5))))

    items = [
        get_shingles(text)
        for _, text in read_pairs(sample_dir, "benchmark", "item_id", "text")
    ]
    flags = dict(
        rows(
            queries.simhash_decontamination(spark, sample_dir), "doc_id", "contaminated"
        )
    )
    for doc_id, text in read_pairs(sample_dir, "documents", "doc_id", "text"):
        doc_shingles = get_shingles(text)
        containment = max(len(item & doc_shingles) / len(item) for item in items)
        assert flags[doc_id] == (containment > 0.9) or 0.7 < containment <= 0.9
    assert any(flags.values())
