"""Tests for near-duplicate clustering against a full pairwise alignment reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seatwright.llm import queries
from seatwright.llm.near_duplicates import linking
from seatwright.llm.near_duplicates.alignment import bounded_edit_distance
from seatwright.llm.near_duplicates.classes import (
    drop_near_duplicates,
    near_duplicate_classes,
)
from seatwright.llm.near_duplicates.sketches import OrderMinHash
from tests.comparing import rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents_df,
    apply_random_edits,
    flatten_texts,
    plain_words,
    generate_prose,
    read_pairs,
    with_colliding_columns,
)


def edit_distance(first, second):
    second, columns = np.array(second), np.arange(len(second) + 1)
    costs = columns
    for row, symbol in enumerate(first, start=1):
        costs = np.append(
            row, np.minimum(costs[1:] + 1, costs[:-1] + (second != symbol))
        )
        costs = np.minimum.accumulate(costs - columns) + columns
    return costs[-1]


def reference_clusters(records):
    """Return each document's minimum linked id and cluster size. Skip pairs sharing no k-mer."""
    words = {}
    kmer_spans = defaultdict(dict)
    kmer_index = defaultdict(set)
    for doc_id, text in records:
        words[doc_id], kmer_counts = list(map(hash, plain_words(text))), Counter()
        for start in range(max(len(words[doc_id]) - 4, 1)):
            kmer_counts[kmer := tuple(words[doc_id][start : start + 5])] += 1
            kmer_spans[doc_id][kmer, kmer_counts[kmer]] = range(start, start + 5)
            kmer_index[kmer].add(doc_id)

    def is_covered(a, b):
        covered = {
            pos
            for kmer in kmer_spans[a].keys() & kmer_spans[b]
            for pos in kmer_spans[a][kmer]
        }
        return 5 * len(covered) >= 4 * len(words[a])

    clusters = {n: {n} for n in words}
    for a, b in {
        pair for ids in kmer_index.values() for pair in combinations(sorted(ids), 2)
    }:
        max_length = max(len(words[a]), len(words[b]))
        is_candidate = b not in clusters[a] and is_covered(a, b) and is_covered(b, a)
        if is_candidate and 5 * edit_distance(words[a], words[b]) <= max_length:
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return sorted(
        (doc_id, min(members), len(members)) for doc_id, members in clusters.items()
    )


@settings(deadline=None, max_examples=500)
@given(*[st.lists(st.integers(0, 2), max_size=12)] * 2, st.integers(0, 12))
def test_bounded_edit_distance_matches_reference(first, second, limit):
    expected = min(edit_distance(first, second), limit + 1)
    assert bounded_edit_distance(np.array(first), np.array(second), limit) == expected


def test_sketches_are_sensitive_to_order_and_repetition():
    parts = [generate_prose(200, seed) for seed in range(10)]
    text = " ".join(parts)
    minhash = OrderMinHash(kmers_per_band=3, bands=200)
    variants = (
        text,
        apply_random_edits(text, 10, 1),
        " ".join(reversed(parts)),
        f"{text} " * 4,
    )
    original, *others = minhash.sketch(flatten_texts(*variants))["bands"].to_pylist()
    edited, reordered, repeated = (len(set(original) & set(bands)) for bands in others)
    assert edited > 150 and reordered < 15 and repeated < 15


@pytest.mark.parametrize("max_members", [1, 16])
def test_clusters_match_reference_for_variants_chains_and_boilerplate(
    spark, monkeypatch, max_members
):
    monkeypatch.setattr(linking, "MAX_BUCKET_MEMBERS", max_members)
    texts = [
        apply_random_edits(generate_prose(150, 1), seed % 9, seed) for seed in range(60)
    ]
    texts += [
        f"{generate_prose(100, 2)} {generate_prose(18 + seed, 100 + seed)}"
        for seed in range(40)
    ]
    texts += [apply_random_edits(text, 2, 7) for text in texts[-5:]] + [
        generate_prose(200, 3)
    ]
    for seed in range(8):
        texts.append(apply_random_edits(texts[-1], 6, 200 + seed))
    records = list(enumerate(texts))
    clusters = near_duplicate_classes(make_documents_df(spark, records))
    assert rows(clusters, "doc_id", "class_id", "class_size") == reference_clusters(
        records
    )


def test_detects_duplicates_with_up_to_ten_percent_of_words_edited(spark):
    originals = [generate_prose(200, seed) for seed in range(300)]
    copies = [
        apply_random_edits(text, 1 + seed % 30, seed)
        for seed, text in enumerate(originals)
    ]
    records = list(enumerate(originals + copies))
    clusters = near_duplicate_classes(make_documents_df(spark, records))
    actual = rows(clusters, "doc_id", "class_id", "class_size")
    assert actual == reference_clusters(records)
    assert sum(size == 2 for doc_id, _, size in actual[:300] if doc_id % 30 < 20) >= 196


def test_large_clusters_are_fully_linked_with_few_alignments(spark, monkeypatch):
    def make_variants(parts, base_seed):
        return [
            apply_random_edits(" ".join(parts), 1, base_seed + seed)
            for seed in range(300)
        ]

    def swap_pairs(parts, pair_indices):
        return [parts[i ^ (i // 2 in pair_indices)] for i in range(len(parts))]

    halves = [generate_prose(150, 1), generate_prose(150, 2)]
    parts = [generate_prose(80, 10 + n) for n in range(24)]
    texts = make_variants(halves, 0) + make_variants(halves[::-1], 1000)
    # These two groups differ by 25% and are only linked transitively, through one bridging document.
    texts += [
        apply_random_edits(" ".join(swap_pairs(parts, s)), 1, n)
        for s in ((), (0, 4, 8))
        for n in range(20)
    ]
    texts.append(" ".join(swap_pairs(parts, (0,))))
    pair_counts, align = [], linking._measured
    monkeypatch.setattr(
        linking,
        "_measured",
        lambda *args: pair_counts.append(args[0].count()) or align(*args),
    )
    ids = random.Random(1).sample(range(len(texts)), len(texts))
    clusters = near_duplicate_classes(make_documents_df(spark, zip(ids, texts))).filter(
        "is_first"
    )
    assert rows(clusters, "class_size") == [(41,), (300,), (300,)]
    assert len(pair_counts) == 3 and sum(pair_counts) < 6 * len(texts)


def test_deduplication_keeps_one_row_per_cluster_for_edge_cases(spark):
    long_text = generate_prose(150_000, 1)
    words = generate_prose(24, 2).split()
    expected = [
        (0, None),
        (2, "?!"),
        (3, "Two words"),
        (5, long_text),
        (7, "a"),
        (7, "b"),
        (None, "c"),
    ]
    expected += [(10, " ".join(words)), (12, " ".join(words[5:]))]
    duplicates = [
        (1, ""),
        (4, "two WORDS."),
        (6, apply_random_edits(long_text, 2000, 1)),
        (None, "a"),
        (None, "c"),
    ]
    duplicates += [(2, "?!"), (11, " ".join(words[:-4]))]
    deduplicated = drop_near_duplicates(
        with_colliding_columns(make_documents_df(spark, expected + duplicates))
    ).toArrow()
    assert Counter(rows(deduplicated, "doc_id", "text")) == Counter(expected)
    assert_colliding_columns_preserved(deduplicated)


def test_empty_input_produces_no_clusters(spark):
    assert near_duplicate_classes(make_documents_df(spark, [])).collect() == []


def test_sample_document_clusters_match_reference(spark, sample_dir):
    expected = reference_clusters(read_pairs(sample_dir, "documents", "doc_id", "text"))
    actual = rows(queries.order_minhash_classes(spark, sample_dir))
    assert actual == [
        (n, class_id, size, n == class_id) for n, class_id, size in expected
    ]
