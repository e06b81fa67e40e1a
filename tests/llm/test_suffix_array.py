"""Tests for suffix sorting and substring deduplication against a brute-force reference."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from seatwright.llm import queries
from seatwright.llm.suffix_array import (
    difference_cover,
    edges,
    neighbours,
    repeats,
    sample_sort,
)
from seatwright.llm.suffix_array.difference_cover import sort_suffixes
from seatwright.llm.suffix_array.repeats import remove_repeats
from seatwright.llm.support import exchange
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    apply_random_edits,
    generate_prose,
    read_pairs,
    table,
    with_colliding_columns,
)


def reference_remove_repeats(texts, length):
    """Map each distinct text to its remaining bytes and removed byte ranges."""

    def hash_windows(data):
        return [hash(data[pos : pos + length]) for pos in range(len(data) - length + 1)]

    counts = Counter(w for text in texts for w in hash_windows((text or "").encode()))
    results = {}
    for text in set(texts):
        data, spans = (text or "").encode(), []
        for pos in (
            pos for pos, window in enumerate(hash_windows(data)) if counts[window] > 1
        ):
            spans.append(
                (spans.pop()[0] if spans and pos <= spans[-1][1] else pos, pos + length)
            )
        bounds = [0, *(edge for span in spans for edge in span), len(data)]
        results[text] = (
            b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2])),
            spans,
        )
    return results


def assert_removal_matches_reference(spark, records, length):
    docs = with_colliding_columns(make_documents_df(spark, records)).selectExpr(
        "*", "text AS original"
    )
    cleaned = remove_repeats(docs, length).toArrow()
    assert cleaned.num_rows == len(records)
    assert_colliding_columns_preserved(cleaned, "spans")
    expected = reference_remove_repeats([text for _, text in records], length)
    for original, kept_bytes, spans in rows(cleaned, "original", "kept_bytes", "spans"):
        assert (kept_bytes, spans) == expected[original]
    return cleaned


@pytest.mark.parametrize("fan_out", [3, 6, 100])
def test_sample_sort_bounds_bucket_size_for_any_fan_out(
    spark, settings, monkeypatch, fan_out
):
    settings("spark.sql.shuffle.partitions", "9")
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(sample_sort, "RECORDS_PER_BUCKET", 500)
    numbers = np.random.default_rng(1).integers(0, 5000, (4, 3000))
    numbers[:, ::3] = 2500
    packed = [exchange.pack({"values": strip_values}) for strip_values in numbers]
    strips = table(spark, enumerate(packed), strip=pa.int64(), numbers=pa.binary())

    def unpack_records(strip):
        return exchange.unpack(strip["numbers"])

    def compare(records, count_mask):
        values = records["values"]
        reference = np.sort(records["values"][count_mask])
        num_smaller = np.searchsorted(reference, values)
        return (
            num_smaller,
            np.searchsorted(reference, values, side="right") - num_smaller,
        )

    def collect_sorted_results(finalize):
        result_df = sample_sort.sort_batches(
            strips, unpack_records, compare, numbers.size, finalize
        )
        results = np.concatenate(
            [sample_sort.unpack_values(block) for _, block in rows(result_df)]
        )
        return results[np.lexsort([results, numbers.ravel()])]

    deltas = np.diff(np.sort(numbers, axis=None))
    np.testing.assert_array_equal(
        np.sign(np.diff(collect_sorted_results(None))), np.sign(deltas)
    )
    buckets = collect_sorted_results(
        lambda bucket, _, ranks: {"values": np.full(len(ranks), bucket)}
    )
    assert (np.diff(buckets) >= 0).all() and np.bincount(buckets).max() < 1000


@pytest.mark.parametrize(("depth", "bucket"), [(27, 100), (400, 500)])
def test_suffixes_are_ranked_in_lexicographic_order(spark, monkeypatch, depth, bucket):
    monkeypatch.setattr(sample_sort, "RECORDS_PER_BUCKET", bucket)
    rng = random.Random(1)
    strings = [rng.choices([1, 2], [9, 1], k=length) for length in (1, 2, 3, 300, 301)]
    strings.append([1] * 301 + [2])
    packed = [
        exchange.pack({"values": np.array(s), "sizes": np.ones_like(s)})
        for s in strings
    ]
    strips = table(spark, enumerate(packed), strip=pa.int64(), symbols=pa.binary())
    ranked = sorted(
        (rank, strings[strip][pos : pos + depth])
        for strip, packed_ranks in rows(sort_suffixes(strips, 909, depth))
        for pos, rank in enumerate(sample_sort.unpack_values(packed_ranks))
    )
    prefixes = [prefix for _, prefix in ranked]
    assert len(prefixes) == 909 and prefixes == sorted(prefixes)
    assert len({(rank, *prefix) for rank, prefix in ranked}) == len(
        {rank for rank, _ in ranked}
    )


@pytest.mark.parametrize("length, fan_out", [(16, 2048), (61, 2048), (16, 4)])
def test_removal_is_exact_when_groups_span_many_buckets(
    spark, monkeypatch, length, fan_out
):
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(sample_sort, "RECORDS_PER_BUCKET", 400)
    monkeypatch.setattr(edges, "ANCHORS_PER_BUCKET", 300)
    monkeypatch.setattr(neighbours, "MAX_PART_ANCHORS", 3)
    rng = random.Random(length)
    passage = generate_prose(40, 1).encode("ascii", "ignore").decode()

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 30)))

    texts = [
        generate_noise() + passage[: length - rng.randint(0, 12)] + generate_noise()
        for _ in range(150)
    ]
    texts += [apply_random_edits(generate_prose(150, 2), 15, seed) for seed in range(5)]
    texts += ["z" * length, "y" * (length + 1), "xw" * length, generate_prose(300, 3)]
    assert_removal_matches_reference(spark, list(enumerate(texts)), length)


def test_removal_handles_edge_cases_long_texts_and_split_multibyte_characters(spark):
    passage = generate_prose(100, 1)
    duplicate = generate_prose(90, 2)
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, f"<ä{passage}é>"),
        (None, f"[Ĥ{passage}è]"),
    ]
    records += [
        (20, duplicate),
        (20, duplicate),
        (20, generate_prose(95, 3)),
        (21, "ab " * 50_000),
    ]
    records += [(22, generate_prose(150_000, 4) + passage)]
    cleaned = assert_removal_matches_reference(spark, records, 400)
    assert rows(cleaned, "doc_id", "text")[:3] == [(None, "<>"), (None, "[]"), (0, "")]


@pytest.mark.parametrize("records", [[], [(1, "short")]])
def test_input_without_a_full_window_is_unchanged(spark, records):
    assert (
        rows(remove_repeats(make_documents_df(spark, records)), "doc_id", "text")
        == records
    )


def test_dedup_matches_reference_on_sample_corpus(spark, sample_dir):
    records = sorted(read_pairs(sample_dir, "documents", "doc_id", "text"))
    standard, strict = (
        reference_remove_repeats([text for _, text in records], size)
        for size in (400, 240)
    )
    expected = []
    actual = queries.suffix_array_dedup(spark, sample_dir).toArrow()
    for doc_id, text in records:
        size, (kept_bytes, spans), (strict_bytes, strict_spans) = (
            len(text.encode()),
            standard[text],
            strict[text],
        )
        stats = size, size - len(kept_bytes), len(spans), sha256(kept_bytes).hexdigest()
        expected.append((doc_id, *stats, spans, size - len(strict_bytes), strict_spans))
    assert rows(actual.drop("text")) == expected
    for (_, cleaned), (_, text) in zip(rows(actual, "doc_id", "text"), records):
        assert cleaned.encode("ascii", "ignore") == bytes(
            b for b in strict[text][0] if b < 128
        )


def test_common_prefixes_alone_remove_most_of_a_long_repeat(spark, monkeypatch):
    empty_spans_df = spark.createDataFrame([], edges.SPAN_COLUMNS)
    monkeypatch.setattr(repeats, "repeated_spans", lambda *_: empty_spans_df)
    docs = make_documents_df(
        spark,
        [(n, f"{generate_prose(9, n)} {generate_prose(6000, 7)}") for n in range(3)],
    )
    remaining_chars = sum(len(text) for (text,) in rows(remove_repeats(docs), "text"))
    assert remaining_chars < 0.1 * sum(len(text) for (text,) in rows(docs, "text"))


def test_repeats_are_missed_if_suffixes_are_unsorted(spark, monkeypatch):
    def compare_randomly(_suffixes, count_mask):
        ranks = np.random.default_rng(0).permutation(len(count_mask))
        return np.searchsorted(np.sort(ranks[count_mask]), ranks), np.zeros_like(ranks)

    monkeypatch.setattr(difference_cover, "_compare_suffixes", compare_randomly)
    docs = make_documents_df(spark, [(n, generate_prose(2000, 7)) for n in range(2)])
    assert all(len(text) > 5000 for (text,) in rows(remove_repeats(docs), "text"))
