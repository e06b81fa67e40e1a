"""Tests for Lempel-Ziv passage deduplication against a brute-force sliding-window reference."""

import random
from hashlib import sha256

import pytest

from seatwright.llm import lempel_ziv, queries, queries_sql
from seatwright.llm.lempel_ziv import deduplicate_passages
from tests.comparing import assert_matches_sql, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    apply_random_edits,
    generate_prose,
    read_pairs,
    with_colliding_columns,
)


def reference_remove_repeats(records, window_size):
    """Yield each document's words after removing duplicate windows, in document ID order."""
    seen = set()
    for _, text in sorted(records):
        words, removed_positions = text.split(), set()
        for pos, window in enumerate(
            zip(*(words[shift:] for shift in range(window_size)))
        ):
            removed_positions.update(
                range(pos, pos + window_size) if window in seen else ()
            )
            seen.add(window)
        yield [word for pos, word in enumerate(words) if pos not in removed_positions]


@pytest.mark.parametrize("length", [1, 9])
def test_factors_match_source_and_exactly_cover_duplicate_windows(
    spark, monkeypatch, length
):
    monkeypatch.setattr(lempel_ziv, "BLOCK_WINDOWS", 7)
    monkeypatch.setattr(lempel_ziv, "BATCH_BYTES", 1000)
    rng = random.Random(length)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(20)]
    texts += [
        apply_random_edits(generate_prose(120, 1), 5, seed) for seed in range(8)
    ] + ["again " * 100]
    records = list(zip(rng.sample(range(-50, 50), len(texts)), texts))
    deduplicated = rows(deduplicate_passages(make_documents_df(spark, records), length))
    assert [text.split() for _, text, *_ in deduplicated] == list(
        reference_remove_repeats(records, length)
    )

    words_by_doc = {doc_id: text.split() for doc_id, text in records}
    for doc_id, text, n_words, n_removed, factors in deduplicated:
        assert (n_words, n_words - n_removed) == (
            len(words_by_doc[doc_id]),
            len(text.split()),
        )
        for start, size, source_id, source_start in factors:
            assert size >= length and (source_id, source_start) < (doc_id, start)
            assert (
                words_by_doc[doc_id][start : start + size]
                == words_by_doc[source_id][source_start : source_start + size]
            )


def test_finds_duplicate_window_spanning_factor_boundary(spark):
    docs_df = make_documents_df(
        spark, enumerate(["a b c d", "c d e", "x\ta b c d e\ny  z"])
    )
    expected = (2, "x\ty  z", 8, 5, [(1, 4, 0, 0), (3, 3, 1, 0)])
    assert rows(deduplicate_passages(docs_df, 3))[-1] == expected


def test_handles_edge_case_rows_and_long_texts(spark):
    passage = generate_prose(30, 1)
    long_text = generate_prose(300_000, 2)
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, passage),
        (20, passage),
        (20, passage),
    ]
    records += [(21, f"{long_text} {passage}"), (22, f"{long_text} end")]
    deduplicated = deduplicate_passages(
        with_colliding_columns(make_documents_df(spark, records))
    ).toArrow()
    assert_colliding_columns_preserved(deduplicated)
    expected = [
        (None, ""),
        *((n, text or "") for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    expected += [(20, passage), (20, passage), (21, f"{long_text} "), (22, "end")]
    assert rows(deduplicated, "doc_id", "text") == expected


@pytest.mark.parametrize("records", [[], [(1, "")]])
def test_empty_table_and_empty_text_are_unchanged(spark, records):
    assert (
        rows(deduplicate_passages(make_documents_df(spark, records)), "doc_id", "text")
        == records
    )


def test_sample_deduplication_matches_sql_and_reference(spark, sample_dir):
    deduplicated = queries.lempel_ziv_dedup(spark, sample_dir).toArrow()
    assert_matches_sql(deduplicated, sample_dir, queries_sql.DEDUPLICATE_PASSAGES_SQL)
    expected_words = reference_remove_repeats(
        read_pairs(sample_dir, "documents", "doc_id", "text"), 20
    )
    expected_digests = [
        sha256(" ".join(words).encode()).hexdigest() for words in expected_words
    ]
    assert [
        digest for _, digest in rows(deduplicated, "doc_id", "kept_sha256")
    ] == expected_digests
