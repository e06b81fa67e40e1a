"""Tests that the Bloom filter has no false negatives, few false positives and a bounded size."""

import pytest

from seatwright.operators import bloom
from seatwright.operators.bloom import BloomFilter

NUM_KEYS = 40_000


@pytest.mark.parametrize(("overfill", "strangers"), [(1, 0.007), (4, 0.18), (1000, 1)])
def test_no_false_negatives_and_documented_false_positive_rate(
    spark, monkeypatch, overfill, strangers
):
    max_blocks = (
        NUM_KEYS * bloom.BITS_PER_KEY // (64 * bloom.WORDS_PER_BLOCK * overfill) + 1
    )
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    bloom_filter = BloomFilter.of(spark.range(0, 10 * NUM_KEYS, 10), "id", NUM_KEYS)
    filtered_df = bloom_filter.thin_out(spark.range(10 * NUM_KEYS), "id")
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert true_positives == NUM_KEYS and false_positives <= strangers * 9 * NUM_KEYS
    assert bloom_filter.rows.count() <= max_blocks


def test_handles_composite_null_and_duplicate_keys_and_empty_input(spark):
    df = spark.range(100).selectExpr(
        "nullif(id % 10, 0) AS number", "string(id div 10) AS text"
    )
    keys_df = df.filter("text = '3' AND coalesce(number, 0) < 2")
    bloom_filter = BloomFilter.of(keys_df.union(keys_df), "number, text", 4)
    assert bloom_filter.thin_out(df, "number, text").count() == 2
    assert BloomFilter.of(df.limit(0), "text", 0).thin_out(df, "text").isEmpty()
