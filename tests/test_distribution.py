"""Skew-handling helpers distribute hot keys and large groups without changing results."""

import random

import pytest
from pyspark.sql import functions as F

from seatwright.operators import fanout
from seatwright.operators.hot_keys import grant_claims, salt_hot_keys
from seatwright.operators.lookups import get_or_create_ids
from seatwright.operators.selection import find_nth_lowest
from seatwright.sources.votes import clustered
from tests.comparing import rows


def get_max_group_size(df, *group_cols):
    return df.groupBy(*group_cols).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_salting_distributes_hot_key_and_preserves_join_result(spark, hot_key):
    requests = spark.range(30_000).selectExpr(
        "id", f"if(id < 10000, {hot_key}, id) AS key"
    )
    lookup = spark.range(-1, 20_000).selectExpr("id AS key", "id * 2 AS value")
    left, right = salt_hot_keys(requests, lookup, "key", "id")

    assert get_max_group_size(left, "key", "salt") < 30_000 / 8
    assert right.count() <= lookup.count() + 2 * 8
    unsalted = requests.join(lookup, "key", "left")
    salted = left.join(right, ["key", "salt"], "left")
    assert rows(salted, "id", "value") == rows(unsalted, "id", "value")


def test_grant_claims_matches_sequential_processing(spark):
    choice = random.Random(3).choice
    claims = [
        (n, choice([0, 0, choice(range(99))]), choice([None, *range(30)]))
        for n in range(3000)
    ]
    max_level_by_key, expected = {}, []
    for number, key, level in claims:
        if level is not None and level > max_level_by_key.get(key, -1):
            max_level_by_key[key] = level
            expected.append((number,))

    claims_df = spark.createDataFrame(claims[::-1], "number long, key long, level long")
    salted, _ = salt_hot_keys(claims_df, claims_df, "key", "number")
    assert salted.select("salt").distinct().count() > 1
    granted = grant_claims(salted, "key", F.col("level"), ["number"]).filter(
        "is_granted"
    )
    assert rows(granted, "number") == expected


def test_repeat_rows_distributes_large_count_across_partitions(spark):
    counts = [("a", 1_000_001), ("b", 2), ("c", 0), ("d", -1), ("e", None)]
    copies = fanout.repeat_rows(
        spark.createDataFrame(counts, "key string, n int"), "n", "number"
    )
    summary = copies.groupBy("key").agg(
        F.count("*"), F.countDistinct("number"), F.max("number")
    )
    assert rows(summary) == [("a", 1_000_001, 1_000_001, 1_000_001), ("b", 2, 2, 2)]
    assert get_max_group_size(copies, F.spark_partition_id()) < 250_000


def test_clustering_splits_identical_votes_across_partitions(spark, settings):
    id_exprs = [
        f"if(id < 40000, 1, id) AS {name}"
        for name in ("district_id", "choice_id", "vote_id")
    ]
    votes = spark.range(80_000, numPartitions=16).selectExpr(
        "1 AS election_id", *id_exprs
    )
    votes = votes.withColumn("kind", F.lit("first"))
    settings("spark.sql.adaptive.enabled", False)
    assert (
        get_max_group_size(clustered(votes).checkpoint(), F.spark_partition_id())
        <= 20_000
    )


def test_repeat_rows_numbers_copies_consecutively_across_spans(spark, monkeypatch):
    monkeypatch.setattr(fanout, "SPAN_LENGTHS", (12, 4))
    copies = fanout.repeat_rows(
        spark.range(30).selectExpr("id", "id AS n"), "n", "number"
    )
    assert rows(copies) == [
        (n, number) for n in range(30) for number in range(1, n + 1)
    ]


@pytest.mark.parametrize("slices", [500, 2**20])
def test_find_nth_lowest_handles_any_id_distribution(spark, slices):
    randint = random.Random(4).randint
    groups = {
        "serial": (700, list(range(1000, 3000))),
        "sparse": (123, [randint(-(2**63), 2**63 - 1) for _ in range(500)]),
        "outliers": (40, [-(2**63), *range(-50, 50), 2**63 - 1]),
        "short": (9, [5, 3]),
    }
    data = [
        (name, value, n) for name, (n, values) in groups.items() for value in values
    ]
    df = spark.createDataFrame(data, "name string, value long, n long")
    expected = sorted(
        (name, sorted(values)[:n][-1]) for name, (n, values) in groups.items()
    )
    assert rows(find_nth_lowest(df, ["name"], "value", "n", slices)) == expected


def test_new_ids_are_unique_deterministic_and_above_existing_ids(spark):
    existing = spark.sql("VALUES (70L, 5L), (9L, 5L), (3L, NULL) t(id, key)")
    requested = spark.range(1000).selectExpr("nullif(id, 0) AS key")
    ids = dict(rows(get_or_create_ids(requested, existing, ["key"], "id"), "key", "id"))
    shuffled = get_or_create_ids(requested.repartition(3), existing, ["key"], "id")

    assert dict(rows(shuffled, "key", "id")) == ids
    assert (ids.pop(5), ids.pop(None)) == (9, 3)
    assert len(set(ids.values())) == 998
    assert 70 < min(ids.values()) and max(ids.values()) < 70 + 2 * 998
