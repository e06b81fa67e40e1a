"""Tests for k-d tree sharding."""

import random
import zlib
from collections import Counter, defaultdict
from hashlib import md5

import pyarrow as pa
import pytest

from seatwright.llm import queries
from seatwright.llm.sharding import assign_shards, write_shards
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_pairs,
    table,
    with_colliding_columns,
)


def make_docs_with_coordinates(spark, records):
    return table(
        spark,
        records,
        doc_id=pa.int64(),
        text=pa.string(),
        x=pa.float64(),
        y=pa.int64(),
    )


def assert_slots_are_contiguous(assignments):
    sizes = Counter(assignments["shard"].to_pylist())
    assert rows(assignments, "shard", "slot") == [
        (s, n) for s in sorted(sizes) for n in range(sizes[s])
    ]


def test_grid_is_partitioned_into_quadrants(spark):
    grid = make_docs_with_coordinates(
        spark, [(8 * x + y, f"{x}-{y}.", x, y) for x in range(8) for y in range(8)]
    )
    assignments = assign_shards(grid, ["x", "y"], target_bytes=16 * 20).toArrow()
    expected = [(8 * x + y, 2 * (x // 4) + y // 4) for x in range(8) for y in range(8)]
    assert rows(assignments, "doc_id", "shard") == expected
    assert_slots_are_contiguous(assignments)


def test_medians_are_weighted_by_bytes(spark):
    docs = make_docs_with_coordinates(
        spark, [(0, "a" * 144, 0, 0), *((n, f"{n:04}", n, 0) for n in range(1, 9))]
    )
    assignments = assign_shards(docs, ["x", "y"], shards=2)
    assert rows(assignments, "doc_id", "shard") == [
        (0, 0),
        *((n, 1) for n in range(1, 9)),
    ]


def test_duplicates_are_colocated_even_when_exceeding_shard_size(spark):
    records = [(n, "copy" if n < 60 else str(n), n, 1) for n in range(90)]
    assignments = assign_shards(
        make_docs_with_coordinates(spark, records), ["x"], shards=3
    ).toArrow()
    assert (
        len(
            {
                shard
                for doc_id, shard in rows(assignments, "doc_id", "shard")
                if doc_id < 60
            }
        )
        == 1
    )
    assert_slots_are_contiguous(assignments)


def reference_tree_shards(points, first_shard, num_shards, extents):
    """Map each point's digest to its k-d tree shard. Points are (coordinates, digest, weight)."""
    if num_shards == 1 or not points:
        return {digest: first_shard for _, digest, _ in points}
    widths = [
        (max(axis) - min(axis)) / e
        for axis, e in zip(zip(*(p[0] for p in points)), extents)
    ]
    axis = widths.index(max(widths))
    total_weight = sum(weight for *_, weight in points)
    left, right, cumulative_weight = [], [], 0
    for point in sorted(points, key=lambda point: (point[0][axis], point)):
        (
            left
            if (cumulative_weight + point[2] / 2) * num_shards
            < total_weight * (num_shards // 2)
            else right
        ).append(point)
        cumulative_weight += point[2]
    left_shards = reference_tree_shards(left, first_shard, num_shards // 2, extents)
    return left_shards | reference_tree_shards(
        right, first_shard + num_shards // 2, num_shards - num_shards // 2, extents
    )


def test_shards_match_reference_kd_tree(spark):
    rng = random.Random(1)
    coords_by_text = defaultdict(list)
    texts = ["x" * rng.randrange(400) for _ in range(500)]
    records = [
        (n, text, rng.gauss(0, 1), rng.randrange(6)) for n, text in enumerate(texts)
    ]
    for _, text, *coordinates in records:
        coords_by_text[text].append(coordinates)
    digests = {text: md5(text.encode()).hexdigest() for text in coords_by_text}
    points = [
        (min(coords), digests[text], len(coords) * (len(text) + 16))
        for text, coords in coords_by_text.items()
    ]
    extents = [max(axis) - min(axis) for axis in list(zip(*records))[2:]]
    shard_by_digest = reference_tree_shards(points, 0, 11, extents)
    assignments = assign_shards(
        make_docs_with_coordinates(spark, records), ["x", "y"], shards=11
    )
    assert rows(assignments, "doc_id", "shard") == [
        (n, shard_by_digest[digests[t]]) for n, t in enumerate(texts)
    ]


def test_edge_case_rows_get_unique_slots_and_are_written_intact(spark, tmp_path):
    records = [
        (n, text, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "long " * 400_000])
    ]
    records += [(None, "no id", float("nan"), 1), (0, "shared id", float("inf"), 2)]
    docs = with_colliding_columns(
        make_docs_with_coordinates(spark, records + records[3:5])
    )
    assignments = assign_shards(docs, ["x", "y", "label"], shards=2)
    assert_slots_are_contiguous(assignments.toArrow())
    write_shards(docs, assignments, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written, "doc_id", "shard") == rows(assignments, "doc_id", "shard")
    assert rows(written, "doc_id", "text", "size") == rows(
        docs, "doc_id", "text", "size"
    )


def test_empty_input_produces_no_shards(spark):
    assert (
        assign_shards(
            make_documents_df(spark, []), ["doc_id"], target_bytes=100
        ).count()
        == 0
    )
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), ["doc_id"])


def test_sample_shards_are_balanced_and_colocate_duplicates(spark, sample_dir):
    assignments = queries.kd_tree_shards(spark, sample_dir).toArrow()
    texts = {
        n: text.encode()
        for n, text in read_pairs(sample_dir, "documents", "doc_id", "text")
    }
    expected = sorted(
        (n, len(text) + 16, zlib.crc32(text)) for n, text in texts.items()
    )
    assert rows(assignments, "doc_id", "size", "text_crc32") == expected
    assert_slots_are_contiguous(assignments)

    shard_sizes = Counter()
    group_sizes = Counter()
    shards_by_text = defaultdict(set)
    for doc_id, size, shard in rows(assignments, "doc_id", "size", "shard"):
        shard_sizes[shard] += size
        group_sizes[texts[doc_id]] += size
        shards_by_text[texts[doc_id]].add(shard)
    mean_shard_size = shard_sizes.total() / 40
    max_group_size = max(group_sizes.values())
    assert all(
        abs(shard_sizes[shard] - mean_shard_size) <= max_group_size
        for shard in range(40)
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
