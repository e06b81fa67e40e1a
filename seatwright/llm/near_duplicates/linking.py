"""Cluster near-duplicate texts from their sketches without comparing all pairs in a bucket.

Each member of an LSH bucket is first aligned with the bucket's centre, which clusters a group of
near duplicates with one alignment per member. Only buckets that still span multiple equivalence
classes need more work. Small buckets are compared pairwise across classes. Oversized buckets,
caused by shared boilerplate, are split using ``rare_kmers`` to identify exactly which classes may
link. Large classes in those buckets are compared by root first, and their remaining members are
pruned using the triangle inequality.

``node`` is the id of a text and ``length`` is its word count.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwright.llm.near_duplicates.alignment import bounded_edit_distance
from seatwright.llm.near_duplicates.rare_kmers import rare_kmer_buckets
from seatwright.llm.near_duplicates.sketches import OrderMinHash, hash_kmer_occurrences
from seatwright.llm.support.arrays import (
    lengths_to_offsets,
    run_offsets,
    sliding_reduce,
)
from seatwright.llm.support.components import connected_components, with_more_links
from seatwright.llm.support.documents import DOC_KEY, select_keyed_texts
from seatwright.llm.support.texts import CHUNK_BYTES, Texts
from seatwright.operators.joins import never_broadcast, anti_join
from seatwright.session import get_shuffle_partitions
from seatwright.sources.scratch import materialize

# Larger buckets are split before generating candidate pairs.
MAX_BUCKET_MEMBERS = 16

# Distances to the root of a large class are computed up to this multiple of the edit limit.
HORIZON = 3


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``length``, ``bucket`` and ``members`` count for multi-member buckets."""
    entries = nodes.select("node", "length", F.explode("bands").alias("bucket"))
    sizes = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    return materialize(entries.join(materialize(sizes, "sizes"), "bucket"), "buckets")


def _pair_with_bucket_centres(buckets: DataFrame) -> DataFrame:
    """Pair each member with its bucket's centre: the member with the largest total bucket size."""
    total_size = F.sum("members").over(Window.partitionBy("node"))
    ranked = buckets.withColumn(
        "rank", F.struct(total_size.alias("company"), "node", "length")
    )
    centres = ranked.groupBy("bucket").agg(F.max("rank").alias("centre"))
    paired = buckets.join(materialize(centres, "centres"), "bucket")
    return paired.selectExpr(
        "node AS a",
        "length AS a_length",
        "centre.node AS b",
        "centre.length AS b_length",
    )


def _has_kmer_coverage(
    kmers: np.ndarray, others: np.ndarray, method: OrderMinHash
) -> bool:
    """Return whether the k-mers shared with another text cover enough of this text's words."""
    is_shared = np.pad(
        np.isin(kmers, others, assume_unique=True), method.kmer_words - 1
    )
    is_covered = sliding_reduce(is_shared, method.kmer_words, np.logical_or)
    return (~is_covered).sum() <= method.limit(len(is_covered))


def _find_multi_class_buckets(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple classes, each with its class ``root``."""
    labelled = buckets.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    flags = labelled.groupBy("bucket").agg(
        (F.min("root") < F.max("root")).alias("is_mixed")
    )
    mixed_buckets = materialize(
        flags.filter("is_mixed").select("bucket"), "mixed-buckets"
    )
    return materialize(labelled.join(mixed_buckets, "bucket"), "unsettled")


def _alias_join_side(members: DataFrame, name: str, *others: str) -> DataFrame:
    columns = f"root AS {name}_root", f"node AS {name}", f"length AS {name}_length"
    return members.selectExpr(*others, *columns)


def _pairs_in_small_buckets(members: DataFrame) -> DataFrame:
    a, b = (_alias_join_side(members, name, "bucket") for name in "ab")
    return a.join(b, "bucket").filter("a_root < b_root")


def _pair_with_larger_classes(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Pair each member ``a`` with every larger class that shares a bucket with its own class."""
    sizes = materialize(members.groupBy("root").count(), "class-sizes")
    a, b = (
        buckets.join(sizes, "root").selectExpr("bucket", f"(count, root) {n}")
        for n in "ab"
    )
    class_pairs = a.join(b, "bucket").filter("a < b")
    class_pairs = class_pairs.selectExpr(
        "a.root AS a_root", "b.root AS b_root", "b.count AS b_size"
    )
    candidates = _alias_join_side(members, "a").join(
        materialize(class_pairs.distinct(), "meetings"), "a_root"
    )
    return materialize(candidates, "facing")


def _filter_pairs_by_length(tables: list[DataFrame], method: OrderMinHash) -> DataFrame:
    """Return the distinct pairs whose length difference is within the edit limit."""
    pairs = reduce(
        DataFrame.union, (df.select("a", "a_length", "b", "b_length") for df in tables)
    )
    limit = F.greatest("a_length", "b_length") * method.edit_rate
    filtered = pairs.filter(
        F.abs(F.col("a_length") - F.col("b_length")) <= limit
    ).filter("a != b")
    return filtered.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _measured(
    pairs: DataFrame, texts: DataFrame, method: OrderMinHash, horizon: int = 1
) -> DataFrame:
    """Compute each pair's ``is_link`` and edit ``distance`` (a lower bound unless ``is_exact``)."""

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.add(
                *map(pc.binary_length, (batch["text"], batch["other"]))
            ).to_numpy()
            for start, end in pairwise(
                run_offsets(lengths_to_offsets(sizes)[:-1] // CHUNK_BYTES)
            ):
                yield align_chunk(batch[start:end])

    def align_chunk(rows: pa.RecordBatch) -> pa.RecordBatch:
        words = Texts.of(pa.concat_arrays([rows["text"], rows["other"]])).plain_words()
        windows = words.windows(method.kmer_words)
        results = []
        sequences = np.split(words.hashes(), words.offsets[1:-1])
        kmers = np.split(hash_kmer_occurrences(windows), windows.offsets[1:-1])
        for a, b in enumerate(range(len(rows), len(sequences))):
            limit = method.limit(max(len(sequences[a]), len(sequences[b])))
            has_coverage = all(
                _has_kmer_coverage(kmers[x], kmers[y], method)
                for x, y in ((a, b), (b, a))
            )
            max_distance = horizon * limit if has_coverage or horizon > 1 else 0
            distance = bounded_edit_distance(sequences[a], sequences[b], max_distance)
            results.append(
                (distance, has_coverage and distance <= limit, distance <= max_distance)
            )
        columns = dict(zip(["distance", "is_link", "is_exact"], zip(*results)))
        return pa.record_batch({"a": rows["a"], "b": rows["b"], **columns})

    # Salt the join to avoid skew, replicating each text only for the salts its pairs use.
    with_texts = pairs
    num_salts = get_shuffle_partitions(pairs.sparkSession)
    for join_key, other_key, text_col in (("a", "b", "text"), ("b", "a", "other")):
        salt = F.pmod(F.hash(other_key), F.lit(num_salts))
        salted_keys = pairs.select(join_key, salt.alias("salt")).distinct()
        salted_texts = salted_keys.join(
            never_broadcast(texts.selectExpr(f"node {join_key}", f"text {text_col}")),
            join_key,
        )
        salted_pairs = with_texts.withColumn("salt", salt)
        with_texts = salted_pairs.join(
            never_broadcast(salted_texts), [join_key, "salt"]
        )
    schema = "a long, b long, distance long, is_link boolean, is_exact boolean"
    return materialize(with_texts.mapInArrow(align_batches, schema), "distances")


def _select_links(distances: DataFrame) -> DataFrame:
    return distances.filter("is_link").select("a", "b")


def _link_via_roots(
    candidates: DataFrame, members: DataFrame, texts: DataFrame, method: OrderMinHash
) -> list[DataFrame]:
    """Return links to the roots of large classes, and candidate pairs with their other members.

    By the triangle inequality, the distance between two texts is at least the difference of their
    distances to a root. Members are joined on their distance to the root, so pruned pairs are never
    generated. Classes that are already linked are skipped.
    """
    targets = _alias_join_side(members, "b").join(candidates, "b_root", "left_semi")
    root_pairs = (
        candidates.selectExpr("a", "b_root AS b")
        .union(targets.select("b", "b_root"))
        .distinct()
    )
    distances = _measured(materialize(root_pairs, "pairs"), texts, method, HORIZON)
    radii = distances.selectExpr(
        "a AS b", "b AS b_root", "if(is_exact, distance, 1L << 40) radius"
    )
    targets = materialize(targets.join(radii, ["b", "b_root"]), "radii")

    candidates = candidates.join(
        distances.withColumnRenamed("b", "b_root"), ["a", "b_root"]
    )
    linked = materialize(
        candidates.filter("is_link").select("a_root", "b_root").distinct(), "linked"
    )
    max_edits = F.col("a_length") * (method.edit_rate / method.threshold)
    join_keys = ["b_root", "radius"]
    within_bound = (
        candidates.join(linked, linked.columns, "left_anti")
        .join(materialize(targets.select(join_keys).distinct(), "shells"), "b_root")
        .filter(F.col("distance") - F.col("radius") <= max_edits)
    )
    return [
        _select_links(distances),
        materialize(within_bound, "reach").join(targets, join_keys),
    ]


def link_nodes(docs: DataFrame, nodes: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return each distinct text's ``node`` and class ``root``, excluding the roots themselves.

    ``nodes`` has ``node``, ``length``, ``bands`` and the key of one document with that text.
    """
    buckets = _find_shared_buckets(nodes)
    candidate_nodes = nodes.join(buckets, "node", "left_semi").select(
        *DOC_KEY, "node", "length"
    )
    texts = (
        select_keyed_texts(docs)
        .join(candidate_nodes, DOC_KEY)
        .dropDuplicates([*DOC_KEY, "node"])
    )
    texts = materialize(texts.select("node", "length", "text"), "suspects")

    centre_pairs = materialize(
        _filter_pairs_by_length([_pair_with_bucket_centres(buckets)], method), "pairs"
    )
    roots = connected_components(_select_links(_measured(centre_pairs, texts, method)))

    mixed_buckets = _find_multi_class_buckets(buckets, roots)
    is_oversized = F.col("members") > MAX_BUCKET_MEMBERS
    oversized_members = (
        mixed_buckets.filter(is_oversized).select("node", "length", "root").distinct()
    )
    oversized_members = materialize(oversized_members, "crowd")
    links = []
    member_texts = texts.join(oversized_members.drop("length"), "node")
    split_buckets = rare_kmer_buckets(member_texts, method, MAX_BUCKET_MEMBERS)
    small_buckets = mixed_buckets.filter(~is_oversized).drop("members")
    small_buckets = small_buckets.unionByName(
        split_buckets.drop("root").join(oversized_members, "node")
    )
    class_candidates = _pair_with_larger_classes(
        oversized_members, split_buckets.filter("node IS NULL")
    )
    is_large_class = F.col("b_size") > MAX_BUCKET_MEMBERS

    pairs = [_pairs_in_small_buckets(small_buckets)]
    pairs.append(
        class_candidates.filter(~is_large_class).join(
            _alias_join_side(oversized_members, "b"), "b_root"
        )
    )
    if not class_candidates.filter(is_large_class).isEmpty():
        *links, member_pairs = _link_via_roots(
            class_candidates.filter(is_large_class), oversized_members, texts, method
        )
        pairs.append(member_pairs)
    remaining_pairs = materialize(
        anti_join(_filter_pairs_by_length(pairs, method), centre_pairs, "a", "b"),
        "pairs",
    )
    links.append(_select_links(_measured(remaining_pairs, texts, method)))
    return with_more_links(roots, reduce(DataFrame.union, links))
