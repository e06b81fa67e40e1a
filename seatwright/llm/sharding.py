"""Partition documents into size-balanced shards with similar metadata, using a k-d tree.

Each node covers a range of shard IDs, and each leaf is a shard. A node is split along the dimension
with the widest spread, at the byte-weighted median, or at the corresponding quantile if it has an
odd number of shards. All nodes of a level are split in one pass over a metadata-only table.
Only built-in Spark functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from seatwright.llm.support.documents import (
    DOC_KEY,
    key_columns,
    text_bytes,
    text_or_empty,
    unique_column_name,
)
from seatwright.session import get_shuffle_partitions
from seatwright.sources.scratch import materialize, scratch_scope

ROW_OVERHEAD_BYTES = 16


def document_size() -> Column:
    """Return a document's size in a shard: its UTF-8 text bytes plus a fixed row overhead."""
    return F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def _coordinates(docs: DataFrame, dimensions: Sequence[Column | str]) -> Column:
    """Return a finite coordinate per dimension, hashing labels so that equal ones are co-located."""
    coordinates = []
    for dimension, field in zip(dimensions, docs.select(*dimensions).schema):
        value = F.col(dimension) if isinstance(dimension, str) else dimension
        number = value if isinstance(field.dataType, NumericType) else F.hash(value)
        number = number.cast("double")
        coordinates.append(F.when(F.abs(number) < 1e300, number).otherwise(0.0))
    return F.array(*coordinates)


def _with_running_totals(
    df: DataFrame, group_col: str, order_cols: Sequence[str], weight_col: str
) -> DataFrame:
    """Add ``before``, the total weight of a group's preceding rows, and the group's ``total``.

    To avoid sorting a whole group in one task, rows are range-partitioned and only the
    per-partition sums are combined.
    """
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), group_col, *order_cols
    )
    partitioned = materialize(
        partitioned.withColumn("range", F.spark_partition_id()), "ranges"
    )
    group_window = Window.partitionBy(group_col)
    sums = partitioned.groupBy(group_col, "range").agg(F.sum(weight_col).alias("sum"))
    sums = sums.select(
        group_col,
        "range",
        (F.sum("sum").over(group_window.orderBy("range")) - F.col("sum")).alias(
            "before"
        ),
        F.sum("sum").over(group_window).alias("total"),
    )
    running_sum = F.sum(weight_col).over(
        Window.partitionBy(group_col, "range").orderBy(*order_cols)
    )
    joined = partitioned.join(sums, [group_col, "range"])
    return joined.withColumn(
        "before", F.col("before") + running_sum - F.col(weight_col)
    ).drop("range")


def _dimension_ranges(num_dimensions: int) -> list[Column]:
    axes = [F.col("coordinates")[axis] for axis in range(num_dimensions)]
    return [F.max(axis) - F.min(axis) for axis in axes]


def _split_nodes(points: DataFrame, extents: Sequence[float]) -> DataFrame:
    """Assign each point to a child of its node, which covers ``leaves`` shards from ``shard`` on."""
    spreads = [
        width / (extent or 1.0)
        for width, extent in zip(_dimension_ranges(len(extents)), extents)
    ]
    split_axis = F.array_position(
        F.array(*spreads), F.array_max(F.array(*spreads))
    ).cast("int")
    axes = materialize(points.groupBy("shard").agg(split_axis.alias("axis")), "axes")
    projected = points.join(axes, "shard").withColumn(
        "at", F.element_at("coordinates", F.col("axis"))
    )
    with_totals = _with_running_totals(
        projected, "shard", ["at", "coordinates", "digest"], "weight"
    )

    left_leaves = F.expr("cast(leaves div 2 AS int)")
    midpoint = F.col("before") + F.col("weight") / 2
    is_left = midpoint * F.col("leaves") < F.col("total").cast("double") * left_leaves
    return with_totals.select(
        "digest",
        "coordinates",
        "weight",
        (F.col("shard") + F.when(is_left, 0).otherwise(left_leaves)).alias("shard"),
        F.when(is_left, left_leaves)
        .otherwise(F.col("leaves") - left_leaves)
        .alias("leaves"),
    )


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    target_bytes: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Assign documents to shards of about ``target_bytes``, or to a fixed number of ``shards``.

    Returns one row per input row: ``doc_id``, ``checksum`` (the text's CRC-32), ``size``, ``shard``
    and ``slot``, the zero-based row number within the shard, ordered by document ID.

    Each dimension's spread is normalized by its range over the whole table. Identical texts share
    a shard and use their minimum coordinates. A split deviates from the median by at most half the
    size of the duplicate group at the boundary, so a group larger than a shard produces one
    oversized shard and can leave adjacent shards empty. Ties in a dimension are broken by the other
    dimensions and then by a hash of the text.

    A null label is treated as a distinct label, and null or infinite numbers as 0. Duplicate rows
    share a shard but get separate slots. Null IDs sort last. Empty input returns no rows.
    """
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError(
            "Give either a positive target_bytes or a positive number of shards."
        )
    if not dimensions:
        raise ValueError("Give at least one dimension.")
    metadata = docs.select(
        *key_columns(),
        F.col("doc_id").alias("given_id"),
        F.md5(text_bytes()).alias("digest"),
        document_size().alias("size"),
        _coordinates(docs, dimensions).alias("coordinates"),
    )
    metadata = metadata.groupBy(*DOC_KEY, "given_id", "digest", "size").agg(
        F.min("coordinates").alias("coordinates"),
        F.count("*").alias("copies"),
        F.sum("size").alias("weight"),
    )
    with scratch_scope(docs.sparkSession) as scope:
        metadata = materialize(metadata, "metadata")
        total_bytes, *extents = metadata.agg(
            F.sum("weight"), *_dimension_ranges(len(dimensions))
        ).first()
        total_bytes = total_bytes or 1
        shards = shards or -(-total_bytes // target_bytes)
        points = metadata.groupBy("digest").agg(
            F.min("coordinates").alias("coordinates"), F.sum("weight").alias("weight")
        )
        points = points.withColumns({"shard": F.lit(0), "leaves": F.lit(shards)})
        points = materialize(points, "points")
        for _ in range((shards - 1).bit_length()):
            with scratch_scope(docs.sparkSession) as level_scope:
                points = level_scope.keep(_split_nodes(points, extents), "points")

        assigned = metadata.join(points.select("digest", "shard"), "digest")
        assigned = assigned.select(
            *DOC_KEY, "given_id", "digest", "size", "copies", "shard"
        )
        numbered = _with_running_totals(
            assigned, "shard", [*DOC_KEY, "digest"], "copies"
        )
        slot_expr = "explode(sequence(before, before + copies - 1)) AS slot"
        assignments = numbered.selectExpr(
            "given_id AS doc_id", "checksum", "size", "shard", slot_expr
        )
        return scope.keep(assignments, "shards")


def write_shards(docs: DataFrame, assignments: DataFrame, output_dir: str) -> None:
    """Write documents as Parquet, partitioned into ``shard=<n>`` directories and sorted by slot.

    A large shard is written as multiple files by multiple tasks. Every input row is written exactly
    once, including duplicates and rows with a null ID. Input columns named ``shard`` or ``slot``
    are dropped, and empty shards have no directory.
    """
    join_key = unique_column_name(docs, "document_key")
    shard_lookup = assignments.groupBy(F.array(*DOC_KEY).alias(join_key)).agg(
        F.min("shard").alias("shard"), F.min("slot").alias("slot")
    )
    keyed_docs = docs.withColumn(
        join_key, F.array("doc_id", F.crc32(text_bytes()))
    ).drop("shard", "slot")
    partitioned = keyed_docs.join(shard_lookup, join_key).repartitionByRange(
        "shard", "slot"
    )
    sorted_docs = partitioned.sortWithinPartitions("shard", "slot")
    sorted_docs.drop(join_key, "slot").write.partitionBy("shard").parquet(output_dir)
