"""Read text files with line numbers, even when a file is split across tasks."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwright.session import using_setting
from seatwright.sources.scratch import materialize

_MIN_PARTITION_NUM_CONF = "spark.sql.files.minPartitionNum"


def fixed_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep input splits stable across scans in this context, even if the executor count changes."""
    min_partitions = (
        spark.conf.get(_MIN_PARTITION_NUM_CONF, None)
        or spark.sparkContext.defaultParallelism
    )
    return using_setting(spark, _MIN_PARTITION_NUM_CONF, min_partitions)


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each LF-delimited ``line`` with its ``file_name``, ``block`` and ``serial`` number.

    The last two depend on the input splits, so materialize the result before adding line numbers,
    or use it only within ``fixed_splits``.
    """
    return spark.read.text(list(paths), lineSep="\n").selectExpr(
        "value AS line",
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS serial",
    )


def summarize_blocks(lines_df: DataFrame, predicate: Column) -> DataFrame:
    """Keep lines matching ``predicate`` and collapse the rest into one null ``line`` per block.

    Each row represents ``size`` lines and holds their maximum ``serial``. A single pass over the
    files can therefore both filter them and provide the input for ``compute_block_offsets``.
    """
    masked_cols = {
        "kept_serial": F.when(predicate, F.col("serial")),
        "line": F.when(predicate, F.col("line")),
    }
    summary_df = (
        lines_df.withColumns(masked_cols)
        .groupBy("file_name", "block", *masked_cols)
        .agg(F.count("*").alias("size"), F.max("serial").alias("serial"))
    )
    return materialize(summary_df.drop("kept_serial"), "outline")


def compute_block_offsets(summary_df: DataFrame) -> DataFrame:
    """Compute each block's offset (``shift``) from serial numbers to line numbers.

    Only per-block aggregates are shuffled to the single task that handles each file's window.
    """
    running_total = F.sum("size").over(Window.partitionBy("file_name").orderBy("block"))
    offsets_df = (
        summary_df.groupBy("file_name", "block")
        .agg(F.sum("size").alias("size"), F.max("serial").alias("last"))
        .select("file_name", "block", (running_total - F.col("last")).alias("shift"))
    )
    return materialize(offsets_df, "blocks")


def with_line_numbers(
    lines_df: DataFrame, offsets_df: DataFrame | None = None
) -> DataFrame:
    """Add a 1-based ``line_no`` per file. Pass ``offsets_df`` to avoid recounting the lines."""
    if offsets_df is None:
        offsets_df = compute_block_offsets(lines_df.withColumn("size", F.lit(1)))
    joined_df = lines_df.join(offsets_df, ["file_name", "block"])
    return joined_df.withColumn("line_no", F.expr("serial + shift")).drop("shift")
