"""Read an inbox directory as a stream and apply each micro-batch to a store atomically.

Spark replays the last micro-batch after a restart, so every job is idempotent: it either
publishes a complete result or skips rows already recorded in its ledger. This also handles
duplicate deliveries from a producer. Late-arriving rows must always be counted, so no job uses a
watermark.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from seatwright.schemas import TABLE_SCHEMAS
from seatwright.sources.files import FileSystemClient
from seatwright.sources.store import Store


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a streaming DataFrame."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(source_dir)


def read_inbox_stream(
    spark: SparkSession,
    inbox_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an inbox directory as a Parquet stream with the schema of ``table_name``.

    Producers must write each file elsewhere and move it into the inbox once it is complete.
    """
    return read_parquet_stream(
        spark, str(inbox_dir), TABLE_SCHEMAS[table_name], files_per_batch
    )


def _get_checkpoint_path(query_name: str, store: Store) -> str:
    return f"{store.root}/_checkpoints/{query_name}"


def has_checkpoint(query_name: str, store: Store) -> bool:
    """Return whether the store has a checkpoint that the named query would resume from."""
    return FileSystemClient(store.spark).exists(_get_checkpoint_path(query_name, store))


def for_each_batch(
    query_name: str,
    stream_df: DataFrame,
    store: Store,
    on_batch: Callable[[DataFrame], None],
    interval: str | None,
    output_mode: str,
) -> StreamingQuery:
    """Start a streaming query that calls ``on_batch`` on each micro-batch.

    With a trigger ``interval`` such as '5 seconds', the query keeps polling. Without one, it stops
    after processing the available data. Progress is checkpointed in the store under
    ``query_name``, so a restarted query resumes where it left off.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, _batch_id: on_batch(batch_df)
        )
        .outputMode(output_mode)
        .option("checkpointLocation", _get_checkpoint_path(query_name, store))
        .trigger(**trigger)
        .start()
    )
