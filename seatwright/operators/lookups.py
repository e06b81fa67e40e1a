"""Id filters, foreign key checks and surrogate key generation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwright.operators.joins import flag_matches, never_broadcast
from seatwright.session import get_shuffle_partitions

# Use several buckets per task so that hash partitioning distributes them evenly.
BUCKETS_PER_TASK = 4


def filter_by_ids(rows: DataFrame, **ids: int | str | None) -> DataFrame:
    """Filter rows by the given id column values, ignoring any that are None."""
    for column, value in ids.items():
        if value is not None:
            rows = rows.filter(F.col(column) == value)
    return rows


def filter_by_elections(rows: DataFrame, *election_ids: int | None) -> DataFrame:
    """Filter rows to the given elections, or return all rows if any id is None."""
    return (
        rows
        if None in election_ids
        else rows.filter(F.col("election_id").isin(*election_ids))
    )


def get_current_and_previous_ids(election_id: int | None) -> list[int | None]:
    """Return the previous and current election ids needed for swing. None means all elections."""
    return [None] if election_id is None else [election_id - 1, election_id]


def flag_known_place(
    rows: DataFrame, elections: DataFrame, districts: DataFrame
) -> DataFrame:
    """Add the ``known_election`` and ``known_district`` flags."""
    rows = flag_matches(rows, elections.select("election_id"), "known_election")
    return flag_matches(rows, districts.select("district_id"), "known_district")


def filter_known_places(
    rows: DataFrame, elections: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return the rows whose election and district both exist."""
    rows = rows.join(elections, "election_id", "left_semi")
    return rows.join(districts, "district_id", "left_semi")


def get_or_create_ids(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str], id_column: str
) -> DataFrame:
    """Look up or generate an id for each row of ``incoming``, which must be unique on ``key``.

    Adds ``stored_id``, the lowest existing id for the key (null-safe match), and ``id_column``,
    which is ``stored_id`` if present, or else a new positive id greater than all existing ones.

    A global sequence would move all new rows to a single partition. Instead, rows are hashed into
    buckets, and bucket ``i`` of ``n`` assigns the offsets ``i, i + n, i + 2n, ...``.
    """
    num_buckets = BUCKETS_PER_TASK * get_shuffle_partitions(incoming.sparkSession)
    natural_key = F.struct(*key).alias("natural_key")
    existing_ids = existing.groupBy(natural_key).agg(
        F.min(id_column).alias("stored_id")
    )
    max_existing_id = existing.selectExpr(f"greatest(max({id_column}), 0L)").scalar()
    bucket_window = Window.partitionBy("lane", F.isnull("stored_id")).orderBy(*key)
    offset = (
        F.col("lane")
        + (F.row_number().over(bucket_window).cast("bigint") - 1) * num_buckets
    )
    return (
        incoming.select("*", natural_key)
        .join(never_broadcast(existing_ids), "natural_key", "left")
        .withColumn("lane", F.pmod(F.xxhash64(*key), F.lit(num_buckets)))
        .withColumn("offset", offset)
        .withColumn(
            id_column, F.coalesce("stored_id", max_existing_id + 1 + F.col("offset"))
        )
        .drop("natural_key", "lane", "offset")
    )
