"""Read and write a store's votes and vote counts.

Each vote is stored in exactly one of three places:

- *bulk votes*, one row per vote: ``first_votes`` and ``second_votes``, or the ``votes`` log until
  those tables are written;
- ``ballot_box``, with the aggregated counts of individually cast ballots;
- ``archived_counts``, with the aggregated counts that replaced the bulk votes of past elections.

Tallies and the running count are derived from these, and are used only while they are up to date.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seatwright.operators import tally
from seatwright.operators.fanout import repeat_rows
from seatwright.operators.lookups import filter_by_elections, filter_by_ids
from seatwright.schemas import (
    FIRST_VOTE,
    VOTE_KINDS,
    ELECTION_DISTRICT_KEY,
    SECOND_VOTE,
    VOTE_TABLE_SCHEMA,
)
from seatwright.session import get_shuffle_partitions
from seatwright.sources.store import ManifestEntry, Snapshot, Update

VOTE_TABLES = {FIRST_VOTE: "first_votes", SECOND_VOTE: "second_votes"}
BALLOT_BOX_TABLE = "ballot_box"
ARCHIVED_COUNTS_TABLE = "archived_counts"
RUNNING_COUNT_TABLE = "running_count"

# Sort order of individual votes in storage.
VOTE_SORT_COLUMNS = ["kind", *ELECTION_DISTRICT_KEY, "choice_id"]

# Target number of votes each task sorts before writing. A vote takes 4 to 12 bytes in a file or a
# shuffle but about 90 in a sort, so Spark's size-based partitioning would produce oversized tasks.
VOTES_PER_TASK = 2_000_000

# Maps each tally table to the vote kind it counts and whether those votes are invalid.
VOTE_TALLIES = {
    "first_valid": (FIRST_VOTE, False),
    "second_valid": (SECOND_VOTE, False),
    "first_invalid": (FIRST_VOTE, True),
    "second_invalid": (SECOND_VOTE, True),
}
ELIGIBLE_TALLY_TABLE = "eligible"

_VALID_TALLY_SCHEMA = (
    "election_id bigint, district_id bigint, choice_id bigint, votes bigint"
)
_INVALID_TALLY_SCHEMA = "election_id bigint, district_id bigint, votes bigint"


def _compute_num_partitions(spark: SparkSession, total: int) -> int:
    return max(get_shuffle_partitions(spark), math.ceil(total / VOTES_PER_TASK))


def clustered(votes: DataFrame, total: int | None = None) -> DataFrame:
    """Range-partition individual votes by ``VOTE_SORT_COLUMNS`` to enable data skipping.

    Including ``vote_id`` lets a large district or choice span partitions, and including the input
    partition ID does the same for duplicate rows. ``votes`` must be read directly from files so
    that a retried task sees each row in the same partition. The partition count grows with the
    input to bound partition size. Pass the ``total`` number of votes, if known, to avoid a count.
    """
    total = votes.count() if total is None else total
    range_columns = [*VOTE_SORT_COLUMNS, "vote_id", F.spark_partition_id()]
    if total <= VOTES_PER_TASK:
        # Omit the partition count so that Spark can coalesce small partitions.
        return votes.repartitionByRange(*range_columns)
    return votes.repartitionByRange(
        _compute_num_partitions(votes.sparkSession, total), *range_columns
    )


def explode_vote_counts(counts: DataFrame) -> DataFrame:
    """Explode stored ``counts`` into one row per vote, range-partitioned as in ``clustered``."""
    total = counts.agg(F.sum("votes")).first()[0] or 0
    num_partitions = _compute_num_partitions(counts.sparkSession, total)
    return repeat_rows(counts, "votes", "vote_id", VOTE_SORT_COLUMNS, num_partitions)


def replace_bulk_votes(
    txn: Update, votes: DataFrame, election_ids: Sequence[int] | None = None
) -> None:
    """Overwrite both vote tables with range-partitioned ``votes``, with one folder per election.

    If ``election_ids`` is given, the files of all other elections are left unchanged.
    """
    columns = StructType.fromDDL(VOTE_TABLE_SCHEMA).names
    tagged_df = votes.selectExpr("kind || '_votes' AS table_name", *columns)
    sorted_df = tagged_df.sortWithinPartitions("table_name", *VOTE_SORT_COLUMNS[1:])
    schemas = dict.fromkeys(VOTE_TABLES.values(), VOTE_TABLE_SCHEMA)
    txn.replace_several(schemas, sorted_df, by_election=True, election_ids=election_ids)
    txn.drop("votes")


def replace_district_votes(
    txn: Update, places: DataFrame, counts: DataFrame
) -> DataFrame:
    """Replace the bulk and archived votes of the known districts in ``places`` with ``counts``.

    If votes are already partitioned by election, only the affected elections are rewritten. Returns
    the districts' vote counts, recomputed from the written data.
    """
    election_ids = [row[0] for row in places.select("election_id").distinct().collect()]
    new_votes = explode_vote_counts(counts)
    unchanged_votes = read_bulk_votes(txn).join(
        places, ELECTION_DISTRICT_KEY, "left_anti"
    )
    if txn.has(VOTE_TABLES[FIRST_VOTE]):
        merged_votes = clustered(
            filter_by_elections(unchanged_votes, *election_ids)
        ).unionByName(new_votes)
        replace_bulk_votes(txn, merged_votes, election_ids)
    else:
        replace_bulk_votes(txn, clustered(unchanged_votes).unionByName(new_votes))
    if txn.has(ARCHIVED_COUNTS_TABLE):
        txn.replace(
            ARCHIVED_COUNTS_TABLE,
            txn.table(ARCHIVED_COUNTS_TABLE).join(
                places, ELECTION_DISTRICT_KEY, "left_anti"
            ),
        )
    written_counts = filter_by_elections(recount(txn), *election_ids)
    return tally.sum_votes(
        written_counts.join(places, ELECTION_DISTRICT_KEY, "left_semi")
    )


def read_bulk_votes(store: Snapshot, kind: str | None = None) -> DataFrame:
    """Read bulk votes, optionally of one kind, from the vote tables or else the ``votes`` log."""
    if not store.has(VOTE_TABLES[FIRST_VOTE]):
        return tally.single_votes(store.table("votes"), kind)
    kinds = VOTE_KINDS if kind is None else [kind]
    vote_dfs = (store.table(VOTE_TABLES[k]).withColumn("kind", F.lit(k)) for k in kinds)
    return reduce(DataFrame.unionByName, vote_dfs)


def _read_aggregated_votes(store: Snapshot, kind: str | None) -> list[DataFrame]:
    return [
        filter_by_ids(store.table(name), kind=kind)
        for name in (BALLOT_BOX_TABLE, ARCHIVED_COUNTS_TABLE)
        if store.has(name)
    ]


def recount(store: Snapshot, kind: str | None = None) -> DataFrame:
    """Return all votes, optionally of one kind, as counts. Each bulk vote has a count of one."""
    bulk_counts = tally.as_counts(read_bulk_votes(store, kind))
    return reduce(
        DataFrame.unionByName, _read_aggregated_votes(store, kind), bulk_counts
    )


def read_individual_votes(store: Snapshot, kind: str | None = None) -> DataFrame:
    """Return one row per vote, optionally of one kind. Exploded votes are numbered per count row."""
    exploded_dfs = (
        repeat_rows(counts, "votes", "vote_id")
        for counts in _read_aggregated_votes(store, kind)
    )
    return reduce(DataFrame.unionByName, exploded_dfs, read_bulk_votes(store, kind))


def _build_vote_log(store: Snapshot) -> DataFrame:
    """Return all votes in the log's schema. If the log is still in use, its rows are unchanged."""
    if store.has(VOTE_TABLES[FIRST_VOTE]):
        return tally.split_choice_column(read_individual_votes(store), "vote_id")
    exploded_dfs = (
        repeat_rows(counts, "votes", "vote_id")
        for counts in _read_aggregated_votes(store, None)
    )
    log_dfs = (tally.split_choice_column(votes, "vote_id") for votes in exploded_dfs)
    return reduce(DataFrame.unionByName, log_dfs, store.table("votes"))


def read_base_tables(store: Snapshot, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read tables by name, resolving ``votes`` to all individual votes rather than only the log."""
    return {
        name: _build_vote_log(store) if name == "votes" else store.table(name)
        for name in names
    }


def with_votes_from(store: Snapshot, count_table: str) -> Snapshot:
    """Return a snapshot for reporting in which ``count_table`` is the only source of votes."""
    manifest = store.manifest
    tables = {
        name: entry
        for name, entry in manifest.tables.items()
        if name != BALLOT_BOX_TABLE
    }
    tables |= dict.fromkeys(
        VOTE_TABLES.values(),
        ManifestEntry(StructType.fromDDL(VOTE_TABLE_SCHEMA).jsonValue()),
    )
    tables[ARCHIVED_COUNTS_TABLE] = replace(
        manifest.tables[count_table], version=manifest.version + 1
    )
    return Snapshot(store.spark, store.root, replace(manifest, tables=tables))


def is_up_to_date(store: Snapshot, derived_table: str, *other_sources: str) -> bool:
    """Return whether a derived table exists and is current with the votes and ``other_sources``."""
    sources = (
        "votes",
        *VOTE_TABLES.values(),
        BALLOT_BOX_TABLE,
        ARCHIVED_COUNTS_TABLE,
        *other_sources,
    )
    return store.is_current(derived_table, *sources)


def get_current_counts(
    store: Snapshot, election_id: int | None = None, kind: str | None = None
) -> DataFrame:
    """Return vote counts for reports, using stored counts if up to date and a recount otherwise."""
    current_tables = [
        name
        for name in (RUNNING_COUNT_TABLE, "first_valid")
        if is_up_to_date(store, name)
    ]
    latest_table = max(current_tables, key=store.version, default=None)
    if latest_table is None:
        return filter_by_ids(recount(store, kind), election_id=election_id)
    counts = (
        store.table(RUNNING_COUNT_TABLE)
        if latest_table == RUNNING_COUNT_TABLE
        else read_tallied_counts(store)
    )
    return filter_by_ids(counts, election_id=election_id, kind=kind)


def get_current_eligible_counts(store: Snapshot) -> DataFrame:
    """Count eligible voters per election and district, from the tally if current, else the roll."""
    if store.is_current(ELIGIBLE_TALLY_TABLE, "voters", "elections"):
        return store.table(ELIGIBLE_TALLY_TABLE)
    return tally.count_eligible_voters(*store.tables("voters", "elections"))


def read_tallied_counts(store: Snapshot) -> DataFrame:
    """Union the four stored vote tallies into a single DataFrame of counts."""
    tally_dfs = [
        store.table(name).selectExpr(
            *ELECTION_DISTRICT_KEY,
            f"'{kind}' AS kind",
            "cast(NULL AS bigint) AS choice_id" if is_invalid else "choice_id",
            f"{is_invalid} AS is_invalid",
            "votes",
        )
        for name, (kind, is_invalid) in VOTE_TALLIES.items()
    ]
    return reduce(DataFrame.unionByName, tally_dfs)


def write_vote_tallies(
    txn: Update, counts: DataFrame, election_id: int | None = None
) -> None:
    """Overwrite the four vote tallies, optionally for one election, in a single pass and write."""
    schemas = {
        name: _INVALID_TALLY_SCHEMA if is_invalid else _VALID_TALLY_SCHEMA
        for name, (_, is_invalid) in VOTE_TALLIES.items()
    }
    tallies = tally.compute_vote_tallies(filter_by_ids(counts, election_id=election_id))
    election_ids = None if election_id is None else [election_id]
    txn.replace_several(schemas, tallies, election_ids=election_ids)
