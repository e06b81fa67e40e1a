"""Vote and voter count reports, and the jobs that write votes and tallies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwright.operators import tally
from seatwright.operators.lookups import filter_by_ids
from seatwright.plans.seats import write_lists, write_outcomes
from seatwright.schemas import COUNT_KEY, FIRST_VOTE, ELECTION_DISTRICT_KEY, SECOND_VOTE
from seatwright.sources import votes
from seatwright.sources.scratch import materialize
from seatwright.sources.store import StoreSource, Store, Update, open_snapshot
from seatwright.sources.votes import (
    ARCHIVED_COUNTS_TABLE,
    ELIGIBLE_TALLY_TABLE,
    VOTE_TALLIES,
    get_current_counts,
)


def first_vote_tally(
    spark: SparkSession, data_dir: StoreSource, election_id: int | None = None
) -> DataFrame:
    """Count valid first votes by election, district and candidate, keeping null and unknown ids."""
    counts = get_current_counts(open_snapshot(spark, data_dir), election_id, FIRST_VOTE)
    return tally.tally_by_choice(counts, FIRST_VOTE)


def second_vote_tally(
    spark: SparkSession, data_dir: StoreSource, election_id: int | None = None
) -> DataFrame:
    """Count valid second votes by election, district and party, keeping null and unknown ids."""
    counts = get_current_counts(
        open_snapshot(spark, data_dir), election_id, SECOND_VOTE
    )
    return tally.tally_by_choice(counts, SECOND_VOTE)


def district_vote_totals(
    spark: SparkSession, data_dir: StoreSource, election_id: int | None = None
) -> DataFrame:
    """Count valid and invalid first and second votes per district, the basis of all vote shares."""
    return tally.compute_district_vote_totals(
        get_current_counts(open_snapshot(spark, data_dir), election_id)
    )


def party_votes(
    spark: SparkSession, data_dir: StoreSource, election_id: int | None = None
) -> DataFrame:
    """Return each party's valid second votes nationwide, with the election total."""
    return tally.sum_party_votes(
        get_current_counts(open_snapshot(spark, data_dir), election_id, SECOND_VOTE)
    )


def eligible_voters(
    spark: SparkSession, data_dir: StoreSource, election_id: int | None = None
) -> DataFrame:
    """Return the number of eligible voters per election and district."""
    return filter_by_ids(
        votes.get_current_eligible_counts(open_snapshot(spark, data_dir)),
        election_id=election_id,
    )


def turnout(
    spark: SparkSession, data_dir: StoreSource, election_id: int | None = None
) -> DataFrame:
    """Rank districts by the percentage of eligible voters who cast a ballot, valid or not."""
    store = open_snapshot(spark, data_dir)
    return tally.compute_turnout(
        get_current_counts(store, election_id), votes.get_current_eligible_counts(store)
    )


def write_vote_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Cluster the store's bulk votes so that a district recount can skip unrelated data.

    Writes the ``first_votes`` and ``second_votes`` tables, partitioned by election and sorted by
    district and choice. Returns summary statistics per kind, election and district.
    """
    store = Store(spark, data_dir).branch(store_dir)
    with store.update() as txn:
        votes.replace_bulk_votes(txn, votes.clustered(votes.read_bulk_votes(txn)))

    return (
        votes.read_bulk_votes(store)
        .groupBy("kind", *ELECTION_DISTRICT_KEY)
        .agg(
            F.expr("count(*) AS stored_rows"),
            F.expr("count_if(is_invalid) AS invalid_rows"),
            F.expr("min(vote_id) AS min_vote_id"),
            F.expr("max(vote_id) AS max_vote_id"),
        )
    )


def archive_past_elections(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    current_election: int | None = None,
) -> DataFrame:
    """Replace the bulk votes of elections before ``current_election`` with aggregated counts.

    ``current_election`` defaults to the latest known election with bulk votes. The written data is
    recounted and committed only if all counts reconcile, so reports are unaffected. Returns the
    ``archived_votes`` and remaining ``single_votes`` per count key.
    """
    store = Store(spark, data_dir).branch(store_dir)
    with store.update() as txn:
        bulk_votes = votes.read_bulk_votes(txn)
        archived_counts = txn.table(ARCHIVED_COUNTS_TABLE)
        bulk_counts = materialize(
            tally.sum_votes(tally.as_counts(bulk_votes)), "counts"
        )
        if current_election is None:
            elections_with_votes = txn.table("elections").join(
                bulk_counts, "election_id", "left_semi"
            )
            current_election = elections_with_votes.agg(F.max("election_id")).first()[0]
        is_past = (F.col("election_id") < F.lit(current_election)).eqNullSafe(True)

        if not bulk_counts.filter(is_past).isEmpty():
            expected_counts = archived_counts.unionByName(bulk_counts)
            txn.replace(
                ARCHIVED_COUNTS_TABLE,
                tally.sum_votes(
                    archived_counts.unionByName(bulk_counts.filter(is_past))
                ),
            )
            votes.replace_bulk_votes(txn, votes.clustered(bulk_votes.filter(~is_past)))
            remaining_counts = tally.as_counts(votes.read_bulk_votes(txn))
            bulk_counts = materialize(tally.sum_votes(remaining_counts), "counts")
            if not tally.diff_counts(
                expected_counts,
                txn.table(ARCHIVED_COUNTS_TABLE).unionByName(bulk_counts),
            ).isEmpty():
                raise RuntimeError(
                    "Archived and remaining votes don't add up to the old ones."
                )

    merged_counts = tally.upsert_counts(store.table(ARCHIVED_COUNTS_TABLE), bulk_counts)
    return merged_counts.selectExpr(
        *COUNT_KEY, "stored_votes archived_votes", "new_votes single_votes"
    )


def write_eligible_tally(txn: Update, election_id: int | None = None) -> None:
    """Aggregate the voter roll and write the eligible voter tally."""
    eligible_counts = tally.count_eligible_voters(*txn.tables("voters", "elections"))
    if election_id is None:
        txn.replace(ELIGIBLE_TALLY_TABLE, eligible_counts)
    else:
        election_counts = filter_by_ids(eligible_counts, election_id=election_id)
        txn.replace_election(ELIGIBLE_TALLY_TABLE, election_counts, election_id)


def write_vote_counts(
    txn: Update, counts: DataFrame, election_id: int | None = None
) -> None:
    """Write the vote tallies and derived tables. ``counts`` must cover all votes in the store."""
    votes.write_vote_tallies(txn, counts, election_id)
    write_lists(txn)
    write_outcomes(txn)


def write_tallies(txn: Update, election_id: int | None = None) -> None:
    """Recompute and write all five tallies, scanning votes and voters once each."""
    write_eligible_tally(txn, election_id)
    write_vote_counts(txn, votes.recount(txn), election_id)


def refresh_tallies(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    election_id: int | None = None,
) -> DataFrame:
    """Recompute and store the five tallies, which reports then read instead of individual votes.

    The tallies hold valid first and second votes by choice, invalid ones by district, and eligible
    voters. With ``election_id``, only that election is recomputed, unless no tallies exist yet.
    Other elections' files are left unchanged, so if a job has written votes since the last full
    refresh, reports still aggregate those at query time. Returns the union of all five tallies.
    """
    store = Store(spark, data_dir).branch(store_dir)
    with store.update() as txn:
        has_tallies = all(map(txn.has, [*VOTE_TALLIES, ELIGIBLE_TALLY_TABLE]))
        write_tallies(txn, election_id if has_tallies else None)

    tally_name_expr = "concat(kind, if(is_invalid, '_invalid', '_valid')) AS tally"
    vote_counts = votes.read_tallied_counts(store).selectExpr(
        tally_name_expr, *ELECTION_DISTRICT_KEY, "choice_id", "votes AS total"
    )
    eligible_counts = store.table(ELIGIBLE_TALLY_TABLE).selectExpr(
        "'eligible' AS tally", *ELECTION_DISTRICT_KEY, "eligible AS total"
    )
    return vote_counts.unionByName(eligible_counts, allowMissingColumns=True)
