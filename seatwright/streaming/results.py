"""Compute live election results from a stream of votes.

Spark keeps the running count in streaming state, with one row per district and choice regardless
of how many votes have been processed. Earlier votes are never reread.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seatwright.operators import contests, seats, tally
from seatwright.plans.seats import (
    compute_outcomes_from_counts,
    compute_standings_from_counts,
    build_worksheet_from_standings,
)
from seatwright.rules import STANDARD_RULES, Rules
from seatwright.schemas import ELECTION_DISTRICT_KEY
from seatwright.session import get_shuffle_partitions, override_shuffle_partitions
from seatwright.sources.store import Snapshot, Store
from seatwright.sources.votes import with_votes_from
from seatwright.streaming import runner

STREAMED_COUNT_TABLE = "streamed_count"

ViewBuilder = Callable[[Snapshot, DataFrame], DataFrame]


def _get_state_partitions(spark: SparkSession) -> int:
    """Return the number of state store partitions, a fraction of the shuffle partitions.

    The session setting is sized for raw votes rather than aggregates, and each state partition
    writes its own files in every micro-batch.
    """
    return max(4, get_shuffle_partitions(spark) // 16)


def publish_running_count(
    name: str,
    votes: DataFrame,
    store: Store,
    views: Mapping[str, ViewBuilder],
    interval: str | None,
) -> StreamingQuery:
    """Publish the cumulative vote count and its derived ``views`` after each micro-batch.

    The count is written to ``streamed_count``. It is kept separate from the store's own votes,
    which the stream may overlap, so reports include it only when given ``get_streamed_snapshot``.
    """

    def publish_batch(counts_df: DataFrame) -> None:
        with store.update() as update:
            update.replace(STREAMED_COUNT_TABLE, counts_df)
            for table_name, build_view in views.items():
                update.replace(
                    table_name, build_view(update, update.table(STREAMED_COUNT_TABLE))
                )

    counts_df = tally.sum_votes(tally.as_counts(tally.single_votes(votes)))
    with override_shuffle_partitions(
        votes.sparkSession, _get_state_partitions(votes.sparkSession)
    ):
        return runner.for_each_batch(
            name, counts_df, store, publish_batch, interval, "complete"
        )


def get_streamed_snapshot(store: Store) -> Snapshot:
    """Return a snapshot of the votes streamed so far, to pass to a report instead of a directory."""
    return with_votes_from(store.refresh(), STREAMED_COUNT_TABLE)


def stream_vote_tally(
    votes: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Keep ``streamed_count`` up to date as first and second votes arrive."""
    return publish_running_count("vote_tally", votes, store, {}, interval)


def stream_district_winners(
    votes: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Publish each district's leading candidate to ``district_leaders`` as votes are counted."""

    def build_district_leaders(snapshot: Snapshot, counts_df: DataFrame) -> DataFrame:
        winners_df = contests.get_winners(
            compute_outcomes_from_counts(snapshot, counts_df)
        )
        return winners_df.select(
            *ELECTION_DISTRICT_KEY, "candidate_id", "party_id", "votes", "counted"
        )

    views = {"district_leaders": build_district_leaders}
    return publish_running_count("district_winners", votes, store, views, interval)


def stream_party_seats(
    votes: DataFrame,
    store: Store,
    interval: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> StreamingQuery:
    """Publish the full seat allocation to ``provisional_seats`` after each micro-batch."""

    def build_seat_allocation(snapshot: Snapshot, counts_df: DataFrame) -> DataFrame:
        return seats.party_seats(
            build_worksheet_from_standings(
                snapshot, compute_standings_from_counts(snapshot, counts_df), rules
            )
        )

    views = {"provisional_seats": build_seat_allocation}
    return publish_running_count("party_seats", votes, store, views, interval)
