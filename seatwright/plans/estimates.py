"""Early estimates, available before the full count is complete."""

from pyspark.sql import DataFrame, SparkSession

from seatwright.operators import checkins, estimates
from seatwright.operators.lookups import (
    get_current_and_previous_ids,
    filter_by_elections,
)
from seatwright.schemas import SECOND_VOTE
from seatwright.sources.scratch import materialize
from seatwright.sources.store import StoreSource, open_snapshot
from seatwright.sources.votes import get_current_counts, read_individual_votes


def quick_count_shares(
    spark: SparkSession, data_dir: StoreSource, sample_size: int = 20_000, seed: int = 0
) -> DataFrame:
    """Estimate national vote shares from a random sample of each election's second votes.

    At the default sample size, the standard error of a share is at most 0.35 percentage points.
    """
    store = open_snapshot(spark, data_dir)
    second_votes = read_individual_votes(store, SECOND_VOTE)
    return estimates.estimate_vote_shares(
        second_votes, store.table("parties"), sample_size, seed
    )


def approx_checkin_voters(spark: SparkSession, data_dir: StoreSource) -> DataFrame:
    """Estimate, by hour, how many distinct voters have attempted check-in, admitted or not."""
    requests = open_snapshot(spark, data_dir).table("desk_requests")
    return estimates.estimate_voters_by_hour(checkins.filter_checkin_requests(requests))


def project_uncounted_districts(
    spark: SparkSession, data_dir: StoreSource, election_id: int
) -> DataFrame:
    """Project party shares in uncounted districts from counted ones and the previous election."""
    store = open_snapshot(spark, data_dir)
    counts = filter_by_elections(
        get_current_counts(store, kind=SECOND_VOTE),
        *get_current_and_previous_ids(election_id),
    )
    shares = estimates.compute_district_shares(
        counts, *store.tables("districts", "parties")
    )
    return estimates.project_shares(materialize(shares, "district-shares"), election_id)
