"""Reports on parliament and national results."""

from pyspark.sql import DataFrame, SparkSession

from seatwright.operators import contests, members, national, seats, tally
from seatwright.operators.fanout import cross_join_small_list
from seatwright.operators.lookups import get_current_and_previous_ids, filter_by_ids
from seatwright.plans.counting import party_votes
from seatwright.plans.seats import (
    get_current_list_nominations,
    get_current_standings,
    has_current_outcomes,
    party_seats,
    proportional_seats,
    get_winners_and_standings,
    build_worksheet_from_standings,
)
from seatwright.plans.sheets import get_sheet_counts
from seatwright.rules import STANDARD_RULES, Rules
from seatwright.sources.store import Snapshot, StoreSource, open_snapshot


def _sum_national_votes(standings: DataFrame) -> DataFrame:
    return tally.sum_party_votes(contests.extract_second_votes(standings))


def _load_party_votes(store: Snapshot, election_id: int | None) -> DataFrame:
    if has_current_outcomes(store):
        return _sum_national_votes(get_current_standings(store, election_id))
    return party_votes(store.spark, store, election_id)


def seat_composition(
    spark: SparkSession,
    data_dir: StoreSource,
    election_id: int | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return each party's name and number of seats in parliament."""
    store = open_snapshot(spark, data_dir)
    allocation = party_seats(spark, store, election_id, rules)
    return national.seat_composition(allocation, store.table("parties"))


def national_vote_shares(
    spark: SparkSession, data_dir: StoreSource, election_id: int | None = None
) -> DataFrame:
    """Return national second-vote shares for the parties displayed in the chart."""
    store = open_snapshot(spark, data_dir)
    return national.national_vote_shares(
        _load_party_votes(store, election_id), store.table("parties")
    )


def vote_share_history(
    spark: SparkSession, data_dir: StoreSource, up_to_election: int | None = None
) -> DataFrame:
    """Return the charted parties' vote shares for all elections through ``up_to_election``.

    By default, returns one history per election, using that election as the cutoff. Elections
    without valid second votes fall back to their result sheets, as indicated by ``source``.
    """
    store = open_snapshot(spark, data_dir)
    elections = store.table("elections").select("election_id")
    vote_sources = _load_party_votes(store, None), tally.sum_party_votes(
        get_sheet_counts(store)
    )
    history = national.build_vote_share_history(
        *vote_sources, elections, store.table("parties")
    )
    if up_to_election is not None:
        # Unlike the filter below, this predicate is pushed down to the scans.
        history = history.filter(history.election_id <= up_to_election)
    cutoffs = filter_by_ids(elections, election_id=up_to_election).toDF(
        "up_to_election"
    )
    history_by_cutoff = cross_join_small_list(history, cutoffs).filter(
        "election_id <= up_to_election"
    )
    return history_by_cutoff.select("up_to_election", *history.columns)


def parties_with_votes(
    spark: SparkSession, data_dir: StoreSource, election_id: int | None = None
) -> DataFrame:
    """List the parties with at least one valid second vote in each election."""
    store = open_snapshot(spark, data_dir)
    return national.get_parties_with_votes(
        _load_party_votes(store, election_id), store.table("parties")
    )


def result_series_json(
    spark: SparkSession,
    data_dir: StoreSource,
    election_id: int | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return each election's seats and vote shares as JSON series for charts."""
    store = open_snapshot(spark, data_dir)
    _, standings = get_winners_and_standings(store, election_id)
    allocation = seats.party_seats(
        build_worksheet_from_standings(store, standings, rules)
    )
    parties = store.table("parties")
    return national.build_result_series_json(
        national.seat_composition(allocation, parties),
        national.national_vote_shares(_sum_national_votes(standings), parties),
    )


def member_directory(
    spark: SparkSession,
    data_dir: StoreSource,
    election_id: int | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """List elected members by name, with their party, state and the district they won, if any."""
    store = open_snapshot(spark, data_dir)
    winners, standings = get_winners_and_standings(store, election_id)
    state_seats = seats.compute_state_party_seats(
        build_worksheet_from_standings(store, standings, rules)
    )
    elected = members.get_elected_members(
        winners, state_seats, get_current_list_nominations(store)
    )
    return members.build_member_directory(
        elected, *store.tables("states", "parties"), rules
    )


def overhang_report(
    spark: SparkSession,
    data_dir: StoreSource,
    election_id: int | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Report where a party's direct mandates exceed its proportional seats in a state."""
    store = open_snapshot(spark, data_dir)
    proportional = proportional_seats(spark, store, election_id, rules)
    return national.build_overhang_report(
        proportional, *store.tables("states", "parties")
    )


def election_comparison(
    spark: SparkSession,
    data_dir: StoreSource,
    election_id: int | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Compare each party's vote share, seats and districts won with the previous election."""
    store = open_snapshot(spark, data_dir)
    winners, standings = get_winners_and_standings(
        store, *get_current_and_previous_ids(election_id)
    )
    return national.compare_elections(
        _sum_national_votes(standings),
        seats.party_seats(build_worksheet_from_standings(store, standings, rules)),
        winners,
        store.table("parties"),
    )
