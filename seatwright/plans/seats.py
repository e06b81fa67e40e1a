"""Plans for each step of seat allocation from stored votes. See ``operators.seats`` for the method."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from seatwright.operators import contests, members, seats
from seatwright.operators.lookups import filter_by_elections, filter_by_ids
from seatwright.rules import STANDARD_RULES, Rules
from seatwright.schemas import FIRST_VOTE, ELECTION_DISTRICT_KEY
from seatwright.sources.bucketing import BucketSpec
from seatwright.sources.scratch import materialize
from seatwright.sources.store import Snapshot, StoreSource, Update, open_snapshot
from seatwright.sources.votes import (
    get_current_counts,
    is_up_to_date,
    read_tallied_counts,
)

# Both tables are bucketed by election, since all downstream aggregations and rankings are per election.
OUTCOMES = "tallied_outcomes"
LISTS = "sorted_lists"
_ELECTION_BUCKETING = BucketSpec(4, "election_id", ELECTION_DISTRICT_KEY)

# The standard rules, plus variants that each change one disputed rule.
RULE_VARIANTS = {
    "standard": STANDARD_RULES,
    "exact_divisor": Rules(exact_divisor=True),
    "count_zero_seat_mandates": Rules(count_zero_seat_mandates=True),
    "seat_minorities": Rules(seat_minorities=True),
}


def compute_outcomes_from_counts(store: Snapshot, counts: DataFrame) -> DataFrame:
    """Compute district winners and second votes from ``counts`` and the stored nominations."""
    return contests.compute_outcomes(counts, *store.tables("nominations", "districts"))


def _compute_standings_by_election(outcomes: DataFrame) -> DataFrame:
    return contests.party_standings(outcomes.repartition("election_id"))


def compute_standings_from_counts(store: Snapshot, counts: DataFrame) -> DataFrame:
    """Aggregate ``counts`` into second votes and districts won per state and party."""
    return _compute_standings_by_election(compute_outcomes_from_counts(store, counts))


def write_lists(txn: Update) -> None:
    """Write the list nominations sorted in ranking order, unless they are already up to date."""
    if not txn.is_current(LISTS, "nominations"):
        list_nominations = members.filter_list_nominations(txn.table("nominations"))
        txn.replace_bucketed(
            LISTS,
            list_nominations,
            replace(_ELECTION_BUCKETING, order=members.LIST_ORDER),
        )


def write_outcomes(txn: Update) -> None:
    """Rank the tallies once and write the winners and second votes for downstream reports."""
    txn.replace_bucketed(
        OUTCOMES,
        compute_outcomes_from_counts(txn, read_tallied_counts(txn)),
        _ELECTION_BUCKETING,
    )


def has_current_outcomes(store: Snapshot) -> bool:
    """Return whether the outcomes table exists and is up to date."""
    outcomes_are_current = store.is_current(
        OUTCOMES, "first_valid", "nominations", "districts"
    )
    return outcomes_are_current and is_up_to_date(store, "first_valid")


def get_current_outcomes(
    store: Snapshot, election_id: int | None, kind: str | None = None
) -> DataFrame:
    """Return the stored outcomes if up to date, otherwise compute them from the current counts."""
    if has_current_outcomes(store):
        return filter_by_ids(store.table(OUTCOMES), election_id=election_id, kind=kind)
    return compute_outcomes_from_counts(
        store, get_current_counts(store, election_id, kind)
    )


def get_current_list_nominations(store: Snapshot) -> DataFrame:
    """Return the stored list nominations if up to date, otherwise fall back to all nominations."""
    return store.table(
        LISTS if store.is_current(LISTS, "nominations") else "nominations"
    )


def get_current_standings(store: Snapshot, election_id: int | None) -> DataFrame:
    """Return party standings from the current outcomes, partitioned by election."""
    compute_standings = (
        contests.party_standings
        if has_current_outcomes(store)
        else _compute_standings_by_election
    )
    return compute_standings(get_current_outcomes(store, election_id))


def get_winners_and_standings(
    store: Snapshot, *election_ids: int | None
) -> list[DataFrame]:
    """Return district winners and party standings, scanning the votes at most once."""
    outcomes = filter_by_elections(get_current_outcomes(store, None), *election_ids)
    if has_current_outcomes(store):
        return [contests.get_winners(outcomes), contests.party_standings(outcomes)]
    outcomes = materialize(outcomes, "outcomes")
    return [contests.get_winners(outcomes), _compute_standings_by_election(outcomes)]


def build_worksheet_from_standings(
    store: Snapshot, standings: DataFrame, rules: Rules
) -> DataFrame:
    """Build the allocation worksheet for ``standings`` under a single rule set."""
    scenario = seats.expand_scenarios(standings, {"given": rules})
    return seats.build_worksheet(scenario, *store.tables("states", "parties"))


def _load_worksheet(
    spark: SparkSession, data_dir: StoreSource, election_id: int | None, rules: Rules
) -> DataFrame:
    store = open_snapshot(spark, data_dir)
    return build_worksheet_from_standings(
        store, get_current_standings(store, election_id), rules
    )


def district_winners(
    spark: SparkSession, data_dir: StoreSource, election_id: int | None = None
) -> DataFrame:
    """Return each district's first-vote winner. Tied leaders all win and are flagged ``is_tied``."""
    winners = contests.get_winners(
        get_current_outcomes(open_snapshot(spark, data_dir), election_id, FIRST_VOTE)
    )
    return winners.select(
        *ELECTION_DISTRICT_KEY,
        "candidate_id",
        "state_id",
        "party_id",
        "votes",
        "is_tied"
    )


def direct_mandates(
    spark: SparkSession, data_dir: StoreSource, election_id: int | None = None
) -> DataFrame:
    """Count the districts each party won in each state."""
    return contests.count_direct_mandates(
        district_winners(spark, data_dir, election_id)
    )


def qualified_parties(
    spark: SparkSession,
    data_dir: StoreSource,
    election_id: int | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Determine which parties qualify for allocation by vote share, districts won or minority status."""
    return seats.get_qualified_parties(
        _load_worksheet(spark, data_dir, election_id, rules)
    )


def state_party_votes(
    spark: SparkSession,
    data_dir: StoreSource,
    election_id: int | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return second votes per state for the parties that pass the threshold."""
    return seats.get_state_party_votes(
        _load_worksheet(spark, data_dir, election_id, rules)
    )


def quotient_ranking(
    spark: SparkSession,
    data_dir: StoreSource,
    election_id: int | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Rank the quotients used to allocate each state's base seats."""
    return seats.rank_quotients(_load_worksheet(spark, data_dir, election_id, rules))


def proportional_seats(
    spark: SparkSession,
    data_dir: StoreSource,
    election_id: int | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Compute each party's share of the base seats and its guaranteed seats per state."""
    return seats.proportional_seats(
        _load_worksheet(spark, data_dir, election_id, rules)
    )


def national_divisor(
    spark: SparkSession,
    data_dir: StoreSource,
    election_id: int | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Compute each party's minimum seats and the resulting national divisor (votes per seat)."""
    return seats.compute_national_divisor(
        _load_worksheet(spark, data_dir, election_id, rules)
    )


def party_seats(
    spark: SparkSession,
    data_dir: StoreSource,
    election_id: int | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Compute each party's total seats, accounting for the threshold, overhang and levelling seats."""
    return seats.party_seats(_load_worksheet(spark, data_dir, election_id, rules))


def majority_seats(
    spark: SparkSession,
    data_dir: StoreSource,
    election_id: int | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Compute seats with and without the guarantee that a vote majority yields a seat majority."""
    majority_rules = replace(rules, majority_guarantee=True)
    return seats.compute_majority_seats(
        _load_worksheet(spark, data_dir, election_id, majority_rules)
    )


def party_divisors(
    spark: SparkSession,
    data_dir: StoreSource,
    election_id: int | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Compute the divisors that apportion each party's exact national seat total across states."""
    return seats.compute_party_divisors(
        _load_worksheet(spark, data_dir, election_id, rules)
    )


def state_party_seats(
    spark: SparkSession,
    data_dir: StoreSource,
    election_id: int | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Apportion each party's national seats across states, with direct mandates as the lower bound."""
    return seats.compute_state_party_seats(
        _load_worksheet(spark, data_dir, election_id, rules)
    )


def remaining_list_candidates(
    spark: SparkSession, data_dir: StoreSource, election_id: int | None = None
) -> DataFrame:
    """Re-rank each party list after excluding district winners."""
    store = open_snapshot(spark, data_dir)
    nominations = filter_by_ids(
        get_current_list_nominations(store), election_id=election_id
    )
    winners = district_winners(spark, store, election_id)
    return members.rank_remaining_list_candidates(nominations, winners).select(
        "nomination_id",
        "election_id",
        "party_id",
        "list_state_id",
        "candidate_id",
        "list_position",
        "list_rank",
    )


def open_list_seats(
    spark: SparkSession,
    data_dir: StoreSource,
    election_id: int | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Count the seats each state list must fill and those left unfilled for lack of candidates."""
    store = open_snapshot(spark, data_dir)
    winners, standings = get_winners_and_standings(store, election_id)
    state_seats = seats.compute_state_party_seats(
        build_worksheet_from_standings(store, standings, rules)
    )
    remaining_candidates = members.rank_remaining_list_candidates(
        get_current_list_nominations(store), winners
    )
    return members.count_open_list_seats(state_seats, remaining_candidates)


def seat_rule_comparison(
    spark: SparkSession, data_dir: StoreSource, election_id: int | None = None
) -> DataFrame:
    """Compare each party's seats under the standard rules and the three disputed rule variants."""
    store = open_snapshot(spark, data_dir)
    scenarios = seats.expand_scenarios(
        get_current_standings(store, election_id), RULE_VARIANTS
    )
    worksheet = seats.build_worksheet(scenarios, *store.tables("states", "parties"))
    return seats.compare_rules(worksheet, baseline="standard")
