"""Reports on district results and race margins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwright.operators import contests, districts, margins
from seatwright.operators.lookups import (
    get_current_and_previous_ids,
    filter_by_elections,
    filter_by_ids,
)
from seatwright.plans.seats import get_current_outcomes
from seatwright.rules import STANDARD_RULES, Rules
from seatwright.schemas import FIRST_VOTE, ELECTION_DISTRICT_KEY, SECOND_VOTE
from seatwright.sources.store import Snapshot, StoreSource, open_snapshot
from seatwright.sources.votes import (
    get_current_counts,
    get_current_eligible_counts,
    recount,
)


def load_candidate_races(store: Snapshot, *election_ids: int | None) -> DataFrame:
    """Load candidates ranked by first votes per district for the given elections (default: all)."""
    counts = filter_by_elections(
        get_current_counts(store, kind=FIRST_VOTE), *election_ids
    )
    return contests.rank_district_candidates(
        counts, *store.tables("nominations", "districts")
    )


def load_party_races(store: Snapshot, *election_ids: int | None) -> DataFrame:
    """Load parties ranked by second votes per district for the given elections (default: all)."""
    counts = filter_by_elections(
        get_current_counts(store, kind=SECOND_VOTE), *election_ids
    )
    return contests.rank_district_parties(counts, *store.tables("districts", "parties"))


def _load_full_results(
    store: Snapshot, counts: DataFrame, election_id: int | None, district_id: int | None
) -> DataFrame:
    results = districts.compute_full_results(
        filter_by_ids(
            filter_by_elections(counts, *get_current_and_previous_ids(election_id)),
            district_id=district_id,
        ),
        filter_by_ids(get_current_eligible_counts(store), district_id=district_id),
        *store.tables("nominations", "districts", "parties"),
    )
    return filter_by_ids(results, election_id=election_id)


def district_summary(
    spark: SparkSession,
    data_dir: StoreSource,
    election_id: int | None = None,
    district_id: int | None = None,
) -> DataFrame:
    """Return each district's name, winner name and turnout."""
    store = open_snapshot(spark, data_dir)
    return districts.build_summary(
        filter_by_ids(get_current_counts(store, election_id), district_id=district_id),
        filter_by_ids(get_current_eligible_counts(store), district_id=district_id),
        *store.tables("nominations", "districts"),
    )


def district_candidate_results(
    spark: SparkSession,
    data_dir: StoreSource,
    election_id: int | None = None,
    district_id: int | None = None,
) -> DataFrame:
    """Return each candidate's votes, share and swing from the party's previous district result."""
    store = open_snapshot(spark, data_dir)
    races = load_candidate_races(store, *get_current_and_previous_ids(election_id))
    results = districts.compute_candidate_results(races, store.table("parties"))
    return filter_by_ids(results, election_id=election_id, district_id=district_id)


def district_party_results(
    spark: SparkSession,
    data_dir: StoreSource,
    election_id: int | None = None,
    district_id: int | None = None,
) -> DataFrame:
    """Return each party's second votes, share and swing per district."""
    races = load_party_races(
        open_snapshot(spark, data_dir), *get_current_and_previous_ids(election_id)
    )
    return filter_by_ids(
        districts.compute_party_results(races),
        election_id=election_id,
        district_id=district_id,
    )


def district_report(
    spark: SparkSession,
    data_dir: StoreSource,
    election_id: int | None = None,
    district_id: int | None = None,
) -> DataFrame:
    """Return each district's winners, turnout, candidates and parties as one nested record."""
    store = open_snapshot(spark, data_dir)
    results = _load_full_results(
        store, get_current_counts(store), election_id, district_id
    )
    return districts.build_nested_report(results)


def raw_district_report(
    spark: SparkSession,
    data_dir: StoreSource,
    election_id: int | None = None,
    district_id: int | None = None,
) -> DataFrame:
    """Recount one district from its individual votes, bypassing the stored tallies.

    Defaults to the district with the lowest id. The district and election filters are pushed down
    to the scan, so most other data is skipped once ``write_vote_store`` has run.
    """
    store = open_snapshot(spark, data_dir)
    if district_id is None:
        district_id = store.table("districts").agg(F.min("district_id")).first()[0]
    return districts.build_flat_report(
        _load_full_results(store, recount(store), election_id, district_id)
    )


def district_leading_party(
    spark: SparkSession, data_dir: StoreSource, election_id: int | None = None
) -> DataFrame:
    """Return the party with the most second votes in each district, including ties."""
    leaders = load_party_races(open_snapshot(spark, data_dir), election_id).filter(
        "place = 1"
    )
    return leaders.select(
        *ELECTION_DISTRICT_KEY, "party_id", "party_name", "votes", "is_tied"
    )


def district_overview(
    spark: SparkSession,
    data_dir: StoreSource,
    election_id: int | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return each district with its winner's party and the party leading in second votes."""
    store = open_snapshot(spark, data_dir)
    return districts.build_overview(
        get_current_outcomes(store, election_id), store.table("parties"), rules
    )


def winning_margins(
    spark: SparkSession, data_dir: StoreSource, election_id: int | None = None
) -> DataFrame:
    """Return each district winner's lead over the runner-up, excluding ties for first place."""
    return margins.compute_winning_margins(
        load_candidate_races(open_snapshot(spark, data_dir), election_id)
    )


def losing_margins(
    spark: SparkSession, data_dir: StoreSource, election_id: int | None = None
) -> DataFrame:
    """Return each losing candidate's vote margin relative to the district winner."""
    return margins.compute_losing_margins(
        load_candidate_races(open_snapshot(spark, data_dir), election_id)
    )


def closest_races(
    spark: SparkSession,
    data_dir: StoreSource,
    election_id: int | None = None,
    party_id: int | None = None,
    top: int = 10,
) -> DataFrame:
    """Return each party's narrowest wins or, if it has none, its narrowest losses."""
    store = open_snapshot(spark, data_dir)
    parties = filter_by_ids(store.table("parties"), party_id=party_id)
    return margins.find_closest_races(
        load_candidate_races(store, election_id), parties, top
    )
