"""Datasets for the district maps."""

from pyspark.sql import DataFrame, SparkSession

from seatwright.operators import maps
from seatwright.operators.lookups import filter_by_ids
from seatwright.plans.districts import load_candidate_races, load_party_races
from seatwright.rules import STANDARD_RULES, Rules
from seatwright.sources.store import StoreSource, open_snapshot
from seatwright.sources.votes import get_current_counts


def map_first_vote_leader(
    spark: SparkSession,
    data_dir: StoreSource,
    election_id: int | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return each district winner's party, first-vote share and color intensity."""
    store = open_snapshot(spark, data_dir)
    races = load_candidate_races(store, election_id)
    return maps.build_first_vote_leader_map(races, store.table("parties"), rules)


def map_first_vote_share(
    spark: SparkSession,
    data_dir: StoreSource,
    election_id: int | None = None,
    party_id: int | None = None,
) -> DataFrame:
    """Return the first-vote share and color intensity for each party's candidates."""
    store = open_snapshot(spark, data_dir)
    parties = filter_by_ids(store.table("parties"), party_id=party_id)
    return maps.build_first_vote_share_map(
        load_candidate_races(store, election_id), parties
    )


def map_second_vote_leader(
    spark: SparkSession, data_dir: StoreSource, election_id: int | None = None
) -> DataFrame:
    """Return each district's leading party by second votes, with its share and color intensity."""
    return maps.build_second_vote_leader_map(
        load_party_races(open_snapshot(spark, data_dir), election_id)
    )


def map_second_vote_share(
    spark: SparkSession,
    data_dir: StoreSource,
    election_id: int | None = None,
    party_id: int | None = None,
) -> DataFrame:
    """Return the second-vote share and color intensity per party and district."""
    races = load_party_races(open_snapshot(spark, data_dir), election_id)
    return maps.build_second_vote_share_map(filter_by_ids(races, party_id=party_id))


def winner_popularity(
    spark: SparkSession, data_dir: StoreSource, election_id: int | None = None
) -> DataFrame:
    """Compute each winner's vote lead over their own party, relative to the average winner's."""
    store = open_snapshot(spark, data_dir)
    tables = store.tables("nominations", "districts", "parties")
    return maps.compute_winner_popularity(
        get_current_counts(store, election_id), *tables
    )
