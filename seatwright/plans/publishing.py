"""Publish the datasets for all result pages."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwright.plans import districts, maps, parliament
from seatwright.plans.counting import write_tallies
from seatwright.rules import STANDARD_RULES, Rules
from seatwright.sources.background import Background
from seatwright.sources.store import StoreSource, Store


def _get_report_builders(
    rules: Rules,
) -> dict[str, Callable[[SparkSession, StoreSource], DataFrame]]:
    return {
        "seat_composition": partial(parliament.seat_composition, rules=rules),
        "national_vote_shares": parliament.national_vote_shares,
        "overhang_report": partial(parliament.overhang_report, rules=rules),
        "district_report": districts.district_report,
        "district_overview": partial(districts.district_overview, rules=rules),
        "closest_races": districts.closest_races,
        "map_first_vote_leader": partial(maps.map_first_vote_leader, rules=rules),
        "map_first_vote_share": maps.map_first_vote_share,
        "map_second_vote_leader": maps.map_second_vote_leader,
        "map_second_vote_share": maps.map_second_vote_share,
        "winner_popularity": maps.winner_popularity,
        "member_directory": partial(parliament.member_directory, rules=rules),
    }


def publish_election_reports(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Tally the votes once and publish every report and map from those tallies.

    Each report is written to a table of the same name, partitioned by election. The tallies and
    all reports are replaced atomically, so readers always see a consistent snapshot and a failed
    run leaves the previous version intact. Returns row counts per report and election.
    """
    report_builders = _get_report_builders(rules)
    store = Store(spark, data_dir).branch(store_dir)
    with store.update() as txn:
        write_tallies(txn)
        with Background(spark) as background:
            futures = {
                name: background.start(builder, spark, txn)
                for name, builder in report_builders.items()
            }
            for name, future in futures.items():
                txn.replace(name, future.result(), by_election=True)

    published_reports = [
        store.table(name).selectExpr(f"'{name}' AS report_name", "election_id")
        for name in report_builders
    ]
    return (
        reduce(DataFrame.unionByName, published_reports)
        .groupBy("report_name", "election_id")
        .agg(F.expr("count(*) AS row_count"))
    )
