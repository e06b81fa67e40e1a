"""Tests for the physical plan properties that performance at scale depends on."""

import re
from pathlib import Path

import pytest

from seatwright import Store
from seatwright.operators import joins, tally
from seatwright.operators import roll as roll_operators
from seatwright.plans import (
    counting,
    districts,
    intake,
    maps,
    parliament,
    roll,
    seats,
    sheets,
)
from seatwright.sources.votes import recount
from tests.comparing import assert_tables_equal
from tests.country import polling_timestamp

SINGLE_PASS_REPORTS = [
    counting.turnout,
    seats.party_seats,
    seats.state_party_seats,
    seats.seat_rule_comparison,
    parliament.overhang_report,
    districts.district_report,
    districts.district_overview,
    districts.closest_races,
    maps.winner_popularity,
]


@pytest.fixture(autouse=True)
def unabridged_plans_for_large_inputs(settings, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    settings("spark.sql.maxMetadataStringLength", 2000)


def get_plan_nodes(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def find_table_scans(df, table: str) -> list[str]:
    return [
        node
        for node in get_plan_nodes(df)
        if "FileScan" in node and f"/{table}" in node
    ]


def get_plan_before_first_exchange(df, table: str) -> str:
    """Return the plan nodes above a table's scan, up to and including the nearest exchange."""
    nodes = get_plan_nodes(df)
    (scan,) = find_table_scans(df, table)
    ancestors = []
    depth = re.search(r"\w", scan).start()
    for node in reversed(nodes[: nodes.index(scan)]):
        if re.search(r"\w", node).start() < depth:
            ancestors.append(node)
            depth = re.search(r"\w", node).start()
            if "Exchange" in node:
                break
    return "\n".join(reversed(ancestors))


@pytest.mark.parametrize(
    "report", SINGLE_PASS_REPORTS, ids=lambda report: report.__name__
)
def test_votes_are_scanned_once_and_partially_aggregated_first(
    spark, sample_dir, report
):
    result_df = report(spark, sample_dir)
    first_stage = get_plan_before_first_exchange(result_df, "votes.parquet")
    assert "partial_sum" in first_stage
    assert not re.search("Join|Window|Sort", first_stage)
    assert not re.search(
        "Python|CartesianProduct|NestedLoop", "\n".join(get_plan_nodes(result_df))
    )


def test_scans_push_down_predicates_and_prune_columns(spark, sample_dir):
    (votes_scan,) = find_table_scans(
        counting.party_votes(spark, sample_dir, 4), "votes.parquet"
    )
    assert (
        "EqualTo(kind,second)" in votes_scan and "EqualTo(election_id,4)" in votes_scan
    )
    assert not re.search("vote_id|district_id|candidate_id", votes_scan)
    (voters_scan,) = find_table_scans(
        counting.eligible_voters(spark, sample_dir), "voters.parquet"
    )
    assert (
        "struct<district_id:bigint,first_election:bigint,last_election:bigint>"
        in voters_scan
    )


def test_recount_prunes_election_partitions_and_pushes_down_district_filter(
    spark, sample_dir, store_dir
):
    counting.write_vote_store(spark, sample_dir, store_dir)
    recount_df = districts.raw_district_report(spark, store_dir, 4, 47)
    (votes_scan,), (voters_scan,) = (
        find_table_scans(recount_df, t) for t in ("table_name=first", "voters.parquet")
    )
    assert re.search(r"PartitionFilters: \[election_id#\d+L IN \(3,4\)", votes_scan)
    assert (
        "EqualTo(district_id,47)" in votes_scan
        and "EqualTo(district_id,47)" in voters_scan
    )


def test_reports_use_stored_outcomes_to_avoid_shuffles(spark, sample_dir, store_dir):
    counting.refresh_tallies(spark, sample_dir, store_dir)
    counting.refresh_tallies(spark, sample_dir, store_dir, election_id=4)
    for report in (
        seats.party_seats,
        seats.remaining_list_candidates,
        parliament.member_directory,
        parliament.overhang_report,
        parliament.parties_with_votes,
        districts.district_overview,
    ):
        result_df = report(spark, store_dir)
        assert find_table_scans(result_df, "tallied_outcomes") and not find_table_scans(
            result_df, "first_valid"
        )
        # Only the member directory needs a shuffle, to number the members by name.
        shuffle_count = sum(
            "Exchange hashpartitioning" in node for node in get_plan_nodes(result_df)
        )
        assert shuffle_count == (report is parliament.member_directory)
        assert_tables_equal(result_df, report(spark, sample_dir))
    assert (
        sum(
            "Window" in node
            for node in get_plan_nodes(seats.party_seats(spark, store_dir))
        )
        == 1
    )
    assert not any(
        "rank(" in node
        for node in get_plan_nodes(districts.district_overview(spark, store_dir))
    )


def test_four_vote_tallies_share_one_shuffle_and_one_write(
    spark, sample_dir, store_dir
):
    nodes = get_plan_nodes(
        tally.compute_vote_tallies(recount(Store(spark, sample_dir)))
    )
    assert sum("Exchange" in node for node in nodes) == 1
    assert re.search(r"partial_sum.*Filter.*Expand", " ".join(nodes))
    counting.refresh_tallies(spark, sample_dir, store_dir)
    assert len(list(Path(store_dir).glob("[!_]*/*"))) == 4


@pytest.mark.parametrize("report", [sheets.unpivot_results, sheets.audit_result_sheets])
def test_result_sheets_are_validated_without_shuffle(spark, sample_dir, report):
    assert not any(
        "Exchange hashpartitioning" in node
        for node in get_plan_nodes(report(spark, sample_dir))
    )


@pytest.mark.parametrize(
    ("report", "requests", "lookup"),
    [
        (intake.validate_submissions, "submissions.parquet", "tokens.parquet"),
        (roll.verify_voters, "desk_requests.parquet", "voters.parquet"),
    ],
)
def test_requests_are_deduplicated_and_joined_on_salted_key(
    spark, country, report, requests, lookup
):
    # Simulate key skew: all requests share one synthetic token or voter.
    source_dir = country(
        submissions=[
            (submission_id, polling_timestamp(0), "a") for submission_id in range(5000)
        ],
        desk_requests=[
            (request_id, polling_timestamp(0), "checkin", 1, 7)
            for request_id in range(5000)
        ],
    )
    result_df = report(spark, source_dir)
    assert "HashAggregate" in get_plan_before_first_exchange(result_df, requests)
    assert re.search(
        r"hashpartitioning\(\S+ salt#",
        get_plan_before_first_exchange(result_df, lookup),
    )


def test_enrolments_are_aggregated_before_joining_voter_roll(spark, sample_dir):
    store = Store(spark, sample_dir)
    tables = store.tables("desk_requests", "elections", "districts")
    validated_df = roll_operators.validate_enrolments(*tables)
    accepted_df = roll_operators.get_accepted_enrolments(
        validated_df, store.table("voters")
    )
    assert "partial_min" in get_plan_before_first_exchange(
        accepted_df, "desk_requests.parquet"
    )
    assert "BroadcastExchange" not in get_plan_before_first_exchange(
        accepted_df, "voters.parquet"
    )


def test_retiring_voters_does_not_shuffle_or_broadcast_voter_roll(spark, sample_dir):
    retired_df = roll.retire_voters(spark, sample_dir)
    assert "Exchange" not in get_plan_before_first_exchange(
        retired_df, "voters.parquet"
    )


def test_voter_roll_is_bloom_filtered_before_shuffle(spark, sample_dir):
    statuses_df = roll.verify_voters(spark, sample_dir)
    assert "filter_words" in get_plan_before_first_exchange(
        statuses_df, "voters.parquet"
    )


def test_prefilter_uses_bloom_filter_only_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 3)
    for key_count in (3, 4):
        filtered_df = joins.prefilter_by_keys(
            spark.range(10), spark.range(key_count), "id", key_count
        )
        assert filtered_df.count() == key_count and bool(
            find_table_scans(filtered_df, "bloom-filter")
        ) == (key_count > 3)
