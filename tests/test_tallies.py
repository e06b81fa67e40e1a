"""Tests for storing votes, refreshing tallies and publishing reports."""

import pyarrow.parquet as pq

from seatwright import Rules, Store
from seatwright.plans import counting, districts, publishing
from seatwright.plans.publishing_sql import REPORTS_SQL
from tests.comparing import assert_matches_sql, assert_tables_equal, rows
from tests.country import make_arrow_table, voter, make_votes
from tests.stopping import stopped


def overwrite_vote_log(data_dir, votes):
    pq.write_table(make_arrow_table("votes", votes), f"{data_dir}/votes.parquet")


def test_vote_store_write_is_idempotent_and_supports_recount(
    spark, sample_dir, store_dir
):
    first_result = counting.write_vote_store(spark, sample_dir, store_dir).toArrow()
    assert_tables_equal(
        counting.write_vote_store(spark, sample_dir, store_dir), first_result
    )

    for file in Store(spark, store_dir).table("first_votes").inputFiles():
        assert "/election_id=" in file
        stored_table = pq.ParquetFile(file.removeprefix("file://")).read(
            ["district_id", "choice_id"]
        )
        assert [tuple(row.values()) for row in stored_table.to_pylist()] == rows(
            stored_table
        )
    recounts = (
        districts.raw_district_report(spark, path, 4, 47)
        for path in (store_dir, sample_dir)
    )
    assert_tables_equal(*recounts)


def test_refresh_drops_stale_groups_and_can_target_one_election(
    spark, country, store_dir
):
    counts = {1: {11: 1, 12: 1}, 2: {11: 2}, 3: {11: 3}, None: {11: 4}}
    data_dir = country(
        votes=[v for e in counts for v in make_votes("first", e, 1, counts[e])]
    )
    counting.refresh_tallies(spark, data_dir, store_dir, election_id=1)
    overwrite_vote_log(
        data_dir,
        make_votes("first", 1, 1, {11: 7}) + make_votes("first", 2, 1, {11: 8}),
    )

    def refresh_and_get_totals(election_id):
        tallies_df = counting.refresh_tallies(spark, data_dir, store_dir, election_id)
        return rows(tallies_df, "election_id", "total")

    assert refresh_and_get_totals(1) == [(None, 4), (1, 7), (2, 2), (3, 3)]
    assert refresh_and_get_totals(3) == [(None, 4), (1, 7), (2, 2)]
    with stopped():
        refresh_and_get_totals(None)
    assert refresh_and_get_totals(None) == [(1, 7), (2, 8)]


def test_reports_read_tallies_and_recount_reads_raw_votes(spark, country, store_dir):
    data_dir = country(votes=make_votes("first", 1, 1, {11: 2}), voters=[voter(1)])
    counting.refresh_tallies(spark, data_dir, store_dir)
    overwrite_vote_log(data_dir, make_votes("first", 1, 1, {11: 3}))
    assert rows(districts.district_candidate_results(spark, store_dir), "votes") == [
        (2,)
    ]
    assert rows(districts.raw_district_report(spark, store_dir), "votes") == [(3,)]


def test_published_reports_match_reference_sql_on_raw_votes(
    spark, awkward_dir, store_dir
):
    publishing.publish_election_reports(spark, awkward_dir, store_dir)
    for name, sql in REPORTS_SQL.items():
        report_df = Store(spark, store_dir).table(name)
        assert all("/election_id=" in file for file in report_df.inputFiles())
        assert_matches_sql(report_df, awkward_dir, sql)


def test_published_reports_are_replaced_atomically(spark, country, store_dir):
    def get_published_parties():
        return rows(Store(spark, store_dir).table("national_vote_shares"), "party_name")

    data_dir = country(votes=make_votes("second", 1, 1, {1: 2}))
    publishing.publish_election_reports(spark, data_dir, store_dir)
    overwrite_vote_log(data_dir, make_votes("second", 2, 1, {2: 2}))
    with stopped():
        publishing.publish_election_reports(spark, data_dir, store_dir)
    assert get_published_parties() == [("Amber",)]
    publishing.publish_election_reports(
        spark, data_dir, store_dir, Rules(threshold_percent=101)
    )
    assert get_published_parties() == [("Blue",)]
    assert Store(spark, store_dir).table("seat_composition").isEmpty()
