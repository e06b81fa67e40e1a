"""Tests that every deterministic plan matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from seatwright.operators import hot_keys, joins
from seatwright.plans import (
    counting,
    counting_sql,
    districts,
    districts_sql,
    filings,
    filings_sql,
    intake,
    intake_sql,
    maintenance,
    maintenance_sql,
    maps,
    maps_sql,
    migration,
    migration_sql,
    parliament,
    parliament_sql,
    publishing,
    publishing_sql,
    roll,
    roll_sql,
    seats,
    seats_sql,
    sheets,
    sheets_sql,
    workflows,
    workflows_sql,
)
from tests.comparing import assert_tables_equal, run_duckdb_query

SQL_BY_QUERY = {
    counting.first_vote_tally: counting_sql.FIRST_VOTE_TALLY_SQL,
    counting.second_vote_tally: counting_sql.SECOND_VOTE_TALLY_SQL,
    counting.district_vote_totals: counting_sql.DISTRICT_VOTE_TOTALS_SQL,
    counting.party_votes: counting_sql.PARTY_VOTES_SQL,
    counting.eligible_voters: counting_sql.ELIGIBLE_VOTERS_SQL,
    counting.turnout: counting_sql.TURNOUT_SQL,
    counting.write_vote_store: counting_sql.WRITE_VOTE_STORE_SQL,
    counting.refresh_tallies: counting_sql.REFRESH_TALLIES_SQL,
    counting.archive_past_elections: counting_sql.ARCHIVE_PAST_ELECTIONS_SQL,
    seats.district_winners: seats_sql.DISTRICT_WINNERS_SQL,
    seats.direct_mandates: seats_sql.DIRECT_MANDATES_SQL,
    seats.qualified_parties: seats_sql.QUALIFIED_PARTIES_SQL,
    seats.state_party_votes: seats_sql.STATE_PARTY_VOTES_SQL,
    seats.quotient_ranking: seats_sql.QUOTIENT_RANKING_SQL,
    seats.proportional_seats: seats_sql.PROPORTIONAL_SEATS_SQL,
    seats.national_divisor: seats_sql.NATIONAL_DIVISOR_SQL,
    seats.party_seats: seats_sql.PARTY_SEATS_SQL,
    seats.majority_seats: seats_sql.MAJORITY_SEATS_SQL,
    seats.state_party_seats: seats_sql.STATE_PARTY_SEATS_SQL,
    seats.remaining_list_candidates: seats_sql.REMAINING_LIST_CANDIDATES_SQL,
    seats.open_list_seats: seats_sql.OPEN_LIST_SEATS_SQL,
    seats.seat_rule_comparison: seats_sql.SEAT_RULE_COMPARISON_SQL,
    parliament.seat_composition: parliament_sql.SEAT_COMPOSITION_SQL,
    parliament.national_vote_shares: parliament_sql.NATIONAL_VOTE_SHARES_SQL,
    parliament.vote_share_history: parliament_sql.VOTE_SHARE_HISTORY_SQL,
    parliament.parties_with_votes: parliament_sql.PARTIES_WITH_VOTES_SQL,
    parliament.result_series_json: parliament_sql.RESULT_SERIES_JSON_SQL,
    parliament.member_directory: parliament_sql.MEMBER_DIRECTORY_SQL,
    parliament.overhang_report: parliament_sql.OVERHANG_REPORT_SQL,
    parliament.election_comparison: parliament_sql.ELECTION_COMPARISON_SQL,
    districts.district_summary: districts_sql.DISTRICT_SUMMARY_SQL,
    districts.district_candidate_results: districts_sql.DISTRICT_CANDIDATE_RESULTS_SQL,
    districts.district_party_results: districts_sql.DISTRICT_PARTY_RESULTS_SQL,
    districts.district_report: districts_sql.DISTRICT_REPORT_SQL,
    districts.raw_district_report: districts_sql.RAW_DISTRICT_REPORT_SQL,
    districts.district_leading_party: districts_sql.DISTRICT_LEADING_PARTY_SQL,
    districts.district_overview: districts_sql.DISTRICT_OVERVIEW_SQL,
    districts.winning_margins: districts_sql.WINNING_MARGINS_SQL,
    districts.losing_margins: districts_sql.LOSING_MARGINS_SQL,
    districts.closest_races: districts_sql.CLOSEST_RACES_SQL,
    maps.map_first_vote_leader: maps_sql.MAP_FIRST_VOTE_LEADER_SQL,
    maps.map_first_vote_share: maps_sql.MAP_FIRST_VOTE_SHARE_SQL,
    maps.map_second_vote_leader: maps_sql.MAP_SECOND_VOTE_LEADER_SQL,
    maps.map_second_vote_share: maps_sql.MAP_SECOND_VOTE_SHARE_SQL,
    maps.winner_popularity: maps_sql.WINNER_POPULARITY_SQL,
    publishing.publish_election_reports: publishing_sql.PUBLISH_ELECTION_REPORTS_SQL,
    sheets.unpivot_results: sheets_sql.UNPIVOT_RESULTS_SQL,
    sheets.audit_result_sheets: sheets_sql.AUDIT_RESULT_SHEETS_SQL,
    sheets.resolve_result_counts: sheets_sql.RESOLVE_RESULT_COUNTS_SQL,
    sheets.split_other_votes: sheets_sql.SPLIT_OTHER_VOTES_SQL,
    sheets.expand_votes: sheets_sql.EXPAND_VOTES_SQL,
    sheets.seats_from_result_sheets: sheets_sql.SEATS_FROM_RESULT_SHEETS_SQL,
    filings.candidate_file_rejects: filings_sql.CANDIDATE_FILE_REJECTS_SQL,
    roll.electorate_changes: roll_sql.ELECTORATE_CHANGES_SQL,
    roll.roll_discrepancies: roll_sql.ROLL_DISCREPANCIES_SQL,
    roll.duplicate_voters: roll_sql.DUPLICATE_VOTERS_SQL,
    roll.duplicate_voter_entries: roll_sql.DUPLICATE_VOTER_ENTRIES_SQL,
    roll.enroll_voters: roll_sql.ENROLL_VOTERS_SQL,
    roll.retire_voters: roll_sql.RETIRE_VOTERS_SQL,
    roll.maintain_voter_roll: roll_sql.MAINTAIN_VOTER_ROLL_SQL,
    roll.verify_voters: roll_sql.VERIFY_VOTERS_SQL,
    roll.mark_voted: roll_sql.MARK_VOTED_SQL,
    roll.build_roll_from_sheets: roll_sql.PLACEHOLDER_ROLL_SQL,
    roll.publish_anonymous_turnout: roll_sql.ANONYMOUS_TURNOUT_SQL,
    sheets.export_result_files: sheets_sql.EXPORTED_CELLS_SQL,
    workflows.keep_attendance_register: roll_sql.ATTENDANCE_SQL,
    intake.ballot_papers: intake_sql.BALLOT_PAPERS_SQL,
    intake.validate_submissions: intake_sql.VALIDATE_SUBMISSIONS_SQL,
    intake.cast_votes: intake_sql.CAST_VOTES_SQL,
    intake.merge_live_votes: intake_sql.MERGE_LIVE_VOTES_SQL,
    intake.unspent_tokens: intake_sql.UNSPENT_TOKENS_SQL,
    intake.reconcile_intake: intake_sql.RECONCILE_INTAKE_SQL,
    intake.election_night_seats: intake_sql.ELECTION_NIGHT_SEATS_SQL,
    workflows.close_polling_day: workflows_sql.CLOSE_POLLING_DAY_SQL,
    maintenance.check_constraints: maintenance_sql.CHECK_CONSTRAINTS_SQL,
    maintenance.audit_stored_votes: maintenance_sql.AUDIT_STORED_VOTES_SQL,
    migration.import_table_dumps: migration_sql.IMPORT_TABLE_DUMPS_SQL,
}


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Yield a future per selected plan. Plans run concurrently, as each leaves most cores idle."""
    selected_tests = [
        test for test in request.session.items if "results" in test.fixturenames
    ]
    plans = dict.fromkeys(test.callspec.params["plan"] for test in selected_tests)
    with ThreadPoolExecutor(4) as pool:
        yield {
            plan: pool.submit(lambda p: p(spark, data_dir).toArrow(), plan)
            for plan in plans
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plan", SQL_BY_QUERY, ids=lambda plan: plan.__name__)
def test_plan_matches_sql(results, data_dir, plan):
    expected = run_duckdb_query(data_dir, SQL_BY_QUERY[plan])
    assert expected.num_rows > 0
    assert_tables_equal(results[plan].result(), expected)


@pytest.mark.parametrize(
    "plan",
    [
        roll.enroll_voters,
        roll.verify_voters,
        roll.mark_voted,
        intake.validate_submissions,
    ],
    ids=lambda plan: plan.__name__,
)
def test_large_input_strategy_matches_sql(spark, awkward_dir, monkeypatch, plan):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(hot_keys, "MIN_PIECE_ROWS", 1)
    assert_tables_equal(
        plan(spark, awkward_dir), run_duckdb_query(awkward_dir, SQL_BY_QUERY[plan])
    )
