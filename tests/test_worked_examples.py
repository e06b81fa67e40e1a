"""Tests for reports on a small synthetic election, with hand-calculated expected results.

=========  =====  ============================  ==================
District   State  First votes                   Second votes
=========  =====  ============================  ==================
1          North  Amber 6, Blue 3, 1 invalid    Amber 7, Blue 3
2          North  Amber 2, Blue 4               Amber 3, Blue 3
3          South  Amber 3, unknown candidate 1  Amber 1, Blue 3
=========  =====  ============================  ==================
"""

import pytest

from seatwright.plans import (
    counting,
    districts,
    filings,
    intake,
    maintenance,
    maps,
    parliament,
    roll,
    seats,
    sheets,
)
from tests.comparing import rows
from tests.country import (
    SMALL_COUNTRY,
    polling_timestamp,
    make_nomination,
    voter,
    make_votes,
)

VOTES = [
    *make_votes("first", 1, 1, {11: 6, 12: 3}),
    *make_votes("first", 1, 1, {99: 1}, is_invalid=True),
    *make_votes("first", 1, 2, {21: 2, 22: 4}),
    *make_votes("first", 1, 3, {31: 3, 99: 1}),
    *make_votes("second", 1, 1, {1: 7, 2: 3}),
    *make_votes("second", 1, 2, {1: 3, 2: 3}),
    *make_votes("second", 1, 3, {1: 1, 2: 3}),
]


def make_sheet(sheet_id, election, district, **cells):
    key_fields = {
        "sheet_id": sheet_id,
        "election_id": election,
        "district_id": district,
    }
    return key_fields | {name: str(count) for name, count in cells.items()}


@pytest.fixture
def counted(country):
    return country(votes=VOTES, voters=list(map(voter, range(16))))


def test_tallies_and_mandates(spark, counted):
    district_votes = [
        row[1:] for row in rows(counting.second_vote_tally(spark, counted))
    ]
    assert district_votes == [
        (1, 1, 7),
        (1, 2, 3),
        (2, 1, 3),
        (2, 2, 3),
        (3, 1, 1),
        (3, 2, 3),
    ]
    state_votes = rows(
        seats.state_party_votes(spark, counted), "state_id", "party_id", "votes"
    )
    assert state_votes == [(1, 1, 10), (1, 2, 6), (2, 1, 1), (2, 2, 3)]
    assert rows(seats.direct_mandates(spark, counted)) == [
        (1, 1, 1, 1),
        (1, 1, 2, 1),
        (1, 2, 1, 1),
    ]
    parties = rows(parliament.parties_with_votes(spark, counted))
    assert parties == [(1, 1, "Amber", 1), (1, 2, "Blue", 2)]
    audit_rows = rows(maintenance.audit_stored_votes(spark, counted))
    # No party has a list in the South.
    assert audit_rows == [
        (1, 3, "first", "not_on_ballot", 1),
        (1, 3, "second", "not_on_ballot", 4),
    ]


def test_district_reports_and_maps(spark, counted):
    summary_df = districts.district_summary(spark, counted, 1, 1)
    assert rows(summary_df, "district_name", "last_name", "turnout") == [
        ("One", "Last11", 62.5)
    ]
    leaders_df = districts.district_leading_party(spark, counted)
    assert rows(leaders_df, "district_id", "party_name", "votes", "is_tied") == [
        (1, "Amber", 7, False),
        (2, "Amber", 3, True),
        (2, "Blue", 3, True),
        (3, "Blue", 3, False),
    ]
    margins_df = districts.losing_margins(spark, counted)
    assert rows(margins_df, "candidate_id", "margin") == [(12, -3), (21, -2)]
    amber_shares_df = maps.map_first_vote_share(spark, counted).filter("party_id = 1")
    assert rows(amber_shares_df, "district_id", "share") == [
        (1, 66.7),
        (2, 33.3),
        (3, 75.0),
    ]
    leader_shares = rows(
        maps.map_second_vote_leader(spark, counted), "district_id", "party_id", "share"
    )
    assert leader_shares == [(1, 1, 70.0), (2, 1, 50.0), (2, 2, 50.0), (3, 2, 75.0)]


def test_seat_allocation_steps(spark, counted):
    # Quotients in the North: 20, 12, 6.7, then a tie at 4. South: 6, a tie at 2, then 1.2, 0.86.
    north_ranking_df = seats.quotient_ranking(spark, counted).filter(
        "state_id = 1 AND quotient_rank <= 5"
    )
    assert rows(north_ranking_df, "quotient_rank", "party_id") == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 1),
        (4, 2),
    ]
    # Amber needs 4 seats and Blue 6, so the divisor is 9 / 5.5 = 1.636, or 1.64 when rounded.
    comparison_df = seats.seat_rule_comparison(spark, counted).filter("party_id = 2")
    assert rows(comparison_df, "rule_variant", "seats") == [
        ("count_zero_seat_mandates", 5),
        ("exact_divisor", 6),
        ("seat_minorities", 5),
        ("standard", 5),
    ]
    majority_rows = rows(
        seats.majority_seats(spark, counted), "party_id", "has_majority", "seats"
    )
    assert majority_rows == [(1, True, 7), (2, False, 5)]
    # Only the North has lists, and two of Amber's four candidates won their districts.
    list_seats_df = seats.open_list_seats(spark, counted)
    assert rows(list_seats_df, "state_id", "party_id", "open_seats", "empty_seats") == [
        (1, 1, 5, 3),
        (1, 2, 2, 0),
        (2, 1, 0, 0),
        (2, 2, 2, 2),
    ]


def test_converts_result_sheets_to_votes(spark, country):
    independents = [make_nomination(1, 1, candidate, None) for candidate in (14, 13)]
    data_dir = country(
        nominations=SMALL_COUNTRY["nominations"] + independents,
        result_sheets=[
            make_sheet(
                1, 1, 1, amber_s1=" 01 ", others_s1=3, invalid_s2=1, blue_s2="x"
            ),
            make_sheet(2, 1, 1, amber_s1=1, cyan_s2=1),
            make_sheet(3, 1, 2, others_s1=1),
        ],
    )
    unpivoted_df = sheets.unpivot_results(spark, data_dir)
    assert rows(unpivoted_df, "sheet_id", "party_key", "is_invalid", "votes") == [
        (1, None, True, 1),
        (1, "amber", False, 1),
        (2, "amber", False, 1),
        (2, "cyan", False, 1),
    ]
    resolved_counts = rows(
        sheets.resolve_result_counts(spark, data_dir), "party_key", "choice_id", "votes"
    )
    assert resolved_counts == [("amber", 11, 2), ("cyan", 0, 1)]
    split_counts = rows(
        sheets.split_other_votes(spark, data_dir), "sheet_id", "candidate_id", "votes"
    )
    assert split_counts == [(1, 13, 2), (1, 14, 1), (3, 0, 1)]
    expanded_df = sheets.expand_votes(spark, data_dir).filter("kind = 'first'")
    expected = [(0, 1), (11, 1), (11, 2), (13, 1), (13, 2), (14, 1)]
    assert rows(expanded_df, "choice_id", "vote_no") == expected


def test_audit_flags_invalid_result_sheets(spark, country):
    valid_cells = {
        "voters": 9,
        "voted": 5,
        "valid_s1": 5,
        "amber_s1": 5,
        "invalid_s2": 5,
    }
    result_sheets = [
        make_sheet(1, 1, 1, **valid_cells),
        make_sheet(2, 1, 77, **valid_cells | {"voters": 3}),
        make_sheet(3, 1, 1, **valid_cells | {"valid_s1": 4}),
        make_sheet(4, 1, 1, **valid_cells | {"voters": "1.0", "blue_s2": "-1"}),
    ]
    audit_df = sheets.audit_result_sheets(spark, country(result_sheets=result_sheets))
    assert rows(audit_df, "sheet_id", "problem", "amount") == [
        (2, "over_turnout", 2),
        (2, "unknown_place", 1),
        (3, "first_sum", 1),
        (3, "first_total", -1),
        (4, "malformed_cells", 2),
    ]


def test_falls_back_to_result_sheets_when_votes_are_missing(spark, country):
    result_sheets = [
        make_sheet(1, 1, 1, blue_s2=50),
        make_sheet(2, 2, 1, amber_s2=70, blue_s2=30, cyan_s2=4),
    ]
    data_dir = country(votes=VOTES, result_sheets=result_sheets)
    # The base seats split 4 to 2, with the last awarded on a tie, so the divisor is 20.
    allocation_df = sheets.seats_from_result_sheets(spark, data_dir, 2)
    assert rows(allocation_df, "party_id", "seats", "divisor") == [
        (1, 4, 20.0),
        (2, 2, 20.0),
    ]
    assert rows(parliament.vote_share_history(spark, data_dir, 3)) == [
        (3, 1, "votes", 20, [(1, "Amber", 11, 55.0), (2, "Blue", 9, 45.0)]),
        (3, 2, "sheets", 104, [(1, "Amber", 70, 67.3), (2, "Blue", 30, 28.8)]),
        (3, 3, "none", 0, []),
    ]
    assert rows(parliament.vote_share_history(spark, data_dir, 1), "election_id") == [
        (1,)
    ]


def test_reconciles_voter_roll_with_sheets_and_finds_duplicates(spark, country):
    duplicates = [
        (voter_id, *voter(1, last=last)[1:]) for voter_id, last in ((5, 1), (9, None))
    ]
    data_dir = country(
        voters=[voter(1), voter(2), *duplicates],
        result_sheets=[(1, 1, 1, "3"), (2, 1, 1, "1"), (3, 2, 1, "?"), (4, 3, 1, "2")],
    )
    changes = rows(roll.electorate_changes(spark, data_dir))
    assert changes == [(1, 1, 4, 0, 4, 0), (3, 1, 2, 4, 0, 2)]
    assert rows(roll.roll_discrepancies(spark, data_dir)) == [(3, 1, 2, 3, -1)]
    summary_df = roll.duplicate_voters(spark, data_dir)
    assert rows(summary_df, *summary_df.columns[4:]) == [(3, 2, 1, 9)]
    duplicate_entries = rows(
        roll.duplicate_voter_entries(spark, data_dir), "voter_id", "lowest_voter_id"
    )
    assert duplicate_entries == [(1, 1), (5, 1), (9, 1)]


def test_rejected_candidate_records_report_first_validation_error(spark, country):
    records = [
        ("a", "Good", "Gil", "1970", "2001-09-01", 1),
        ("a", "Aged", "Al", "old", "1999-01-01", 1),
        ("b", "Aged", "Al", "old", "1999-01-01", 1),
        ("a", "Late", "Lu", "1970", "1999-01-01", 1),
    ]
    rejected_df = filings.candidate_file_rejects(spark, country(candidate_file=records))
    expected = [("Aged", "bad_birth_year", 2), ("Late", "unknown_election", 1)]
    assert rows(rejected_df, "last_name", "reason", "copies") == expected


def test_pending_ballots_are_reconciled_and_change_seat_allocation(spark, country):
    data_dir = country(
        votes=make_votes("second", 1, 1, {1: 2}),
        voters=[voter(1)],
        desk_requests=[(1, polling_timestamp(0), "checkin", 1, 1)],
        tokens=[(token, 1, 1) for token in "abcd"],
        submissions=[
            (i, polling_timestamp(i), token, None, 2, True, False)
            for i, token in enumerate("abca")
        ],
    )
    assert rows(intake.reconcile_intake(spark, data_dir)) == [(1, 1, 4, 3, 1, 1, 2)]
    seat_changes_df = intake.election_night_seats(spark, data_dir)
    assert rows(seat_changes_df) == [(1, 1, 2, 2, 5, 2, -3), (1, 2, 0, 3, 0, 3, 3)]
