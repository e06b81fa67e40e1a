"""Tests for report edge cases, using elections small enough to verify by hand."""

import json

import pytest

from seatwright import Rules
from seatwright.operators.lookups import filter_by_ids
from seatwright.plans import counting, districts, intake, maps, parliament, seats
from tests.comparing import assert_tables_equal, rows
from tests.country import SMALL_COUNTRY, make_nomination, voter, make_votes


def test_ties_for_first_and_second_place(spark, country):
    tied_first = make_votes("first", 1, 1, {11: 10, 12: 10, None: 5})
    tied_second = make_votes("first", 1, 2, {21: 10, 22: 5, None: 5})
    led_by_placeholder = make_votes("first", 1, 3, {0: 9, 31: 8})
    source_dir = country(votes=tied_first + tied_second + led_by_placeholder)

    winners = rows(seats.district_winners(spark, source_dir), "candidate_id", "is_tied")
    assert winners == [(11, True), (12, True), (21, False)]
    margins = rows(
        districts.winning_margins(spark, source_dir),
        "candidate_id",
        "runner_up_id",
        "margin",
    )
    assert margins == [(21, None, 5), (21, 22, 5)]
    races = rows(
        districts.closest_races(spark, source_dir),
        "party_name",
        "race_no",
        "outcome",
        "margin",
    )
    assert races == [
        ("Amber", 1, "won", 5),
        ("Amber", 2, "won", 5),
        ("Blue", 1, "lost", 0),
        ("Blue", 2, "lost", -5),
    ]


def test_candidate_with_duplicate_nominations_wins_district_once(spark, country):
    nominations = [
        make_nomination(1, 1, 11, 1, nomination_id=1),
        make_nomination(1, 1, 11, 2, nomination_id=2),
    ]
    source_dir = country(
        nominations=nominations, votes=make_votes("first", 1, 1, {11: 3})
    )
    assert rows(seats.district_winners(spark, source_dir), "party_id", "votes") == [
        (1, 3)
    ]


def test_turnout_handles_no_invalid_votes_and_uses_larger_vote_total(spark, country):
    votes = make_votes("first", 1, 1, {11: 20}) + make_votes("second", 1, 1, {1: 23})
    source_dir = country(
        votes=votes, voters=[voter(n, last=1) for n in range(80)] + [voter(99, first=2)]
    )
    assert rows(counting.turnout(spark, source_dir)) == [(1, 1, 80, 23, 28.8, 1)]


def test_swing_is_null_when_party_skipped_previous_election(spark, country):
    counts = {1: {1: 1, 2: 3}, 2: {2: 4}, 3: {1: 1, 2: 2}}
    source_dir = country(
        votes=[v for e in counts for v in make_votes("second", e, 1, counts[e])]
    )
    swings = rows(
        districts.district_party_results(spark, source_dir),
        "party_id",
        "election_id",
        "swing",
    )
    assert swings == [
        (1, 1, None),
        (1, 3, None),
        (2, 1, None),
        (2, 2, 25.0),
        (2, 3, -33.3),
    ]


def test_independent_winners_are_included_only_when_enabled(spark, country):
    votes = make_votes("first", 1, 1, {19: 5}) + make_votes("second", 1, 1, {2: 5})
    source_dir = country(votes=votes, nominations=[make_nomination(1, 1, 19, None)])
    rules = Rules(include_independents=True)

    for report in (parliament.member_directory, maps.map_first_vote_leader):
        assert rows(report(spark, source_dir)) == []
        assert rows(
            report(spark, source_dir, rules=rules), "candidate_id", "party_name"
        ) == [(19, None)]
    assert rows(districts.district_overview(spark, source_dir), "leading_party") == [
        (None,)
    ]
    assert rows(
        districts.district_overview(spark, source_dir, 1, rules), "leading_party"
    ) == [("Blue",)]


def test_overhang_without_proportional_seat_is_included_only_when_enabled(
    spark, country
):
    votes = make_votes("first", 1, 1, {12: 1}) + make_votes(
        "second", 1, 1, {1: 94, 2: 6}
    )
    source_dir = country(votes=votes)
    assert rows(parliament.overhang_report(spark, source_dir)) == []
    overhang_df = parliament.overhang_report(
        spark, source_dir, rules=Rules(count_zero_seat_mandates=True)
    )
    assert rows(overhang_df, "party_name", "proportional_seats", "overhang") == [
        ("Blue", 0, 1)
    ]


def test_overhang_is_sorted_by_state_name(spark, country):
    votes = [
        v for d in (1, 2, 3, 4) for v in make_votes("first", 1, d, {10 * d + 1: 1})
    ]
    votes += [v for d in (1, 3) for v in make_votes("second", 1, d, {1: 1})]
    source_dir = country(
        votes=votes, states=[(1, "AE", "Ähren", 1), (2, "ZE", "Zeller", 1)]
    )
    overhang_rows = rows(
        parliament.overhang_report(spark, source_dir),
        "sort_order",
        "state_name",
        "overhang",
    )
    assert overhang_rows == [(1, "Zeller", 1), (2, "Ähren", 1)]


def test_popularity_is_zero_at_four_fifths_of_mean_and_null_for_zero_mean(
    spark, country
):
    gaps = {(1, 1): 4, (1, 2): 6, (2, 1): -3, (2, 2): 3}
    votes = []
    for (election, district), gap in gaps.items():
        votes += make_votes("first", election, district, {10 * district + 1: 5 + gap})
        votes += make_votes("second", election, district, {1: 5})
    popularity_df = maps.winner_popularity(spark, country(votes=votes))
    assert rows(popularity_df, "vote_gap", "popularity", "is_popular", "intensity") == [
        (-3, None, None, None),
        (3, None, None, None),
        (4, 0.0, False, 0.0),
        (6, 10.0, True, 1.0),
    ]


def test_result_series_json_round_trips_names_and_numbers(spark, country):
    name = 'Ökorat "Süd" \\'
    parties = [*SMALL_COUNTRY["parties"][:2], (2, name, None, 0)]
    votes = make_votes("second", 1, 1, {1: 57, 2: 23}) + make_votes(
        "second", 2, None, {1: 1}
    )
    first_row, second_row = rows(
        parliament.result_series_json(spark, country(parties=parties, votes=votes))
    )
    assert json.loads(first_row[1]) == [
        {"name": "Amber", "y": 3},
        {"name": name, "y": 1},
    ]
    assert json.loads(first_row[2]) == [[name, 28.8], ["Amber", 71.3]]
    assert second_row == (2, "[]", '[["Amber",100.0]]', 0, 1, 0)


@pytest.mark.parametrize(
    ("report", "ids"),
    [
        (counting.turnout, {"election_id": 4}),
        (seats.party_seats, {"election_id": 4}),
        (seats.remaining_list_candidates, {"election_id": 4}),
        (parliament.member_directory, {"election_id": 4}),
        (parliament.election_comparison, {"election_id": 4}),
        (districts.district_report, {"election_id": 4, "district_id": 47}),
        (districts.district_candidate_results, {"election_id": 5, "district_id": 47}),
        (districts.closest_races, {"election_id": 4, "party_id": 3}),
        (maps.map_second_vote_share, {"party_id": 3}),
        (intake.ballot_papers, {"election_id": 5, "district_id": 47}),
    ],
)
def test_report_with_id_arguments_matches_filtered_full_report(
    spark, sample_dir, report, ids
):
    full_df = spark.createDataFrame(report(spark, sample_dir).toArrow())
    filtered_table = report(spark, sample_dir, **ids).toArrow()
    assert filtered_table.num_rows > 0
    assert_tables_equal(filtered_table, filter_by_ids(full_df, **ids))
