"""Tests for seat allocation against worked examples and a seat-by-seat reference using exact fractions."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from seatwright import Rules
from seatwright.operators import seats
from seatwright.plans import seats as plans
from seatwright.plans.seats_sql import PARTY_DIVISOR_BOUNDS_SQL
from tests.comparing import assert_matches_sql, rows

HALF = Fraction(1, 2)
MINORITY_PARTY_ID = 6


def make_worksheet(spark, elections, base_seats, rules=Rules()):
    """Build a worksheet from ``elections``: {election: {(state, party): (votes, districts won)}}."""
    standings_df = spark.createDataFrame(
        [
            (e, *key, *value)
            for e, standings in elections.items()
            for key, value in standings.items()
        ],
        "election_id long, state_id long, party_id long, votes long, mandates long",
    )
    states_df = spark.createDataFrame(
        base_seats.items(), "state_id long, base_seats int"
    )
    parties_df = spark.createDataFrame(
        [(MINORITY_PARTY_ID, True)], "party_id long, is_minority boolean"
    )
    return seats.build_worksheet(
        seats.expand_scenarios(standings_df, {"test": rules}), states_df, parties_df
    )


def round_half_up(value: Fraction) -> int:
    return math.floor(value + HALF)


def reference_national_seats(standings, base_seats, rules):
    party_votes, districts_won = Counter(), Counter()
    for (_, party), (votes, mandates) in standings.items():
        party_votes[party] += votes
        districts_won[party] += mandates
    parties = [
        party for party in party_votes if party is not None and party_votes[party] > 0
    ]
    qualified_parties = [
        party
        for party in parties
        if 100 * party_votes[party] >= rules.threshold_percent * party_votes.total()
        or districts_won[party] >= rules.threshold_mandates
        or (party == MINORITY_PARTY_ID and rules.seat_minorities)
    ]
    qualified_standings = {
        key: value
        for key, value in standings.items()
        if key[1] in qualified_parties and key[0]
    }

    minimum_seats = Counter()
    for (state, party), (votes, mandates) in qualified_standings.items():
        seat_numbers = range(1, base_seats.get(state, 0) + 1)
        state_votes = [
            v for (s, _), (v, _) in qualified_standings.items() if s == state
        ]
        quotients = [v / (k - HALF) for v in state_votes for k in seat_numbers]
        proportional_seats = sum(
            sum(q > votes / (k - HALF) for q in quotients) < len(seat_numbers)
            for k in seat_numbers
        )
        proportional_seats = proportional_seats if votes else 0
        if proportional_seats or rules.count_zero_seat_mandates:
            minimum_seats[party] += max(proportional_seats, mandates)

    divisor = min(
        (party_votes[p] / (m - HALF) for p, m in minimum_seats.items() if m), default=0
    )
    divisor = (
        divisor if rules.exact_divisor else Fraction(round_half_up(100 * divisor), 100)
    )
    seated_parties = [
        party
        for party in parties
        if divisor and party in [*qualified_parties, MINORITY_PARTY_ID]
    ]
    national_seats = {
        party: round_half_up(party_votes[party] / divisor) for party in seated_parties
    }
    qualified_votes = sum(votes for votes, _ in qualified_standings.values())
    for party in seated_parties:
        if rules.majority_guarantee and 2 * party_votes[party] > qualified_votes:
            national_seats[party] = max(
                national_seats[party],
                round_half_up(qualified_votes / (2 * divisor)) + 1,
            )
    return national_seats, qualified_standings


def reference_state_seats(national_seats, qualified_standings):
    result = {}
    for party, total_seats in national_seats.items():
        party_standings = {
            state: value
            for (state, p), value in qualified_standings.items()
            if p == party and value[0]
        }
        allocated = {
            state: party_standings[state][1] for state in sorted(party_standings)
        }
        while allocated and sum(allocated.values()) < total_seats:
            allocated[
                max(
                    allocated,
                    key=lambda state: party_standings[state][0]
                    / (allocated[state] + HALF),
                )
            ] += 1
        result |= {
            (state, party): seat_count for state, seat_count in allocated.items()
        }
    return result


def generate_random_elections(count):
    rng = random.Random(5)
    elections = {}
    for election in range(count):
        scale, jitter = rng.choice([(1, 0), (50, 9), (10**12, 0), (10**12, 2)])
        weights = {party: rng.choice([1, 6, 6, 40]) for party in [None, *range(1, 7)]}
        elections[election] = {
            (state, party): (
                rng.randint(0, weight) * (scale + rng.randint(0, jitter)),
                rng.choice([0, 0, 0, 1, 4]) if state else 0,
            )
            for state in (1, 2, 3, 9, None)
            for party, weight in weights.items()
        }
    return elections


@pytest.mark.parametrize(
    "rules",
    [
        Rules(),
        Rules(exact_divisor=True, majority_guarantee=True),
        Rules(count_zero_seat_mandates=True),
        Rules(seat_minorities=True, threshold_percent=12, threshold_mandates=6),
    ],
)
def test_allocation_matches_reference_implementation(spark, rules):
    elections = generate_random_elections(120)
    base_seats = {1: 9, 2: 4, 3: 1}
    expected_national, expected_by_state = [], []
    for election, standings in elections.items():
        national_seats, qualified_standings = reference_national_seats(
            standings, base_seats, rules
        )
        expected_national += [(election, *item) for item in national_seats.items()]
        expected_by_state += [
            (election, *key, n)
            for key, n in reference_state_seats(
                national_seats, qualified_standings
            ).items()
        ]

    worksheet = make_worksheet(spark, elections, base_seats, rules)
    assert rows(
        seats.party_seats(worksheet), "election_id", "party_id", "seats"
    ) == sorted(expected_national)
    columns = ["election_id", "state_id", "party_id", "seats"]
    assert rows(seats.compute_state_party_seats(worksheet), *columns) == sorted(
        expected_by_state
    )


def test_worked_example_with_overhang(spark):
    standings = {
        (1, 1): (400, 3),
        (2, 1): (300, 0),
        (1, 2): (350, 0),
        (2, 2): (520, 2),
        (1, 3): (210, 0),
        (2, 3): (150, 0),
        (1, 4): (40, 0),
        (2, 4): (30, 0),
    }
    worksheet = make_worksheet(spark, {1: standings}, {1: 5, 2: 5})
    divisor_rows = rows(
        seats.compute_national_divisor(worksheet),
        "party_id",
        "minimum_seats",
        "sets_divisor",
    )
    assert divisor_rows == [(1, 4, False), (2, 5, True), (3, 2, False)]
    national_seats = rows(seats.party_seats(worksheet), "party_id", "seats", "divisor")
    assert national_seats == [(1, 4, 193.33), (2, 5, 193.33), (3, 2, 193.33)]
    state_seats = rows(
        seats.compute_state_party_seats(worksheet), "party_id", "state_id", "seats"
    )
    assert state_seats == [
        (1, 1, 3),
        (1, 2, 1),
        (2, 1, 2),
        (2, 2, 3),
        (3, 1, 1),
        (3, 2, 1),
    ]


def test_party_qualification_criteria(spark):
    standings = {
        (1, 1): (890, 0),
        (1, 2): (50, 0),
        (1, 3): (49, 2),
        (1, 4): (10, 3),
        (1, 5): (0, 3),
    }
    worksheet = make_worksheet(
        spark, {1: standings | {(1, MINORITY_PARTY_ID): (1, 0)}}, {1: 20}
    )
    qualified_df = seats.get_qualified_parties(worksheet).filter("is_qualified")
    assert rows(qualified_df, "party_id") == [
        (1,),
        (2,),
        (4,),
        (5,),
        (MINORITY_PARTY_ID,),
    ]
    assert rows(seats.party_seats(worksheet), "party_id") == [
        (1,),
        (2,),
        (4,),
        (MINORITY_PARTY_ID,),
    ]


def test_party_setting_divisor_loses_seat_when_divisor_rounds_up(spark):
    for rules, expected in [(Rules(), 1), (Rules(exact_divisor=True), 2)]:
        worksheet = make_worksheet(spark, {1: {(1, 1): (1000, 0)}}, {1: 2}, rules)
        assert rows(seats.party_seats(worksheet), "seats") == [(expected,)]


def test_allocates_billions_of_seats_without_enumerating_them(spark):
    standings = {(1, 1): (3 * 10**10, 0), (2, 1): (10**10, 0), (3, 2): (9, 3)}
    worksheet = make_worksheet(spark, {1: standings}, {1: 5, 2: 5, 3: 5})
    state_seats = rows(seats.compute_state_party_seats(worksheet), "state_id", "seats")
    assert state_seats == [(1, 15 * 10**9), (2, 5 * 10**9), (3, 5)]


def test_party_divisors_reproduce_state_seats(spark, data_dir):
    divisors_df = plans.party_divisors(spark, data_dir)
    assert_matches_sql(divisors_df.drop("divisor"), data_dir, PARTY_DIVISOR_BOUNDS_SQL)

    divisor_lookup = {
        (e, p): d
        for e, p, d in rows(divisors_df, "election_id", "party_id", "divisor")
        if d
    }
    assert divisor_lookup
    for row in plans.state_party_seats(spark, data_dir).collect():
        if divisor := divisor_lookup.get((row.election_id, row.party_id)):
            assert row.seats == max(
                row.mandates, round_half_up(row.votes / Fraction(divisor))
            )
