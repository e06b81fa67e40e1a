"""Tests for voter enrolment, retirement and check-in. All personal data is synthetic."""

from datetime import date

import pytest

from seatwright import Rules, Store
from seatwright.operators.checkins import filter_checkin_requests
from seatwright.operators.roll import VOTER_COLUMNS
from seatwright.plans import counting, roll
from seatwright.sources.lookup import build_scan_batch
from tests.comparing import rows
from tests.country import polling_timestamp, voter
from tests.stopping import stopped

PERSON = {
    "first_name": "New",
    "last_name": "Comer",
    "birth_date": date(2000, 1, 1),
    "address": "2 Test Lane",
    "gender": "x",
}


def make_checkin_request(request_id, minute, election_id, voter_id):
    return (request_id, polling_timestamp(minute), "checkin", election_id, voter_id)


def make_enrollment_request(request_id, minute, voter_id, district=1, person=PERSON):
    return (
        request_id,
        polling_timestamp(minute),
        "enroll",
        2,
        voter_id,
        district,
        None,
        person,
    )


@pytest.fixture
def shrinking(country):
    """Build a dataset where district 1 loses two voters after election 1 and one person enrols."""
    return country(
        voters=[
            voter(1),
            voter(2, last_voted=2),
            *(voter(n, last_voted=1) for n in (5, 4, 3)),
        ],
        result_sheets=[(1, 1, 1, "5"), (2, 2, 1, "3")],
        desk_requests=[
            make_enrollment_request(1, 5, 9, district=2),
            make_enrollment_request(2, 1, 9),
            make_enrollment_request(3, 0, 9, person=PERSON | {"gender": None}),
            make_enrollment_request(4, 0, 1),
            make_enrollment_request(5, 0, 8, district=77),
            make_checkin_request(6, 0, 2, 1),
        ],
    )


def test_maintenance_retires_lowest_ids_and_deduplicates_enrolments(
    spark, shrinking, store_dir
):
    updated_roll_df = roll.maintain_voter_roll(spark, shrinking, store_dir)
    assert rows(
        updated_roll_df, "voter_id", "district_id", "last_election", "change_type"
    ) == [
        (1, 1, None, "kept"),
        (2, 1, None, "kept"),
        (3, 1, 1, "retired"),
        (4, 1, 1, "retired"),
        (5, 1, None, "kept"),
        (9, 1, None, "enrolled"),
    ]
    store = Store(spark, store_dir)
    assert rows(store.table("eligible")) == [(1, 1, 5), (2, 1, 4), (3, 1, 4)]
    assert rows(store.table("refused_enrolments"), "request_id", "reason") == [
        (1, "already_enrolled"),
        (3, "incomplete_person"),
        (4, "already_enrolled"),
        (5, "unknown_district"),
    ]


@pytest.mark.parametrize(
    "job",
    [roll.enroll_voters, roll.retire_voters, roll.maintain_voter_roll, roll.mark_voted],
)
def test_voter_roll_jobs_are_atomic_and_idempotent(spark, shrinking, store_dir, job):
    def read_voter_roll():
        return rows(
            Store(spark, shrinking).branch(store_dir).table("voters"), *VOTER_COLUMNS
        )

    before = read_voter_roll()
    with stopped():
        job(spark, shrinking, store_dir)
    assert read_voter_roll() == before

    job(spark, shrinking, store_dir)
    after = read_voter_roll()
    job(spark, shrinking, store_dir)
    assert read_voter_roll() == after != before


def test_eligible_voters_reflect_enrolments_since_last_refresh(
    spark, shrinking, store_dir
):
    counting.refresh_tallies(spark, shrinking, store_dir)
    roll.enroll_voters(spark, shrinking, store_dir)
    assert rows(counting.eligible_voters(spark, store_dir, 2)) == [(2, 1, 6)]


def test_admission_blocks_checkin_for_same_and_earlier_elections(spark, country):
    checkins = [(4, 0, 2), (3, 1, 1), (2, 2, 2), (1, 3, 3), (1, 3, 3), (5, 0, 9)]
    source_dir = country(
        voters=[voter(7)],
        desk_requests=[make_checkin_request(*checkin, 7) for checkin in checkins],
    )
    assert rows(roll.verify_voters(spark, source_dir), "request_id", "status") == [
        (1, "admitted"),
        (2, "already_voted"),
        (3, "already_voted"),
        (4, "admitted"),
        (5, "unknown_election"),
    ]


def test_last_election_bound_is_exclusive_unless_configured_inclusive(spark, country):
    source_dir = country(
        voters=[voter(7, last=2)], desk_requests=[make_checkin_request(1, 0, 2, 7)]
    )
    inclusive_rules = Rules(inclusive_last_election=True)
    assert rows(roll.verify_voters(spark, source_dir), "status") == [("not_eligible",)]
    assert rows(roll.verify_voters(spark, source_dir, inclusive_rules), "status") == [
        ("admitted",)
    ]
    assert rows(
        roll.mark_voted(spark, source_dir, rules=inclusive_rules), "last_voted"
    ) == [(2,)]


def test_refused_enrolments_accumulate_across_batches_without_duplicates(
    spark, country, store_dir
):
    first_batch_dir = country(
        desk_requests=[
            make_enrollment_request(1, 0, 9),
            make_enrollment_request(2, 0, 8, district=77),
        ]
    )
    for source_dir in (
        first_batch_dir,
        country(desk_requests=[make_enrollment_request(3, 0, 9)]),
        first_batch_dir,
    ):
        roll.enroll_voters(spark, source_dir, store_dir)
    refused_rows = rows(
        Store(spark, store_dir).table("refused_enrolments"), "request_id", "reason"
    )
    assert refused_rows == [(2, "unknown_district"), (3, "already_enrolled")]


def test_checkin_statuses_match_recorded_admissions(spark, country, store_dir):
    checkins = [
        make_checkin_request(1, 0, 2, 7),
        make_checkin_request(2, 5, 2, 7),
        make_checkin_request(3, 5, 9, 7),
    ]
    source_dir = country(voters=[voter(7)], desk_requests=checkins)
    with Store(spark, source_dir).branch(store_dir).update() as update:
        first_batch_df = filter_checkin_requests(update.table("desk_requests")).filter(
            "request_id > 1"
        )
        roll.admit_voters(update, build_scan_batch(update, first_batch_df), Rules())
    assert rows(
        roll.verify_voters(spark, store_dir), "request_id", "district_id", "status"
    ) == [
        (1, 1, "already_voted"),
        (2, 1, "admitted"),
        (3, 1, "unknown_election"),
    ]
