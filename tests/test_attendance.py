"""Tests for the attendance register and published turnout. All voter data is synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from seatwright import Store
from seatwright.operators import checkins, joins
from seatwright.plans import counting, intake, roll, workflows
from seatwright.rules import STANDARD_RULES
from seatwright.sources.lookup import build_scan_batch
from seatwright.streaming import polling
from seatwright.streaming.runner import read_inbox_stream
from tests.comparing import assert_tables_equal, rows
from tests.country import make_arrow_table, voter, make_votes
from tests.measuring import recorded_tasks
from tests.stopping import stopped
from tests.test_roll import make_checkin_request


@pytest.mark.parametrize(
    "order", ["mark close mark", "close mark", "stream mark close"]
)
def test_register_is_independent_of_job_order(
    spark, country, tmp_path, store_dir, order
):
    requests = [
        make_checkin_request(1, 0, 2, 7),
        make_checkin_request(1, 0, 2, 7),
        make_checkin_request(2, 1, 3, 7),
        make_checkin_request(3, 2, 3, 7),
    ]
    requests += [make_checkin_request(4, 0, 3, 8)]
    voters = [voter(6), voter(7, last_voted=1), voter(8), voter(9, last_voted=77)]
    input_dir = country(voters=voters, desk_requests=requests)
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table("desk_requests", requests), tmp_path / "inbox" / "a.parquet"
    )
    stream_df = read_inbox_stream(spark, tmp_path / "inbox", "desk_requests")
    store = Store(spark, input_dir).branch(store_dir)
    jobs = {
        "mark": lambda: roll.mark_voted(spark, input_dir, store_dir),
        "close": lambda: workflows.close_polling_day(spark, input_dir, store_dir),
        "stream": lambda: polling.stream_checkins(stream_df, store).awaitTermination(),
    }
    for job in order.split():
        jobs[job]()
        assert rows(roll.attendance_register(spark, store_dir)) == [
            (1, 7, 1, "roll", 3),
            (2, 7, 1, "checkin", 3),
            (3, 7, 1, "checkin", 3),
            (3, 8, 1, "checkin", 3),
            (77, 9, 1, "roll", 77),
        ]
        assert rows(store.refresh().table("refused_checkins"), "request_id") == [(3,)]
    assert rows(intake.reconcile_intake(spark, store_dir), "admitted") == [(1,), (2,)]


def test_marking_voters_first_does_not_change_closing_totals(
    spark, awkward_dir, store_dir
):
    with stopped(after_publishing=True):
        roll.mark_voted(spark, awkward_dir, store_dir)
    closing_reports = (
        workflows.close_polling_day(spark, awkward_dir, s) for s in (store_dir, None)
    )
    assert_tables_equal(*closing_reports)
    assert_tables_equal(
        *(intake.reconcile_intake(spark, path) for path in (store_dir, awkward_dir))
    )


def test_large_checkin_batch_does_not_shuffle_entire_roll(
    spark, country, monkeypatch, store_dir
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    voters = [voter(n, last_voted=1 if n % 3 else None) for n in range(20_000)]
    input_dir = country(
        voters=voters,
        desk_requests=[make_checkin_request(n, 0, 2, n) for n in range(200)],
    )
    with recorded_tasks(spark) as tasks:
        register = rows(workflows.keep_attendance_register(spark, input_dir, store_dir))
    expected = [(1, n, 1, "roll", 2 if n < 200 else 1) for n in range(20_000) if n % 3]
    assert register == expected + [(2, n, 1, "checkin", 2) for n in range(200)]
    expected_voters = [(*row[:-1], 2) for row in voters[:200]] + voters[200:]
    assert (
        rows(Store(spark, store_dir).table("voters").drop("change_type"))
        == expected_voters
    )
    assert sum(task.rows_shuffled for task in tasks) < len(voters) / 2


@pytest.mark.parametrize("rewrite_roll", [False, True])
def test_checkins_between_merges_are_applied_to_roll(
    spark, country, store_dir, rewrite_roll
):
    input_dir = country(
        voters=list(map(voter, (7, 8, 9))),
        desk_requests=[make_checkin_request(1, 0, 2, 7)],
    )
    roll.mark_voted(spark, input_dir, store_dir)
    store = Store(spark, store_dir)
    late_input_dir = country(desk_requests=[make_checkin_request(2, 1, 2, 8)])
    with store.update() as update:
        requests = checkins.filter_checkin_requests(
            Store(spark, late_input_dir).table("desk_requests")
        )
        roll.admit_voters(update, build_scan_batch(update, requests), STANDARD_RULES)
    if rewrite_roll:
        with store.update() as update:
            update.replace("voters", update.table("voters"))
    assert rows(roll.mark_voted(spark, input_dir, store_dir), "last_voted") == [
        (None,),
        (2,),
        (2,),
    ]
    marked_df = roll.mark_voted(
        spark, country(desk_requests=[make_checkin_request(3, 2, 3, 9)]), store_dir
    )
    assert rows(marked_df, "last_voted", "was_updated") == [
        (2, False),
        (2, False),
        (3, True),
    ]


def test_placeholders_are_marked_and_retired_in_order(spark, country, store_dir):
    sheet_values = [
        (1, 1, "4", "3"),
        (2, 1, "5", "2"),
        (3, 1, "4", "4"),
        (3, 1, "x", "9"),
    ]
    sheet_values += [(2, 2, " 2 ", None)]
    result_sheets = [(sheet_id, *sheet) for sheet_id, sheet in enumerate(sheet_values)]
    input_dir = country(
        result_sheets=result_sheets, votes=make_votes("first", 2, 1, {11: 2})
    )
    columns = "district_id", "voter_no", "first_election", "last_election", "last_voted"
    expected = [
        (1, 1, 1, 2, 2),
        (1, 2, 1, None, 2),
        (1, 3, 1, None, 1),
        (1, 4, 1, None, None),
    ]
    expected += [(1, 5, 2, None, None), (2, 1, 2, None, None), (2, 2, 2, None, None)]
    with stopped(after_publishing=True):
        roll.build_roll_from_sheets(spark, input_dir, store_dir)
    assert (
        rows(roll.build_roll_from_sheets(spark, input_dir, store_dir), *columns)
        == expected
    )
    assert rows(counting.turnout(spark, store_dir), "eligible", "turnout") == [
        (5, 40.0)
    ]

    assert (
        rows(roll.build_roll_from_sheets(spark, input_dir, store_dir, 1), *columns)
        == expected[:5]
    )
    stored_df = Store(spark, store_dir).table("voters")
    assert (
        rows(stored_df, *columns) == expected
        and len(set(rows(stored_df, "voter_id"))) == 7
    )


def test_placeholders_never_replace_voters_who_have_checked_in(
    spark, country, store_dir
):
    input_dir = country(
        voters=[voter(7)], desk_requests=[make_checkin_request(1, 0, 2, 7)]
    )
    roll.mark_voted(spark, input_dir, store_dir)
    with pytest.raises(ValueError, match="checked in"):
        roll.build_roll_from_sheets(spark, input_dir, store_dir)


def test_small_groups_are_rolled_up_or_suppressed(spark, country, store_dir):
    demographics = [
        (1, "f", 1970),
        (1, "f", 1979),
        (1, "m", 1970),
        (2, "m", 1971),
        (2, "f", 1970),
    ]
    demographics += [
        (99, "f", 1975),
        (3, "F", 1970),
        (3, "f", 1980),
        (99, "x", 1950),
        (99, "x", 1950),
    ]
    voters = [
        (
            voter_id,
            "A",
            "B",
            date(year, 1, 1),
            "C",
            gender,
            district,
            1,
            None,
            2 if voter_id else 88,
        )
        for voter_id, (district, gender, year) in enumerate(demographics)
    ]
    input_dir = country(voters=voters)
    assert rows(
        roll.publish_anonymous_turnout(spark, input_dir, store_dir, min_group=2)
    ) == [
        (2, "district", 1, 1, "f", 1970, 2, 1, 50.0),
        (2, "nation", None, None, "f", 1970, 2, 2, 100.0),
        (2, "nation", None, None, "x", 1950, 2, 2, 100.0),
        (2, "rest", None, None, None, None, 2, 2, 100.0),
        (2, "state", 1, None, "m", 1970, 2, 2, 100.0),
    ]
    assert (
        rows(roll.publish_anonymous_turnout(spark, input_dir, store_dir, min_group=11))
        == []
    )
    assert Store(spark, store_dir).table("anonymous_turnout").isEmpty()
    assert (
        rows(roll.publish_anonymous_turnout(spark, country(voters=[voter(1)]), None, 1))
        == []
    )
