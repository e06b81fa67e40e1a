"""Tests for vote consistency across jobs that share a store. Tokens and results are synthetic."""

import pyarrow.parquet as pq
import pytest

from seatwright import Store
from seatwright.plans import (
    counting,
    estimates,
    intake,
    maintenance,
    seats,
    sheets,
    workflows,
)
from seatwright.sources import votes
from seatwright.streaming import results
from seatwright.streaming.runner import read_inbox_stream
from tests.comparing import rows
from tests.country import make_arrow_table, polling_timestamp, voter, make_votes
from tests.stopping import stopped
from tests.test_loading import SHEET_HEADER, write_input_file


@pytest.fixture
def data(country):
    """Create votes for candidate 11: two in election 1, and five plus one pending in election 2."""
    return country(
        votes=make_votes("first", 1, 1, {11: 2}) + make_votes("first", 2, 1, {11: 5}),
        voters=list(map(voter, range(8))),
        tokens=[("a", 2, 1), ("b", 2, 1)],
        submissions=[
            (1, polling_timestamp(0), "a", 11, 1, False, False),
            (2, polling_timestamp(0), "forged"),
        ],
        desk_requests=[
            (1, polling_timestamp(0), "checkin", 2, 7),
            (2, polling_timestamp(1), "checkin", 2, 7),
        ],
    )


@pytest.mark.parametrize(
    "steps",
    [
        "refresh:2,5 cast:2,6 refresh_first:2,6 layout:2,6 stream:2,6 archive:2,6 load:30,41",
        "stream:2,5 load:30,40 layout:30,40 merge:30,41 archive:30,41 refresh:30,41 layout:30,41",
    ],
)
def test_votes_are_counted_exactly_once_after_each_step(
    spark, data, tmp_path, store_dir, steps
):
    for election, count in ((1, 30), (2, 40)):
        csv_path = tmp_path / "results" / f"election_id={election}" / "a.csv"
        write_input_file(csv_path, f"{SHEET_HEADER},amber_s1", f"1,,,,,,,{count}")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    pq.write_table(
        make_arrow_table("votes", make_votes("first", 2, 1, {11: 9})),
        inbox / "a.parquet",
    )
    jobs = {
        "load": lambda: sheets.load_result_sheets(
            spark, data, tmp_path / "results", store_dir
        ),
        "layout": lambda: counting.write_vote_store(spark, data, store_dir),
        "cast": lambda: intake.cast_votes(spark, data, store_dir),
        "merge": lambda: intake.merge_live_votes(spark, data, store_dir),
        "refresh": lambda: counting.refresh_tallies(spark, data, store_dir),
        "refresh_first": lambda: counting.refresh_tallies(
            spark, data, store_dir, election_id=1
        ),
        "archive": lambda: counting.archive_past_elections(spark, data, store_dir),
        "stream": lambda: results.stream_vote_tally(
            read_inbox_stream(spark, inbox, "votes"),
            Store(spark, data).branch(store_dir),
        ).awaitTermination(),
    }
    for step in steps.split():
        job_name, totals = step.split(":")
        jobs[job_name]()
        expected = list(enumerate(map(int, totals.split(",")), start=1))
        for report in (counting.first_vote_tally, seats.district_winners):
            assert (
                rows(report(spark, store_dir), "election_id", "votes") == expected
            ), step


def test_archiving_is_idempotent_and_leaves_later_votes_unaggregated(
    spark, country, store_dir
):
    data_dir = country(
        votes=[
            v for e in (None, 0, 1, 2, 9) for v in make_votes("second", e, 1, {1: 2})
        ]
    )
    expected = [(None, 0, 2), (0, 2, 0), (1, 2, 0), (2, 0, 2), (9, 0, 2)]
    with stopped():
        counting.archive_past_elections(spark, data_dir, store_dir)
    for _ in range(2):
        result_df = counting.archive_past_elections(spark, data_dir, store_dir)
        assert (
            rows(result_df, "election_id", "archived_votes", "single_votes") == expected
        )
    assert votes.read_bulk_votes(Store(spark, store_dir)).count() == 6
    for report in (estimates.quick_count_shares, maintenance.audit_stored_votes):
        assert rows(report(spark, store_dir)) == rows(report(spark, data_dir))


def test_archive_with_mismatched_totals_is_not_published(
    spark, data, store_dir, monkeypatch
):
    monkeypatch.setattr(votes, "clustered", lambda remaining_df: remaining_df.limit(1))
    with pytest.raises(RuntimeError, match="don't add up"):
        counting.archive_past_elections(spark, data, store_dir)
    assert not Store(spark, store_dir).has("archived_counts")


def test_close_polling_day_is_idempotent(spark, data, store_dir):
    with stopped(after_publishing=True):
        workflows.close_polling_day(spark, data, store_dir)
    assert rows(workflows.close_polling_day(spark, data, store_dir)) == [
        (1, 1, 0, 0, 0, 0, 8, 2, 0, 0, 0, 25.0),
        (2, 1, 1, 1, 1, 1, 8, 6, 0, 1, 0, 75.0),
        (3, 1, 0, 0, 0, 0, 8, 0, 0, 0, 0, None),
    ]
    refused_dfs = Store(spark, store_dir).tables(
        "refused_checkins", "refused_submissions"
    )
    assert [rows(df, "reason") for df in refused_dfs] == [
        [("already_voted",)],
        [("unknown_token",)],
    ]
