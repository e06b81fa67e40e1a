"""Tests for streaming jobs across micro-batches, failures and replays. All tokens are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seatwright import Store
from seatwright.operators import ballots, checkins, hot_keys, joins
from seatwright.plans import counting, intake, roll, seats
from seatwright.sources import store as store_module
from seatwright.streaming import polling, results
from seatwright.streaming.runner import read_inbox_stream
from tests.comparing import assert_tables_equal, rows
from tests.country import make_arrow_table, polling_timestamp, voter, make_votes
from tests.stopping import stopped


@pytest.fixture
def feed(spark, tmp_path, store_dir):
    """Return a helper that adds an inbox file and runs a stream, with an optional failure and restart."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run_stream(job, data_dir, table_name):
        store = Store(spark, data_dir).branch(store_dir)
        job(
            read_inbox_stream(spark, inbox, table_name, files_per_batch=1), store
        ).awaitTermination()
        return store

    def feed_batch(job, data_dir, table_name, batch, failure_point=None):
        pq.write_table(
            make_arrow_table(table_name, batch),
            inbox / f"{len(list(inbox.iterdir()))}.parquet",
        )
        if failure_point is not None:
            with stopped(after_publishing=failure_point == "after publishing"):
                run_stream(job, data_dir, table_name)
        return run_stream(job, data_dir, table_name)

    return feed_batch


@pytest.fixture(params=["small", "large"])
def either_scale(request, monkeypatch):
    """Run a test with default thresholds, then with lowered ones to exercise large-data code paths."""
    if request.param == "large":
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(hot_keys, "MIN_PIECE_ROWS", 1)
        monkeypatch.setattr(store_module, "APPENDS_PER_FOLDER", 1)


def test_streaming_tally_matches_batch_tally(
    spark, feed, awkward_dir, awkward_tables, store_dir
):
    for offset, failure_point in enumerate(
        [None, "before publishing", "after publishing"]
    ):
        batch = awkward_tables["votes"][offset::3]
        feed(results.stream_vote_tally, awkward_dir, "votes", batch, failure_point)
    for report in (counting.first_vote_tally, counting.district_vote_totals):
        streamed_df = report(
            spark, results.get_streamed_snapshot(Store(spark, store_dir))
        )
        assert all("/streamed_count/" in file for file in streamed_df.inputFiles())
        assert_tables_equal(streamed_df, report(spark, awkward_dir))
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_new_district_leader_replaces_previous_row(feed, country):
    def stream_and_get_leaders(counts, failure_point=None):
        batch = make_votes("first", 1, 1, counts)
        store = feed(
            results.stream_district_winners, data_dir, "votes", batch, failure_point
        )
        return rows(store.table("district_leaders"), "candidate_id", "votes", "counted")

    data_dir = country()
    assert stream_and_get_leaders({11: 2, 12: 1}) == [(11, 2, 3)]
    assert stream_and_get_leaders({12: 2}, "after publishing") == [(12, 3, 5)]


def test_party_loses_provisional_seats_after_falling_below_threshold(
    spark, feed, country
):
    early_votes = make_votes("second", 1, 1, {1: 5, 2: 5})
    late_votes = make_votes("second", 1, 3, {1: 95})
    data_dir = country(votes=early_votes + late_votes)
    store = feed(results.stream_party_seats, data_dir, "votes", early_votes)
    assert rows(store.table("provisional_seats"), "party_id") == [(1,), (2,)]
    store = feed(
        results.stream_party_seats, data_dir, "votes", late_votes, "before publishing"
    )
    assert rows(store.table("provisional_seats"), "party_id") == [(1,)]
    assert_tables_equal(
        store.table("provisional_seats"), seats.party_seats(spark, data_dir)
    )


@pytest.mark.usefixtures("either_scale")
def test_token_is_spent_once_across_batches_and_restarts(
    spark, feed, country, store_dir
):
    def submit_ballots(batch, failure_point=None):
        batch = [(*submission, 1, False, False) for submission in batch]
        return feed(
            polling.stream_cast_votes, data_dir, "submissions", batch, failure_point
        )

    issued_tokens = [(token, 1, 1) for token in ("a ", "x", "y", "z")]
    data_dir = country(
        tokens=issued_tokens,
        desk_requests=[(1, polling_timestamp(0), "tokens", 1, None, 1, 1)],
    )
    submit_ballots(
        [(1, polling_timestamp(5), "a", 11), (2, polling_timestamp(5), "forged", 11)],
        "after publishing",
    )
    ((new_token,),) = rows(intake.issue_tokens(spark, data_dir, store_dir), "token")
    duplicate = (1, polling_timestamp(5), "a", 11)
    late_arrival = (3, polling_timestamp(0), "a", 12)
    store = submit_ballots(
        [duplicate, late_arrival, (4, polling_timestamp(6), new_token, 11)],
        "before publishing",
    )

    spent_tokens_df, ballot_box_df, refused_df = store.tables(
        "spent_tokens", "ballot_box", "refused_submissions"
    )
    assert rows(ballot_box_df.filter("kind = 'first'"), "choice_id", "votes") == [
        (11, 2)
    ]
    assert rows(ballots.compute_ballot_box_totals(spent_tokens_df, ballot_box_df)) == [
        (1, 1, 2, 2, 2)
    ]
    assert rows(refused_df, "submission_id", "reason") == [
        (2, "unknown_token"),
        (3, "token_spent"),
    ]


def test_streamed_ballots_update_running_count(spark, feed, country, store_dir):
    data_dir = country(tokens=[("a", 1, 1)], votes=make_votes("first", 1, 1, {11: 5}))
    intake.merge_live_votes(spark, data_dir, store_dir)
    batch = [(1, polling_timestamp(0), "a", 11, 1, False, False)]
    store = feed(
        polling.stream_cast_votes, data_dir, "submissions", batch, "after publishing"
    )
    assert rows(store.table("running_count"), "kind", "votes") == [
        ("first", 6),
        ("second", 1),
    ]


def test_ballot_count_is_initialized_from_stored_votes_once(feed, country, monkeypatch):
    def stream_and_get_counts(submission_id, token, failure_point=None):
        batch = [
            (
                submission_id,
                polling_timestamp(submission_id),
                token,
                11,
                1,
                False,
                False,
            )
        ]
        store = feed(
            polling.stream_running_ballot_count,
            data_dir,
            "submissions",
            batch,
            failure_point,
        )
        counts_df = intake.split_running_count(store, store.table("ballot_box"))
        return rows(counts_df, "kind", "stored_votes", "new_votes", "votes")

    data_dir = country(
        tokens=[("a", 1, 1), ("b", 1, 1)], votes=make_votes("first", 1, 1, {11: 5})
    )
    assert stream_and_get_counts(1, "a") == [("first", 5, 1, 6), ("second", 0, 1, 1)]
    monkeypatch.delattr(intake.votes, "recount")
    assert stream_and_get_counts(2, "b", "after publishing") == [
        ("first", 5, 2, 7),
        ("second", 0, 2, 2),
    ]


def test_stream_can_expire_old_table_versions(spark, country, tmp_path, store_dir):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for submission_id, token in enumerate("abcd"):
        ballot_table = make_arrow_table(
            "submissions", [(submission_id, polling_timestamp(0), token, 11, 1)]
        )
        pq.write_table(ballot_table, inbox / f"{submission_id}.parquet")
    store = Store(spark, country(tokens=[(token, 1, 1) for token in "abcd"])).branch(
        store_dir
    )
    stream_df = read_inbox_stream(spark, inbox, "submissions", files_per_batch=1)
    polling.stream_cast_votes(stream_df, store, forget_after=0).awaitTermination()
    retained_versions = [
        rows(pq.read_table(path), "votes")
        for path in Path(store_dir).glob("ballot_box/*")
    ]
    assert sorted(retained_versions) == [[(3,), (3,)], [(4,), (4,)]]


@pytest.mark.usefixtures("either_scale")
def test_voter_is_admitted_once_per_election(spark, feed, country, store_dir):
    def submit_checkins(batch, failure_point=None):
        batch = [
            (request_id, polling_timestamp(-request_id), "checkin", election, 7)
            for request_id, election in batch
        ]
        return feed(
            polling.stream_checkins, data_dir, "desk_requests", batch, failure_point
        )

    data_dir = country(voters=[voter(7, last_voted=1), voter(8)])
    submit_checkins([(1, 2), (2, 9)], "after publishing")
    store = submit_checkins([(1, 2), (3, 3), (4, 2)], "before publishing")

    admissions_df, refused_df = store.tables("admissions", "refused_checkins")
    assert rows(admissions_df, "request_id", "election_id") == [(1, 2), (3, 3)]
    assert rows(checkins.summarize_admissions(admissions_df)) == [(7, 1, 1, 3)]
    assert rows(refused_df, "request_id", "reason") == [
        (2, "unknown_election"),
        (4, "already_voted"),
    ]
    assert rows(roll.mark_voted(spark, data_dir, store_dir), "last_voted") == [
        (None,),
        (3,),
    ]


@pytest.mark.usefixtures("either_scale")
def test_live_turnout_deduplicates_voters(feed, country):
    def stream_and_get_turnout(voter_ids, failure_point=None):
        batch = [
            (voter_id, polling_timestamp(0), "checkin", 2, voter_id)
            for voter_id in voter_ids
        ]
        store = feed(
            polling.stream_turnout, data_dir, "desk_requests", batch, failure_point
        )
        return rows(store.table("live_turnout"))

    data_dir = country(voters=[voter(0, last_voted=2), *map(voter, range(1, 8))])
    assert stream_and_get_turnout([0, 1, 1, 99]) == [(2, 1, 8, 1, 1, 25.0)]
    assert stream_and_get_turnout([1, 2], "after publishing") == [(2, 1, 8, 1, 2, 37.5)]


def test_live_turnout_is_unaffected_by_mark_voted(spark, feed, country, store_dir):
    checkin_requests = [
        (voter_id, polling_timestamp(0), "checkin", 2, voter_id)
        for voter_id in range(3)
    ]
    data_dir = country(
        voters=list(map(voter, range(4))), desk_requests=checkin_requests
    )
    feed(polling.stream_turnout, data_dir, "desk_requests", checkin_requests[:2])
    roll.mark_voted(spark, data_dir, store_dir)
    store = feed(
        polling.stream_turnout, data_dir, "desk_requests", checkin_requests[2:]
    )
    assert rows(store.table("live_turnout")) == [(2, 1, 4, 0, 3, 75.0)]


@pytest.mark.usefixtures("either_scale")
def test_intake_rate_counts_late_and_duplicate_submissions_once(feed, country):
    def stream_and_get_rate(batch, failure_point=None):
        store = feed(
            polling.stream_intake_rate, data_dir, "submissions", batch, failure_point
        )
        return [
            (window_start.minute, *counts)
            for window_start, *counts in rows(store.table("intake_rate"))
        ]

    data_dir = country(tokens=[("a  ", 1, 1), ("a", 1, 2)])
    assert stream_and_get_rate(
        [(1, polling_timestamp(14), "a"), (2, polling_timestamp(15), None)]
    ) == [(0, 1, 0), (15, 1, 1)]
    late_batch = [(1, polling_timestamp(14), "a"), (3, polling_timestamp(0), "forged")]
    assert stream_and_get_rate(late_batch, "after publishing") == [
        (0, 2, 1),
        (15, 1, 1),
    ]


def test_concurrent_polling_streams_share_store(spark, country, tmp_path, store_dir):
    data_dir = country(tokens=[("a", 1, 1), ("b", 1, 1)])
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    store = Store(spark, data_dir).branch(store_dir)
    queries = [
        job(read_inbox_stream(spark, inbox, "submissions"), store, interval="1 second")
        for job in (polling.stream_cast_votes, polling.stream_intake_rate)
    ]
    try:
        for submission_id, token in enumerate("ab"):
            ballot_table = make_arrow_table(
                "submissions",
                [(submission_id, polling_timestamp(0), token, 11, 1, False, False)],
            )
            pq.write_table(ballot_table, tmp_path / "upload")
            (tmp_path / "upload").rename(inbox / f"{submission_id}.parquet")
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    spent_tokens_df, intake_rate_df = Store(spark, store_dir).tables(
        "spent_tokens", "intake_rate"
    )
    assert rows(spent_tokens_df, "token") == [("a",), ("b",)]
    assert rows(intake_rate_df, "submissions", "unknown_tokens") == [(2, 0)]
