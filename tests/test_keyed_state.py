"""Streaming queries use keyed state for lookups and pick up other jobs' writes to the store.

All tokens and voters are synthetic test data.
"""

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seatwright import Store
from seatwright.plans import intake, roll
from seatwright.sources import store as store_module
from seatwright.sources.store import Update
from seatwright.streaming import keyed_state, polling
from seatwright.streaming.runner import read_inbox_stream
from tests.comparing import rows
from tests.country import make_arrow_table, polling_timestamp, voter
from tests.stopping import stopped
from tests.test_roll import make_checkin_request, make_enrollment_request


@pytest.fixture
def running(spark, settings, monkeypatch, tmp_path, store_dir):
    """Return a context manager that runs a stream and yields a function to process one batch."""
    settings("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(keyed_state, "MAX_UNFED_APPENDS", 2)
    monkeypatch.setattr(store_module, "APPENDS_PER_FOLDER", 3)
    inbox, file_ids = tmp_path / "inbox", count()
    inbox.mkdir()

    @contextmanager
    def run_stream(job, input_dir, table_name):
        def send(*batch):
            pq.write_table(make_arrow_table(table_name, batch), tmp_path / "upload")
            (tmp_path / "upload").rename(inbox / f"{next(file_ids)}.parquet")
            # Wait twice: a poll that started before the file arrived may end the first wait.
            query.processAllAvailable()
            query.processAllAvailable()

        store = Store(spark, input_dir).branch(store_dir)
        query = job(
            read_inbox_stream(spark, inbox, table_name), store, interval="0 seconds"
        )
        try:
            yield send
        finally:
            query.stop()

    return run_stream


@pytest.fixture
def catch_up(spark, settings, tmp_path, store_dir):
    """Return a function that streams check-in batches and returns the terminated query."""
    settings("spark.sql.shuffle.partitions", "2")
    inbox, file_ids = tmp_path / "inbox", count(1)
    inbox.mkdir()

    def process_batches(input_dir, *batches):
        for batch, file_id in zip(batches, file_ids):
            file = inbox / f"{file_id}.parquet"
            pq.write_table(make_arrow_table("desk_requests", batch), file)
            os.utime(file, (file_id, file_id))
        request_stream = read_inbox_stream(
            spark, inbox, "desk_requests", files_per_batch=1
        )
        query = polling.stream_checkins(
            request_stream, Store(spark, input_dir).branch(store_dir)
        )
        query.awaitTermination()
        return query

    return process_batches


@pytest.fixture
def scanned(monkeypatch):
    """Record the names of tables that transactions read in full."""
    names, read_table = set(), Update.table
    monkeypatch.setattr(
        Update, "table", lambda self, name: names.add(name) or read_table(self, name)
    )
    return names


def make_submission(submission_id: int, token: str) -> tuple:
    return submission_id, polling_timestamp(submission_id), token, 11, 1, False, False


def test_batches_avoid_full_scans_of_tokens_and_ledgers(
    spark, running, scanned, country, store_dir
):
    input_dir = country(
        tokens=[(f"t{number}  ", 1, 1) for number in range(50)] + [("t1", 2, 1)]
    )
    with running(polling.stream_cast_votes, input_dir, "submissions") as send:
        send(
            make_submission(1, "t1"),
            make_submission(2, "forged"),
            make_submission(3, None),
        )
        send(
            make_submission(4, "t2"),
            make_submission(5, "t1"),
            make_submission(2, "forged"),
        )
        send(
            make_submission(6, "t2"),
            make_submission(7, "t3 "),
            make_submission(1, "t1"),
            make_submission(4, "t2"),
        )
    assert scanned == {"nominations", "districts", "ballot_box"}

    spent, rejected = Store(spark, store_dir).tables(
        "spent_tokens", "refused_submissions"
    )
    assert rows(spent) == [("t1", 1, 1, 1), ("t2", 1, 1, 4), ("t3", 1, 1, 7)]
    expected_rejections = [
        (2, "unknown_token"),
        (3, "unknown_token"),
        (5, "token_spent"),
        (6, "token_spent"),
    ]
    assert rows(rejected, "submission_id", "reason") == expected_rejections
    assert list(Path(store_dir).glob("_checkpoints/cast_votes/state/0/0/*.changelog"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_stream_picks_up_tokens_issued_spent_or_revoked_by_other_jobs(
    spark, running, country, store_dir
):
    tokens = [(token, 1, 1) for token in "abcd"]
    requests = [(1, polling_timestamp(0), "tokens", 1, None, 1, 1)]
    input_dir = country(
        tokens=tokens, desk_requests=requests, submissions=[make_submission(2, "b")]
    )
    with running(polling.stream_cast_votes, input_dir, "submissions") as send:
        send(make_submission(1, "a"))
        ((new_token,),) = rows(
            intake.issue_tokens(spark, input_dir, store_dir), "token"
        )
        intake.cast_votes(spark, input_dir, store_dir)
        send(
            make_submission(2, "b"),
            make_submission(3, "b"),
            make_submission(4, new_token),
        )
        with Store(spark, store_dir).update() as txn:
            txn.replace("tokens", txn.table("tokens").filter("token = 'd'"))
        send(make_submission(5, "c"))
        send(make_submission(6, "c"), make_submission(7, "d"), make_submission(8, "a"))

    spent, rejected = Store(spark, store_dir).tables(
        "spent_tokens", "refused_submissions"
    )
    assert rows(spent, "submission_id") == [(1,), (2,), (4,), (7,)]
    expected_rejections = [
        (3, "token_spent"),
        (5, "unknown_token"),
        (6, "unknown_token"),
        (8, "token_spent"),
    ]
    assert rows(rejected, "submission_id", "reason") == expected_rejections


def test_checkin_state_initializes_from_voter_roll_and_replay_is_idempotent(
    spark, running, scanned, country, store_dir
):
    input_dir = country(
        voters=[voter(7, last_voted=1), voter(8)],
        desk_requests=[make_enrollment_request(90, 0, 9)],
    )
    with running(polling.stream_checkins, input_dir, "desk_requests") as send:
        send(
            make_checkin_request(1, 0, 1, 7),
            make_checkin_request(2, 1, 2, 7),
            make_checkin_request(3, 1, 3, 9),
        )
        with stopped(after_publishing=True):
            send(make_checkin_request(4, 0, 3, 7), make_checkin_request(5, 0, 2, 8))
    assert scanned == {"elections"}
    roll.enroll_voters(spark, input_dir, store_dir)
    scanned.clear()
    with running(polling.stream_checkins, input_dir, "desk_requests") as send:
        send(
            make_checkin_request(2, 1, 2, 7),
            make_checkin_request(6, 0, 3, 7),
            make_checkin_request(7, 0, 3, 9),
            make_checkin_request(3, 1, 3, 9),
        )
    assert scanned == {"elections"}

    admissions, rejected = Store(spark, store_dir).tables(
        "admissions", "refused_checkins"
    )
    expected_admissions = [(2, 7, 1, 2), (4, 7, 2, 3), (5, 8, None, 2), (7, 9, None, 3)]
    assert (
        rows(admissions, "request_id", "voter_id", "previous_voted", "election_id")
        == expected_admissions
    )
    expected_rejections = [
        (1, "already_voted"),
        (3, "unknown_voter"),
        (6, "already_voted"),
    ]
    assert rows(rejected, "request_id", "reason") == expected_rejections


def test_skips_state_lookups_for_ledgers_not_held_in_state(catch_up, country):
    input_dir = country(voters=list(map(voter, range(40))))
    requests = [make_checkin_request(number, 0, 2, number) for number in range(40)]
    query = catch_up(input_dir, requests[:20], requests[20:])
    num_voter_rows, num_position_rows = 20, 1
    assert (
        query.recentProgress[1].stateOperators[0].numRowsUpdated
        == num_voter_rows + num_position_rows
    )


def test_duplicate_and_invalid_checkins_are_processed_once_across_restarts(
    spark, catch_up, country, store_dir
):
    input_dir = country(voters=[voter(7, last_voted=1), voter(8), voter(8), voter(9)])
    first_batch = [
        make_checkin_request(1, 0, 2, 7),
        make_checkin_request(1, 0, 2, 7),
        make_checkin_request(2, 0, 2, None),
    ]
    second_batch = [
        *first_batch,
        make_checkin_request(1, 0, 2, 9),
        make_checkin_request(3, 0, None, 8),
        make_checkin_request(4, 0, 2, 7),
    ]
    catch_up(input_dir, first_batch, [], second_batch)
    catch_up(
        input_dir,
        [
            *second_batch,
            make_checkin_request(5, 0, 3, 7),
            make_checkin_request(6, 0, 2, 8),
        ],
    )

    admissions, rejected = Store(spark, store_dir).tables(
        "admissions", "refused_checkins"
    )
    expected_admissions = [(1, 7, 1, 2), (5, 7, 2, 3), (6, 8, None, 2)]
    assert (
        rows(admissions, "request_id", "voter_id", "previous_voted", "election_id")
        == expected_admissions
    )
    expected_rejections = [
        (2, "unknown_voter"),
        (3, "unknown_election"),
        (4, "already_voted"),
    ]
    assert rows(rejected, "request_id", "reason") == expected_rejections
