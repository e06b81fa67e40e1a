"""Token issuance and ballot intake. All tokens are synthetic test data."""

import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seatwright import Store
from seatwright.plans import counting, intake, maintenance
from seatwright.plans.intake_sql import TOKEN_SLOTS_SQL
from seatwright.schemas import COUNT_KEY
from seatwright.sources.files import FileSystemClient
from tests.comparing import assert_matches_sql, rows
from tests.country import polling_timestamp, make_votes
from tests.stopping import stopped

TOKENS = [("a".ljust(128), 2, 1), ("a", 3, 1), ("b", 2, 1), ("c", 2, 3)]
SUBMISSIONS = [
    (1, polling_timestamp(0), "a", 21, 1, None, None),
    (3, polling_timestamp(1), "a ", 11, 2, False, False),
    (3, polling_timestamp(1), "a ", 11, 2, False, False),
    (2, polling_timestamp(2), "a", 12, 1, False, False),
    (4, polling_timestamp(3), "A", 11, 1, False, False),
    (5, polling_timestamp(4), "b", 999, None, True, True),
    (6, polling_timestamp(5), "c", 31, 1, False, False),
]
EXPECTED_VOTES = [
    ("first", 2, 1, 11, False),
    ("first", 2, 1, 999, True),
    ("second", 2, 1, None, True),
    ("second", 2, 1, 2, False),
]
EXPECTED_REJECTIONS = [
    (1, "bad_candidate"),
    (2, "token_spent"),
    (4, "unknown_token"),
    (6, "bad_party"),
]


@pytest.fixture
def polling_day(country):
    return country(
        tokens=TOKENS, submissions=SUBMISSIONS, votes=make_votes("first", 2, 1, {11: 5})
    )


def test_rejected_ballot_leaves_token_unspent_for_next_submission(spark, polling_day):
    statuses = rows(
        intake.validate_submissions(spark, polling_day), "submission_id", "status"
    )
    assert statuses == sorted([*EXPECTED_REJECTIONS, (3, "accepted"), (5, "accepted")])


@pytest.mark.parametrize("after_publishing", [False, True])
def test_retry_after_crash_casts_votes_exactly_once(
    spark, polling_day, store_dir, after_publishing
):
    with stopped(after_publishing):
        intake.cast_votes(spark, polling_day, store_dir)
    ballot_box, spent = Store(spark, store_dir).tables("ballot_box", "spent_tokens")
    assert (ballot_box.count(), spent.count()) == (
        (4, 2) if after_publishing else (0, 0)
    )

    new_votes = intake.cast_votes(spark, polling_day, store_dir)
    assert rows(new_votes) == ([] if after_publishing else EXPECTED_VOTES)
    store = Store(spark, store_dir)
    assert rows(store.table("ballot_box"), *new_votes.columns, "votes") == [
        (*v, 1) for v in EXPECTED_VOTES
    ]
    assert rows(store.table("spent_tokens"), "token") == [("a",), ("b",)]
    assert (
        rows(store.table("refused_submissions"), "submission_id", "reason")
        == EXPECTED_REJECTIONS
    )


def test_stored_votes_do_not_reveal_voter_or_submission_order(
    spark, sample_dir, store_dir
):
    intake.cast_votes(spark, sample_dir, store_dir)
    store = Store(spark, store_dir)
    ballot_box = store.table("ballot_box")
    for file in ballot_box.inputFiles():
        assert pq.read_table(file).column_names == [*COUNT_KEY, "votes"]
    assert len(set(rows(ballot_box, *COUNT_KEY))) == ballot_box.count()
    for ledger in store.tables("spent_tokens", "refused_submissions"):
        assert not {"candidate_id", "party_id", "choice_id"} & set(ledger.columns)


def test_removing_superseded_files_leaves_no_per_run_vote_history(
    spark, country, store_dir
):
    for submission_id, (token, candidate) in enumerate([("a", 11), ("b", 12)]):
        input_dir = country(
            tokens=TOKENS,
            submissions=[(submission_id, polling_timestamp(0), token, candidate, 1)],
        )
        intake.merge_live_votes(spark, input_dir, store_dir)
    for (path,) in rows(maintenance.superseded_files(spark, store_dir)):
        FileSystemClient(spark).remove(path)

    for name in ("ballot_box", "running_count"):
        (version_dir,) = Path(store_dir, name).iterdir()
        assert rows(pq.read_table(version_dir), "choice_id", "votes") == [
            (1, 2),
            (11, 1),
            (12, 1),
        ]
    assert len(list(Path(store_dir).glob("_manifests/*.json"))) == 1
    assert rows(Store(spark, store_dir).table("spent_tokens"), "token") == [
        ("a",),
        ("b",),
    ]


def test_late_submission_does_not_change_committed_statuses(
    spark, country, polling_day, store_dir
):
    before = rows(intake.validate_submissions(spark, polling_day))
    intake.cast_votes(spark, polling_day, store_dir)
    late_input_dir = country(
        submissions=[(7, polling_timestamp(-9), "b", 11, 1, False, False)]
    )
    with Store(spark, store_dir).update() as txn:
        txn.append("submissions", Store(spark, late_input_dir).table("submissions"))
    after = rows(intake.validate_submissions(spark, store_dir))
    assert after == [*before, (7, 2, 1, "token_spent")]


def test_running_count_merges_each_ballot_once_without_recount(
    spark, country, polling_day, store_dir, monkeypatch
):
    def merge_and_collect(input_dir):
        counts = intake.merge_live_votes(spark, input_dir, store_dir).filter(
            "choice_id IN (11, 31)"
        )
        return rows(counts, "choice_id", "stored_votes", "new_votes", "votes")

    assert merge_and_collect(polling_day) == [(11, 5, 1, 6)]
    monkeypatch.delattr(intake.votes, "recount")
    assert merge_and_collect(polling_day) == [(11, 6, 0, 6)]
    next_batch = [
        (7, polling_timestamp(-9), "a", 11, 1, False, False),
        (8, polling_timestamp(9), "c", 31, 1, False, True),
    ]
    assert merge_and_collect(country(submissions=next_batch)) == [
        (11, 6, 0, 6),
        (31, 0, 1, 1),
    ]
    assert rows(counting.first_vote_tally(spark, store_dir), "votes") == [(1,), (6,)]


def test_reports_include_votes_cast_after_last_refresh(spark, polling_day, store_dir):
    counting.refresh_tallies(spark, polling_day, store_dir)
    intake.cast_votes(spark, polling_day, store_dir)
    assert rows(counting.first_vote_tally(spark, store_dir)) == [(2, 1, 11, 6)]


def test_reports_include_votes_cast_during_last_refresh(spark, polling_day, store_dir):
    with Store(spark, polling_day).branch(store_dir).update() as refresh_txn:
        counting.write_tallies(refresh_txn)
        intake.cast_votes(spark, polling_day, store_dir)
    assert rows(counting.first_vote_tally(spark, store_dir)) == [(2, 1, 11, 6)]


def test_all_copies_of_spent_token_are_removed_idempotently(
    spark, polling_day, store_dir
):
    for _ in range(2):
        assert rows(intake.unspent_tokens(spark, polling_day, store_dir)) == [
            ("c", 2, 3)
        ]
    assert rows(Store(spark, store_dir).table("tokens")) == [("c", 2, 3)]
    assert rows(counting.first_vote_tally(spark, store_dir)) == [(2, 1, 11, 6)]
    reconciled = rows(intake.reconcile_intake(spark, store_dir))
    assert reconciled == [(2, 1, 2, 2, 0, 0, 2), (2, 3, 1, 0, 0, 1, 0)]


def test_rejected_token_requests_persist_across_batches(spark, country, store_dir):
    input_dirs = [
        country(desk_requests=[(n, polling_timestamp(0), "tokens", 1, None, 1, 0)])
        for n in (1, 2, 1)
    ]
    for input_dir in input_dirs:
        intake.issue_tokens(spark, input_dir, store_dir)
    rejected = Store(spark, store_dir).table("refused_token_requests")
    assert rows(rejected, "request_id") == [(1,), (2,)]


def test_tokens_are_issued_once_per_request_and_are_random(spark, data_dir, store_dir):
    with stopped():
        intake.issue_tokens(spark, data_dir, store_dir)
    issued = intake.issue_tokens(spark, data_dir, store_dir)
    assert_matches_sql(issued.drop("token"), data_dir, TOKEN_SLOTS_SQL)
    assert rows(intake.issue_tokens(spark, data_dir, store_dir)) == rows(issued)

    tokens = rows(issued, "token")
    assert len(set(tokens)) == len(tokens)
    assert all(str(uuid.UUID(token, version=4)) == token for (token,) in tokens)
    assert not set(tokens) & set(rows(intake.issue_tokens(spark, data_dir), "token"))

    store = Store(spark, store_dir)
    existing_tokens = rows(Store(spark, data_dir).table("tokens"), "token")
    assert rows(store.table("tokens"), "token") == sorted(existing_tokens + tokens)
    assert ("bad_count",) in rows(store.table("refused_token_requests"), "reason")
