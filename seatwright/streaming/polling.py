"""Polling-day streaming jobs for ballot intake, check-ins and monitoring metrics.

The state of these jobs, such as spent tokens and admitted voters, is as large as the electorate
and must never expire. It is persisted in the store's ledger tables, where it is committed in the
same transaction as the votes and shared with the batch jobs. Micro-batches look up their tokens
and voters in ``keyed_state`` instead of scanning those tables.
"""

import time
from collections import deque
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from seatwright.operators import ballots, checkins, tally, tokens
from seatwright.operators.joins import anti_join
from seatwright.plans import intake, roll
from seatwright.rules import STANDARD_RULES, Rules
from seatwright.sources.files import FileSystemClient
from seatwright.sources.lookup import RequestBatch, LookupSpec
from seatwright.sources.store import Store, Update
from seatwright.sources.votes import BALLOT_BOX_TABLE, RUNNING_COUNT_TABLE
from seatwright.streaming import keyed_state, runner

_TURNOUT_ROLL_LOOKUP = replace(roll.ROLL_LOOKUP, table="turnout_roll")
_COUNTED_VOTERS_LOOKUP = LookupSpec("counted_voters", ("election_id", "voter_id"))
_COUNTED_SUBMISSIONS_LOOKUP = LookupSpec("counted_submissions", ("submission_id",))


def _make_ballot_handler(
    forget_after: int | None,
) -> Callable[[Update, RequestBatch], None]:
    """Build a handler that casts ballots and deletes totals superseded for ``forget_after`` seconds.

    Diffing consecutive totals reveals one batch's votes, which could be linked to its spent tokens.
    Only folders that this run wrote and that no table still references are deleted.
    """
    write_history: deque[tuple[float, list[str]]] = deque()

    def cast_with_retention(txn: Update, batch: RequestBatch) -> None:
        while (
            len(write_history) > 1
            and time.monotonic() - write_history[1][0] >= forget_after
        ):
            active_folders = {
                f for entry in txn.manifest.tables.values() for f in entry.folders
            }
            for folder in set(write_history.popleft()[1]) - active_folders:
                FileSystemClient(txn.spark).remove(folder)
        intake.cast_ballots(txn, batch)
        folders = (
            txn.new_folders[BALLOT_BOX_TABLE] + txn.new_folders[RUNNING_COUNT_TABLE]
        )
        write_history.append((time.monotonic(), folders))

    return intake.cast_ballots if forget_after is None else cast_with_retention


def stream_cast_votes(
    submissions: DataFrame,
    store: Store,
    interval: str | None = None,
    forget_after: int | None = None,
) -> StreamingQuery:
    """Cast ballots as they arrive, accepting each token only once across batches and restarts.

    Writes the same tables as ``cast_votes``. Newly issued tokens take effect from the next batch.
    With ``forget_after``, the totals that a batch wrote are deleted once they have been superseded
    for that many seconds. This retention period must be long enough for every reader to finish.
    """
    cast_batch = _make_ballot_handler(forget_after)
    return keyed_state.start(
        "cast_votes", submissions, store, intake.LOOKUPS, cast_batch, interval
    )


def stream_running_ballot_count(
    submissions: DataFrame,
    store: Store,
    interval: str | None = None,
    forget_after: int | None = None,
) -> StreamingQuery:
    """Cast ballots like ``stream_cast_votes``, and maintain cumulative totals in ``running_count``.

    The stored votes are counted once at startup, and recounted only if another job changes them.
    """
    cast_batch = _make_ballot_handler(forget_after)

    def cast_and_count(txn: Update, batch: RequestBatch) -> None:
        intake.initialize_running_count(txn)
        cast_batch(txn, batch)

    with store.update() as txn:
        intake.initialize_running_count(txn)
    return keyed_state.start(
        "running_ballot_count",
        submissions,
        store,
        intake.LOOKUPS,
        cast_and_count,
        interval,
    )


def stream_checkins(
    desk_requests: DataFrame,
    store: Store,
    interval: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> StreamingQuery:
    """Process check-ins as they arrive, admitting each voter at most once per election.

    The state is initialized from the voter roll, and new enrollments take effect from the next
    batch. Appends to ``admissions``, and to ``refused_checkins`` with a reason. The roll isn't
    rewritten: a voter's last vote is the later of the one on the roll and their latest admission.
    """

    def admit_batch(txn: Update, batch: RequestBatch) -> None:
        roll.admit_voters(txn, batch, rules)

    requests = checkins.filter_checkin_requests(desk_requests)
    return keyed_state.start(
        "checkins", requests, store, roll.LOOKUPS, admit_batch, interval
    )


def stream_turnout(
    desk_requests: DataFrame,
    store: Store,
    interval: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> StreamingQuery:
    """Publish ``live_turnout`` per district: earlier voters plus those who have checked in.

    The ``counted_voters`` ledger deduplicates repeat check-ins. The first run on a store snapshots
    the roll's eligibility columns and all later runs validate against that snapshot, so check-ins
    can be merged into the roll at any time.
    """

    def process_batch(txn: Update, batch: RequestBatch) -> None:
        voters = batch.find(_TURNOUT_ROLL_LOOKUP)
        elections = txn.table("elections")
        admissible = checkins.get_admissible_voters(
            batch.requests, voters, elections, rules
        )
        already_counted = batch.find(_COUNTED_VOTERS_LOOKUP)
        txn.append(
            "counted_voters",
            anti_join(admissible, already_counted, *_COUNTED_VOTERS_LOOKUP.key),
        )
        previous_turnout, electorate = txn.tables("live_turnout", "turnout_electorate")
        new_checkins = txn.appended("counted_voters")
        txn.replace(
            "live_turnout",
            checkins.update_turnout(previous_turnout, new_checkins, electorate),
        )

    if not runner.has_checkpoint("turnout", store):
        with store.update() as txn:
            voters, elections = txn.tables("voters", "elections")
            txn.replace("turnout_roll", voters.select(*checkins.ELIGIBILITY_COLUMNS))
            txn.replace("turnout_electorate", tally.count_electorate(voters, elections))
            txn.drop("counted_voters")
            txn.drop("live_turnout")
    requests = checkins.filter_checkin_requests(desk_requests)
    lookups = [_TURNOUT_ROLL_LOOKUP, _COUNTED_VOTERS_LOOKUP]
    return keyed_state.start(
        "turnout", requests, store, lookups, process_batch, interval
    )


def stream_intake_rate(
    submissions: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Publish ``intake_rate``: submissions and attempts with unknown tokens per 15-minute window.

    The ``counted_submissions`` ledger deduplicates redelivered submissions. A token that was spent
    and removed still counts as known.
    """

    def process_batch(txn: Update, batch: RequestBatch) -> None:
        already_counted = batch.find(_COUNTED_SUBMISSIONS_LOOKUP)
        new_submissions = txn.cache(
            anti_join(batch.requests.distinct(), already_counted, "submission_id")
        )
        txn.append("counted_submissions", new_submissions.select("submission_id"))
        issued_tokens = tokens.build_register(
            batch.find(intake.ISSUED_LOOKUP), batch.find(intake.SPENT_LOOKUP)
        )
        previous_rate = txn.table("intake_rate")
        txn.replace(
            "intake_rate",
            ballots.update_intake_rate(previous_rate, new_submissions, issued_tokens),
        )

    attempts = ballots.normalize_submissions(submissions).select(
        "submission_id", "ts", "token"
    )
    lookups = [intake.ISSUED_LOOKUP, intake.SPENT_LOOKUP, _COUNTED_SUBMISSIONS_LOOKUP]
    return keyed_state.start(
        "intake_rate", attempts, store, lookups, process_batch, interval
    )
