"""Ballot intake: ballot papers, tokens, and processing of submissions into votes and counts."""

from pyspark.sql import DataFrame, SparkSession

from seatwright.operators import ballots, checkins, seats, tally, tokens
from seatwright.operators.fanout import repeat_rows
from seatwright.operators.joins import anti_join
from seatwright.operators.lookups import filter_by_ids
from seatwright.plans.roll import evaluate_checkins
from seatwright.plans.seats import compute_standings_from_counts
from seatwright.rules import STANDARD_RULES, Rules
from seatwright.schemas import COUNT_KEY, ELECTION_DISTRICT_KEY
from seatwright.sources import votes
from seatwright.sources.lookup import RequestBatch, LookupSpec, build_scan_batch
from seatwright.sources.scratch import materialize
from seatwright.sources.store import Snapshot, StoreSource, Store, Update, open_snapshot
from seatwright.sources.votes import BALLOT_BOX_TABLE, RUNNING_COUNT_TABLE

# Lookups used to validate a submission.
ISSUED_LOOKUP = LookupSpec("tokens", ("token",), tuple(ELECTION_DISTRICT_KEY))
SPENT_LOOKUP = LookupSpec(
    "spent_tokens", ("token",), (*ELECTION_DISTRICT_KEY, "submission_id")
)
REFUSED_LOOKUP = LookupSpec("refused_submissions", ("submission_id",))
LOOKUPS = [ISSUED_LOOKUP, SPENT_LOOKUP, REFUSED_LOOKUP]


def ballot_papers(
    spark: SparkSession,
    data_dir: StoreSource,
    election_id: int | None = None,
    district_id: int | None = None,
) -> DataFrame:
    """Return the ballot paper (header, candidates and parties) for each election and district."""
    store = open_snapshot(spark, data_dir)
    return ballots.build_ballot_papers(
        filter_by_ids(store.table("elections"), election_id=election_id),
        filter_by_ids(store.table("districts"), district_id=district_id),
        *store.tables("nominations", "parties"),
    )


def issue_tokens(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Issue the batches of secret single-use tokens requested by officials.

    One transaction appends them to ``tokens`` and logs them by request in ``issued_tokens``, which
    is returned. Invalid requests are written to ``refused_token_requests`` with a reason. Requests
    that were already fulfilled or refused are skipped.
    """
    source = Store(spark, data_dir)
    store = source.branch(store_dir)
    with store.update() as update:
        reference_tables = update.tables("elections", "districts")
        validated = tokens.validate_requests(
            source.table("desk_requests"), *reference_tables
        )
        fulfilled_ids = (
            update.table("issued_tokens").filter("token_no = 1").select("request_id")
        )
        processed_ids = fulfilled_ids.union(
            update.table("refused_token_requests").select("request_id")
        )
        pending = anti_join(validated, processed_ids, "request_id")
        update.append("refused_token_requests", pending.filter("reason IS NOT NULL"))
        update.append(
            "issued_tokens", tokens.generate_tokens(pending.filter("reason IS NULL"))
        )
        update.append(
            "tokens", update.appended("issued_tokens").select(*tokens.TOKEN_COLUMNS)
        )
    return store.table("issued_tokens")


def _validate_batch(store: Snapshot, batch: RequestBatch) -> DataFrame:
    """Validate unprocessed submissions against the store's issued and spent tokens.

    A redelivered submission has the same token, so a previously accepted one is found by token.
    """
    spent = processed_ids = None
    if store.has("spent_tokens"):
        spent = batch.find(SPENT_LOOKUP)
        processed_ids = spent.select("submission_id").union(batch.find(REFUSED_LOOKUP))
    register = tokens.build_register(batch.find(ISSUED_LOOKUP), spent)
    reference_tables = store.tables("nominations", "districts")
    return ballots.check_submissions(
        batch.requests, register, *reference_tables, batch.total, processed_ids
    )


def _validate_pending_submissions(store: Snapshot) -> DataFrame:
    return _validate_batch(store, build_scan_batch(store, store.table("submissions")))


def validate_submissions(spark: SparkSession, data_dir: StoreSource) -> DataFrame:
    """Return each submission's status (accepted or a refusal reason) without updating the store.

    Processed submissions keep their recorded status. Pending submissions get the status they would
    have if cast.
    """
    store = open_snapshot(spark, data_dir)
    submissions = store.table("submissions")
    columns = ["submission_id", *ELECTION_DISTRICT_KEY]
    statuses = ballots.assign_submission_status(
        _validate_pending_submissions(store)
    ).select(*columns, "status")
    if not store.has("spent_tokens"):
        return statuses
    accepted = store.table("spent_tokens").selectExpr(*columns, "'accepted' AS status")
    recorded = accepted.union(
        store.table("refused_submissions").select(*columns, "reason")
    )
    submission_ids = submissions.select("submission_id").distinct()
    return statuses.union(recorded.join(submission_ids, "submission_id", "left_semi"))


def cast_ballots(update: Update, submissions: RequestBatch) -> None:
    """Validate and record the submissions that have not been processed yet.

    An accepted ballot adds two votes to the totals in ``ballot_box`` and appends its token to
    ``spent_tokens``. A refused ballot is written to ``refused_submissions`` with the reason but
    without its token, which stays usable. No table stores a choice alongside data traceable to a
    voter. If the store has an up-to-date running count, it is updated in the same transaction.
    """
    has_current_count = votes.is_up_to_date(update, RUNNING_COUNT_TABLE)
    statuses = ballots.assign_submission_status(_validate_batch(update, submissions))
    statuses = update.cache(
        statuses.select(*submissions.requests.columns, *ELECTION_DISTRICT_KEY, "status")
    )

    new_counts = tally.as_counts(ballots.extract_accepted_votes(statuses))
    for name in (
        [BALLOT_BOX_TABLE, RUNNING_COUNT_TABLE]
        if has_current_count
        else [BALLOT_BOX_TABLE]
    ):
        update.replace(
            name, tally.sum_votes(update.table(name).unionByName(new_counts))
        )
    spent = statuses.filter("status = 'accepted'").select(
        *tokens.TOKEN_COLUMNS, "submission_id"
    )
    refused = statuses.filter("status <> 'accepted'").withColumnRenamed(
        "status", "reason"
    )
    update.append("spent_tokens", spent)
    update.append(
        "refused_submissions",
        refused.select("submission_id", "ts", *ELECTION_DISTRICT_KEY, "reason"),
    )


def cast_votes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store one anonymous first and second vote per token, and mark the token as spent.

    Votes, spent tokens and refusals are committed atomically, so a rerun neither duplicates nor
    loses ballots, regardless of where the previous run stopped. Returns the new votes.
    """
    source = Store(spark, data_dir)
    with source.branch(store_dir).update() as update:
        previous_counts = update.table(BALLOT_BOX_TABLE)
        cast_ballots(update, build_scan_batch(update, source.table("submissions")))
        new_counts = tally.diff_counts(update.table(BALLOT_BOX_TABLE), previous_counts)
    return repeat_rows(new_counts, "votes", "vote_no").select(
        "kind", *ELECTION_DISTRICT_KEY, "choice_id", "is_invalid"
    )


def initialize_running_count(update: Update) -> None:
    """Rebuild ``running_count`` from the stored votes if it is missing or stale."""
    if not votes.is_up_to_date(update, RUNNING_COUNT_TABLE):
        update.replace(RUNNING_COUNT_TABLE, tally.sum_votes(votes.recount(update)))


def split_running_count(store: Snapshot, new_counts: DataFrame) -> DataFrame:
    """Return the running count broken down into ``new_votes`` and earlier ``stored_votes``."""
    return tally.upsert_counts(
        tally.diff_counts(store.table(RUNNING_COUNT_TABLE), new_counts), new_counts
    )


def merge_live_votes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Cast the submitted ballots and update ``running_count`` incrementally.

    Stored votes are recounted only if the running count is missing or stale. Returns the running
    count broken down into new and previously stored votes.
    """
    source = Store(spark, data_dir)
    with source.branch(store_dir).update() as update:
        previous_counts = update.table(BALLOT_BOX_TABLE)
        initialize_running_count(update)
        cast_ballots(update, build_scan_batch(update, source.table("submissions")))
        merged = split_running_count(
            update, tally.diff_counts(update.table(BALLOT_BOX_TABLE), previous_counts)
        )
    return merged


def remove_spent_tokens(update: Update) -> None:
    """Remove spent tokens from ``tokens`` in every district where they were issued."""
    update.replace(
        "tokens", tokens.filter_unspent(*update.tables("tokens", "spent_tokens"))
    )


def unspent_tokens(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Remove spent tokens from ``tokens`` and return the remaining ones.

    Pending ballots are cast in the same transaction, so none is lost when its token is removed.
    """
    source = Store(spark, data_dir)
    store = source.branch(store_dir)
    with store.update() as update:
        cast_ballots(update, build_scan_batch(update, source.table("submissions")))
        remove_spent_tokens(update)
    return store.table("tokens")


def reconcile_intake(
    spark: SparkSession, data_dir: StoreSource, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Reconcile tokens, ballots and admitted voters per district, both recorded and pending.

    More ballots than admitted voters indicates that tokens were handed out twice.
    """
    store = open_snapshot(spark, data_dir)
    issued, spent, admissions = store.tables("tokens", "spent_tokens", "admissions")
    pending_spent = ballots.get_spent_tokens(_validate_pending_submissions(store))
    requests = checkins.filter_checkin_requests(store.table("desk_requests"))
    pending_admissions = evaluate_checkins(
        store, build_scan_batch(store, requests), rules
    ).filter("status = 'admitted'")
    return ballots.reconcile_totals(
        tokens.build_register(issued, spent),
        pending_spent.union(spent.select(*pending_spent.columns)),
        pending_admissions.select(*ELECTION_DISTRICT_KEY).union(
            admissions.select(*ELECTION_DISTRICT_KEY)
        ),
    )


def election_night_seats(
    spark: SparkSession, data_dir: StoreSource, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute how casting the pending ballots would change each party's votes and seats."""
    store = open_snapshot(spark, data_dir)
    statuses = ballots.assign_submission_status(_validate_pending_submissions(store))
    new_counts = tally.as_counts(ballots.extract_accepted_votes(statuses))
    counts = materialize(
        tally.filter_valid_votes(
            tally.upsert_counts(votes.get_current_counts(store), new_counts)
        ),
        "counts",
    )

    def build_scenario(name: str, votes_column: str) -> DataFrame:
        scenario_counts = counts.filter(f"{votes_column} > 0").selectExpr(
            *COUNT_KEY, f"{votes_column} AS votes"
        )
        return seats.expand_scenarios(
            compute_standings_from_counts(store, scenario_counts), {name: rules}
        )

    scenarios = build_scenario("before", "stored_votes").unionByName(
        build_scenario("after", "votes")
    )
    worksheet = seats.build_worksheet(scenarios, *store.tables("states", "parties"))
    return seats.compute_seat_changes(materialize(worksheet, "worksheet"))
