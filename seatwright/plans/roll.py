"""Electoral roll jobs.

Jobs that modify ``voters`` commit atomically, so a failed run leaves the previous roll readable.
The roll's ``change_type`` column records the change made by the last job to write each row.
"""

from pyspark.sql import DataFrame, SparkSession

from seatwright.operators import anonymity, checkins, placeholders, roll
from seatwright.operators.joins import anti_join
from seatwright.operators.lookups import filter_by_ids
from seatwright.plans.counting import write_eligible_tally
from seatwright.plans.sheets import get_valid_sheets
from seatwright.rules import STANDARD_RULES, Rules
from seatwright.sources.lookup import RequestBatch, LookupSpec, build_scan_batch
from seatwright.sources.scratch import materialize
from seatwright.sources.store import Snapshot, StoreSource, Store, Update, open_snapshot
from seatwright.sources.votes import get_current_eligible_counts

# Lookups used to evaluate a check-in.
ROLL_LOOKUP = LookupSpec(
    "voters", ("voter_id",), tuple(checkins.ELIGIBILITY_COLUMNS[1:])
)
LATEST_ADMISSION_LOOKUP = LookupSpec(
    "admissions", ("voter_id",), ("election_id",), rank="-election_id"
)
ADMITTED_LOOKUP = LookupSpec("admissions", ("request_id",))
REFUSED_LOOKUP = LookupSpec("refused_checkins", ("request_id",))
LOOKUPS = [ROLL_LOOKUP, LATEST_ADMISSION_LOOKUP, ADMITTED_LOOKUP, REFUSED_LOOKUP]


def electorate_changes(spark: SparkSession, data_dir: StoreSource) -> DataFrame:
    """Compute each district's change in electorate between elections from its result sheets."""
    return roll.compute_electorate_changes(
        get_valid_sheets(open_snapshot(spark, data_dir))
    )


def roll_discrepancies(spark: SparkSession, data_dir: StoreSource) -> DataFrame:
    """Find districts whose eligible voter counts differ between the roll and the result sheets.

    Turnout is computed from the roll, so it will differ from the published figure in these districts.
    """
    store = open_snapshot(spark, data_dir)
    return roll.find_discrepancies(
        electorate_changes(spark, store), get_current_eligible_counts(store)
    )


def duplicate_voters(spark: SparkSession, data_dir: StoreSource) -> DataFrame:
    """Find people with duplicate roll entries, who could check in once per voter ID."""
    return roll.find_duplicate_voters(open_snapshot(spark, data_dir).table("voters"))


def duplicate_voter_entries(spark: SparkSession, data_dir: StoreSource) -> DataFrame:
    """List all entries of each duplicate voter with their lowest ID, for deduplicating the roll."""
    return roll.find_duplicate_entries(open_snapshot(spark, data_dir).table("voters"))


def _process_enrolments(txn: Update, source: Snapshot) -> DataFrame:
    """Validate and record pending enrolments, and return the accepted ones as voter rows."""
    enrolled, refused = txn.tables("enrolments", "refused_enrolments")
    processed_ids = enrolled.select("request_id").union(refused.select("request_id"))
    pending_requests = anti_join(
        source.table("desk_requests"), processed_ids, "request_id"
    )
    validated = roll.validate_enrolments(
        pending_requests, *txn.tables("elections", "districts")
    )
    accepted = materialize(
        roll.get_accepted_enrolments(validated, txn.table("voters")), "enrolments"
    )
    txn.append("enrolments", accepted.select("request_id", "voter_id"))
    txn.append("refused_enrolments", roll.refused_enrolments(validated, accepted))
    return roll.build_new_voters(accepted)


def enroll_voters(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append newly enrolled voters to the roll without overwriting existing ones.

    Refused requests are written to ``refused_enrolments`` with a reason, and each request is
    processed only once. Returns the new voters.
    """
    source = Store(spark, data_dir)
    with source.branch(store_dir).update() as txn:
        txn.append("voters", _process_enrolments(txn, source))
        new_voters = txn.appended("voters")
    return new_voters.select(
        "voter_id", *roll.PERSON_COLUMNS, "district_id", "first_election"
    )


def retire_voters(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """End voters' eligibility to match the decrease in each district's electorate.

    Rewrites the entire roll and returns the retired voters.
    """
    source = Store(spark, data_dir)
    with source.branch(store_dir).update() as txn:
        retirement_plan = roll.plan_retirements(
            txn.table("voters"), electorate_changes(spark, source)
        )
        txn.replace("voters", roll.apply_retirements(retirement_plan))
    return roll.get_retired_voters(retirement_plan)


def maintain_voter_roll(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Retire voters where the electorate shrank, add enrolments, and recount eligible voters.

    New voters are not retired in the same run. Returns the updated roll.
    """
    source = Store(spark, data_dir)
    store = source.branch(store_dir)
    with store.update() as txn:
        new_voters = _process_enrolments(txn, source)
        retirement_plan = roll.plan_retirements(
            txn.table("voters"), electorate_changes(spark, source)
        )
        txn.replace(
            "voters", roll.apply_retirements(retirement_plan).unionByName(new_voters)
        )
        write_eligible_tally(txn)
    return store.table("voters")


def build_roll_from_sheets(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    district_id: int | None = None,
) -> DataFrame:
    """Generate a roll of placeholder voters from the result sheets for turnout reporting.

    Intended for stores loaded only from public files. Replaces the entire roll, or one district's
    rows, with placeholders and recounts eligible voters. Raises ``ValueError`` if the store has
    admissions, since they would then reference the wrong voters. Returns the placeholders.
    """
    store = Store(spark, data_dir).branch(store_dir)
    with store.update() as txn:
        if txn.has("admissions") and not txn.table("admissions").isEmpty():
            raise ValueError(
                "Voters of this store's roll have checked in, so it must stay."
            )
        sheets = filter_by_ids(get_valid_sheets(txn), district_id=district_id)
        if district_id is None:
            voters = placeholders.generate_placeholder_roll(sheets)
        else:
            other_voters = txn.table("voters").filter(f"district_id <> {district_id}")
            max_voter_id = other_voters.selectExpr(
                "greatest(max(voter_id), 0)"
            ).first()[0]
            voters = placeholders.generate_placeholder_roll(sheets, max_voter_id)
            voters = voters.unionByName(other_voters, allowMissingColumns=True)
        txn.replace("voters", voters)
        write_eligible_tally(txn)
    return filter_by_ids(store.table("voters"), district_id=district_id)


def publish_anonymous_turnout(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    min_group: int = 10,
) -> DataFrame:
    """Publish the latest election's turnout by location, gender and birth decade.

    Groups of fewer than ``min_group`` voters are rolled up to state level, then to national level,
    then into one residual group. Includes admissions not yet merged into the roll. Overwrites and
    returns the ``anonymous_turnout`` table.
    """
    if min_group < 1:
        raise ValueError("A group must have at least one voter.")
    store = Store(spark, data_dir).branch(store_dir)
    with store.update() as txn:
        voters = txn.table("voters")
        if txn.has("admissions"):
            voters = checkins.mark_voted(voters, txn.table("admissions"))
        cohort_counts = materialize(anonymity.count_voters_by_cohort(voters), "cohorts")
        dimension_tables = txn.tables("elections", "districts")
        turnout = anonymity.anonymous_turnout(
            cohort_counts, *dimension_tables, min_group
        )
        txn.replace("anonymous_turnout", turnout)
    return store.table("anonymous_turnout")


def evaluate_checkins(store: Snapshot, batch: RequestBatch, rules: Rules) -> DataFrame:
    """Assign a status to each unprocessed check-in, based on the stored roll and admissions."""
    voters = batch.find(ROLL_LOOKUP)
    elections = store.table("elections")
    processed_ids = None
    if store.has("admissions"):
        voters = checkins.apply_admissions(voters, batch.find(LATEST_ADMISSION_LOOKUP))
        processed_ids = batch.find(ADMITTED_LOOKUP).union(batch.find(REFUSED_LOOKUP))
    return checkins.assign_checkin_status(
        batch.requests, voters, elections, batch.total, rules, processed_ids
    )


def admit_voters(txn: Update, batch: RequestBatch, rules: Rules) -> None:
    """Evaluate check-ins and append them to ``admissions``, or to ``refused_checkins`` with a reason.

    Each admission is a change record for the roll, with the old and new values of ``last_voted``.
    """
    columns = [*batch.requests.columns, "district_id", "last_voted", "status"]
    decisions = txn.cache(evaluate_checkins(txn, batch, rules).select(*columns))
    admitted = decisions.filter("status = 'admitted'").selectExpr(
        "request_id",
        "election_id",
        "voter_id",
        "district_id",
        "last_voted AS previous_voted",
    )
    refused = decisions.filter("status <> 'admitted'").withColumnRenamed(
        "status", "reason"
    )
    txn.append("admissions", admitted)
    txn.append("refused_checkins", refused.drop("last_voted"))


def verify_voters(
    spark: SparkSession, data_dir: StoreSource, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return each check-in's status (admitted or a refusal reason) without writing to the store.

    Processed check-ins keep their recorded status. The rest take existing admissions into account.
    """
    store = open_snapshot(spark, data_dir)
    requests = checkins.filter_checkin_requests(store.table("desk_requests"))
    columns = ["request_id", "election_id", "voter_id", "district_id"]
    decisions = evaluate_checkins(
        store, build_scan_batch(store, requests), rules
    ).select(*columns, "status")
    if not store.has("admissions"):
        return decisions
    admitted = store.table("admissions").selectExpr(*columns, "'admitted' AS status")
    recorded_decisions = admitted.union(
        store.table("refused_checkins").select(*columns, "reason")
    )
    request_ids = requests.select("request_id").distinct()
    return decisions.union(
        recorded_decisions.join(request_ids, "request_id", "left_semi")
    )


def record_attendance(txn: Update, desk_requests: DataFrame, rules: Rules) -> None:
    """Process pending check-ins and merge the admissions from all jobs into the roll.

    No other job writes the roll and admissions in the same commit. If neither table has changed
    since such a commit, only the admissions appended in this transaction need to be merged.
    """
    was_merged = txn.published_together("voters", "admissions")
    admit_voters(
        txn,
        build_scan_batch(txn, checkins.filter_checkin_requests(desk_requests)),
        rules,
    )
    admissions = txn.appended("admissions") if was_merged else txn.table("admissions")
    txn.replace("voters", checkins.mark_voted(txn.table("voters"), admissions))


def attendance_register(spark: SparkSession, data_dir: StoreSource) -> DataFrame:
    """List who voted in each election, based on recorded check-ins and the source roll."""
    return checkins.build_attendance(
        *open_snapshot(spark, data_dir).tables("voters", "admissions")
    )


def mark_voted(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Update ``last_voted`` from the admissible check-ins and return the updated roll.

    The same transaction writes the changes to ``admissions`` and the remaining check-ins to
    ``refused_checkins``. Every job that marks voters maintains both tables, so the jobs can run
    in any order.
    """
    source = Store(spark, data_dir)
    store = source.branch(store_dir)
    with store.update() as txn:
        record_attendance(txn, source.table("desk_requests"), rules)
    return store.table("voters").selectExpr(
        "voter_id",
        "district_id",
        "first_election",
        "last_election",
        "last_voted",
        "change_type = 'voted' AS was_updated",
    )
