"""End-to-end workflows that run several jobs on one store and return reconciliation metrics."""

from pyspark.sql import DataFrame, SparkSession

from seatwright.functions.arithmetic import percent
from seatwright.operators import tally
from seatwright.operators.contests import get_district_nominees
from seatwright.operators.fanout import cross_join_small_list
from seatwright.operators.lookups import filter_known_places
from seatwright.plans import counting, filings, intake, roll, sheets
from seatwright.rules import STANDARD_RULES, Rules
from seatwright.schemas import ELECTION_DISTRICT_KEY
from seatwright.sources import votes
from seatwright.sources.lookup import build_scan_batch
from seatwright.sources.scratch import new_scratch_path
from seatwright.sources.store import Snapshot, Store


def _compute_control_metrics(snapshot: Snapshot, *metric_dfs: DataFrame) -> DataFrame:
    """Sum the given metrics per election and district, adding the tallies and turnout."""
    eligible_df = snapshot.table(votes.ELIGIBLE_TALLY_TABLE)
    totals_df = tally.compute_district_vote_totals(votes.read_tallied_counts(snapshot))
    ballots_expr = (
        "greatest(valid_first + invalid_first, valid_second + invalid_second)"
    )
    turnout = percent(f"nullif({ballots_expr}, 0)", "nullif(eligible, 0)")
    return tally.sum_per_place(*metric_dfs, eligible_df, totals_df).withColumn(
        "turnout", turnout
    )


def build_store_from_files(
    spark: SparkSession,
    data_dir: str,
    district_file: str,
    candidate_dir: str,
    result_dir: str,
    store_dir: str | None = None,
) -> DataFrame:
    """Bulk load the input files into a store that supports every report.

    Elections, states, parties, nominations and voters come from ``data_dir``. Districts, additional
    candidates and all votes come from the files, and voters are retired to match the result
    sheets. The store is cleared first, so an interrupted load can simply be rerun. Returns
    reconciliation metrics for each known election and loaded district.
    """
    source = Store(spark, data_dir)
    store = Store(spark, store_dir or new_scratch_path(spark, "store"))
    if source.root == store.root:
        raise ValueError(
            "The store is emptied first, so it can't be the data folder as well."
        )
    filings.load_district_file(spark, district_file, store.root, data_dir)
    with store.update() as txn:
        for table_name in ("parties", "nominations", "voters"):
            txn.replace(table_name, source.table(table_name))
    filings.load_candidate_files(spark, store.root, candidate_dir, store.root)
    sheets.load_result_sheets(spark, store.root, result_dir, store.root)
    roll.retire_voters(spark, store.root, store.root)
    with store.update() as txn:
        counting.write_eligible_tally(txn)

    keys_df = cross_join_small_list(
        store.table("districts"), store.table("elections")
    ).select(*ELECTION_DISTRICT_KEY)
    metrics_df = _compute_control_metrics(
        store,
        keys_df,
        tally.as_unit_counts(
            get_district_nominees(store.table("nominations")), "candidates"
        ),
        tally.as_unit_counts(store.table("result_sheets"), "sheets"),
        roll.electorate_changes(spark, store).select(
            *ELECTION_DISTRICT_KEY, "electorate"
        ),
    )
    filtered_df = filter_known_places(
        metrics_df, *store.tables("elections", "districts")
    )
    return filtered_df.select(*metrics_df.columns)


def close_polling_day(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Record attendance, cast pending ballots, remove spent tokens and refresh the tallies.

    All changes are committed atomically. Check-ins and submissions already processed by a stream
    or an earlier run are unchanged, so the workflow is idempotent. Returns reconciliation metrics
    per election and district, which should agree with each other.
    """
    source = Store(spark, data_dir)
    store = source.branch(store_dir)
    with store.update() as txn:
        roll.record_attendance(txn, source.table("desk_requests"), rules)
        intake.cast_ballots(txn, build_scan_batch(txn, source.table("submissions")))
        intake.remove_spent_tokens(txn)
        counting.write_tallies(txn)

    voted_df = store.table("voters").filter("last_voted IS NOT NULL")
    return _compute_control_metrics(
        store,
        tally.as_unit_counts(store.table("admissions"), "admitted"),
        tally.as_unit_counts(
            voted_df.withColumnRenamed("last_voted", "election_id"), "marked_voted"
        ),
        tally.as_unit_counts(store.table("spent_tokens"), "new_ballots"),
        tally.as_unit_counts(store.table("tokens"), "tokens_left"),
    )


def keep_attendance_register(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Mark the day's voters on the roll, close the polling day and return the attendance register.

    This updates the roll before counting begins. The register is the same whether one job or both
    run, in any order, repeatedly, or after ``stream_checkins``.
    """
    store_dir = store_dir or new_scratch_path(spark, "store")
    roll.mark_voted(spark, data_dir, store_dir, rules)
    close_polling_day(spark, data_dir, store_dir, rules)
    return roll.attendance_register(spark, store_dir)
