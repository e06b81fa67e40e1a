"""Reports on published result sheets, and the jobs that load, correct and export them."""

from pyspark.sql import DataFrame, SparkSession

from seatwright.functions.records import first_matching_label
from seatwright.functions.text import quoted
from seatwright.operators import constraints, exports, seats, sheets, tally
from seatwright.operators.joins import flag_matches
from seatwright.operators.lookups import (
    get_current_and_previous_ids,
    flag_known_place,
    filter_by_elections,
    filter_known_places,
    filter_by_ids,
)
from seatwright.plans.counting import write_vote_counts
from seatwright.plans.seats import (
    compute_standings_from_counts,
    build_worksheet_from_standings,
)
from seatwright.rules import STANDARD_RULES, Rules
from seatwright.schemas import COUNT_KEY, ELECTION_DISTRICT_KEY
from seatwright.sources import votes
from seatwright.sources.result_files import publish_result_files, read_result_files
from seatwright.sources.scratch import materialize, new_scratch_path
from seatwright.sources.store import Snapshot, StoreSource, Store, Update, open_snapshot


def get_valid_sheets(snapshot: Snapshot, election_id: int | None = None) -> DataFrame:
    """Return the stored result sheets that reference a known election and district."""
    sheets_df = filter_by_ids(snapshot.table("result_sheets"), election_id=election_id)
    return filter_known_places(sheets_df, *snapshot.tables("elections", "districts"))


def get_sheet_counts(snapshot: Snapshot, election_id: int | None = None) -> DataFrame:
    """Return the vote counts derived from the valid result sheets."""
    valid_df = get_valid_sheets(snapshot, election_id)
    return sheets.compute_sheet_counts(
        valid_df, *snapshot.tables("nominations", "parties")
    )


def unpivot_results(spark: SparkSession, data_dir: StoreSource) -> DataFrame:
    """Unpivot wide result sheets to one row per sheet, vote kind and party."""
    return sheets.unpivot_results(open_snapshot(spark, data_dir).table("result_sheets"))


def audit_result_sheets(spark: SparkSession, data_dir: StoreSource) -> DataFrame:
    """Report sheets with an unknown election or district, malformed cells or mismatched totals."""
    tables = open_snapshot(spark, data_dir).tables(
        "result_sheets", "elections", "districts"
    )
    return sheets.audit_sheets(*tables)


def resolve_result_counts(
    spark: SparkSession, data_dir: StoreSource, election_id: int | None = None
) -> DataFrame:
    """Resolve the sheets' party columns to candidate and party IDs, or to the placeholder ID."""
    snapshot = open_snapshot(spark, data_dir)
    valid_df = get_valid_sheets(snapshot, election_id)
    resolved_df = sheets.resolve_counts(
        valid_df, *snapshot.tables("nominations", "parties")
    )
    return tally.filter_valid_votes(resolved_df).drop("is_invalid")


def split_other_votes(
    spark: SparkSession, data_dir: StoreSource, election_id: int | None = None
) -> DataFrame:
    """Split each sheet's "others" first votes evenly among the district's independents."""
    snapshot = open_snapshot(spark, data_dir)
    return sheets.split_other_votes(
        get_valid_sheets(snapshot, election_id), snapshot.table("nominations")
    )


def expand_votes(
    spark: SparkSession, data_dir: StoreSource, election_id: int | None = None
) -> DataFrame:
    """Explode the published counts into one row per first or second vote."""
    return sheets.expand_votes(
        get_sheet_counts(open_snapshot(spark, data_dir), election_id)
    )


def seats_from_result_sheets(
    spark: SparkSession,
    data_dir: StoreSource,
    election_id: int | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Allocate seats for past elections from published counts, without using individual votes."""
    snapshot = open_snapshot(spark, data_dir)
    standings = compute_standings_from_counts(
        snapshot, get_sheet_counts(snapshot, election_id)
    )
    return seats.party_seats(build_worksheet_from_standings(snapshot, standings, rules))


def _store_sheets(txn: Update, incoming_df: DataFrame) -> list[DataFrame]:
    """Upsert or quarantine each sheet. Return the valid sheets and their election-district keys."""
    rejection_reason = first_matching_label(
        {
            "malformed_line": "unparsed_line IS NOT NULL",
            "unknown_election": "NOT known_election",
            "unknown_district": "NOT known_district",
        }
    )
    flagged_df = flag_known_place(incoming_df, *txn.tables("elections", "districts"))
    flagged_df = flagged_df.withColumn("reason", rejection_reason).drop(
        "known_election", "known_district"
    )
    value_columns = incoming_df.drop(*sheets.SHEET_KEY, "unparsed_line").columns
    valid_df = flagged_df.filter("reason IS NULL").select(
        *sheets.SHEET_KEY, *map(quoted, value_columns)
    )
    txn.replace("rejected_sheets", flagged_df.filter("reason IS NOT NULL"))
    txn.replace("rejected_cells", sheets.malformed_cells(valid_df))

    keys_df = materialize(valid_df.select(ELECTION_DISTRICT_KEY).distinct(), "places")
    merged_df = valid_df
    if txn.holds("result_sheets"):
        unchanged_df = txn.table("result_sheets").join(
            keys_df, ELECTION_DISTRICT_KEY, "left_anti"
        )
        merged_df = valid_df.unionByName(unchanged_df, allowMissingColumns=True)
    txn.replace("result_sheets", merged_df)
    return [valid_df, keys_df]


def _upsert_district_results(txn: Update, incoming_df: DataFrame) -> list[DataFrame]:
    """Upsert sheets, votes and tallies by election and district. Return the keys and new counts."""
    has_current_tallies = votes.is_up_to_date(txn, "first_valid")
    valid_df, keys_df = _store_sheets(txn, incoming_df)
    sheet_counts_df = sheets.compute_sheet_counts(
        valid_df, *txn.tables("nominations", "parties")
    )
    new_counts_df = votes.replace_district_votes(
        txn, keys_df, materialize(sheet_counts_df, "sheet-counts")
    )
    new_counts_df = materialize(new_counts_df, "counts")

    referenced_tables = {name: txn.table(name) for name in constraints.ID_COLUMNS}
    txn.replace(
        "vote_violations",
        constraints.count_vote_violations(new_counts_df, referenced_tables),
    )
    existing_df = (
        votes.read_tallied_counts(txn) if has_current_tallies else votes.recount(txn)
    )
    write_vote_counts(
        txn,
        existing_df.join(keys_df, ELECTION_DISTRICT_KEY, "left_anti").unionByName(
            new_counts_df
        ),
    )
    return [keys_df, new_counts_df]


def load_result_sheets(
    spark: SparkSession,
    data_dir: str,
    input_dir: str,
    store_dir: str | None = None,
    district_id: int | None = None,
) -> DataFrame:
    """Load published result files as individual votes and refresh the tallies.

    ``input_dir`` holds CSV files partitioned by ``election_id=<id>``. Each valid sheet, optionally
    filtered by ``district_id``, overwrites the bulk and archived votes for its election and
    district. Other votes and the ballot box are unchanged. Tallies are recomputed from the written
    votes, and unresolved IDs are reported in ``vote_violations``. Invalid input is quarantined in
    ``rejected_sheets`` and ``rejected_cells``. All changes are committed atomically, so a rerun
    never duplicates votes. Returns the new counts for the loaded elections and districts.
    """
    incoming_df = filter_by_ids(
        read_result_files(spark, input_dir), district_id=district_id
    )
    with Store(spark, data_dir).branch(store_dir).update() as txn:
        _, counts_df = _upsert_district_results(txn, incoming_df)
    return counts_df


def replace_district_results(
    spark: SparkSession, data_dir: str, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply corrected result files to a populated store and report the changes.

    Files are loaded as in ``load_result_sheets``, so the result is the same if they arrive twice,
    one district at a time, or after their election was archived. Returns every stored count with
    ``votes_before``, ``votes_after`` and an ``is_replaced`` flag for its election and district.
    """
    store = Store(spark, data_dir).branch(store_dir)
    with store.update() as txn:
        before_df = votes.recount(txn)
        keys_df, _ = _upsert_district_results(txn, read_result_files(spark, input_dir))
    comparison_df = flag_matches(
        tally.upsert_counts(before_df, votes.recount(store)), keys_df, "is_replaced"
    )
    return comparison_df.selectExpr(
        *COUNT_KEY,
        "stored_votes AS votes_before",
        "new_votes AS votes_after",
        "is_replaced",
    )


def export_result_files(
    spark: SparkSession,
    data_dir: StoreSource,
    output_dir: str | None = None,
    election_id: int | None = None,
) -> DataFrame:
    """Export one or all counted elections, each as a wide result file with one row per district.

    Each metric is paired with its previous-election value. Files in ``output_dir`` are replaced
    atomically and can be loaded by ``load_result_sheets``. Returns them read back and unpivoted.
    """
    snapshot = open_snapshot(spark, data_dir)
    party_keys_df = exports.get_party_keys(snapshot.table("parties"))
    metric_columns = exports.get_metric_columns(
        row.party_key for row in party_keys_df.collect()
    )
    counts_df = tally.sum_votes(
        filter_by_elections(
            votes.get_current_counts(snapshot),
            *get_current_and_previous_ids(election_id),
        )
    )
    district_rows_df = exports.build_district_rows(
        materialize(counts_df, "counts"),
        votes.get_current_eligible_counts(snapshot),
        *snapshot.tables("elections", "districts", "nominations"),
        party_keys_df,
        metric_columns,
    )
    wide_df = exports.pivot_with_previous_election(
        materialize(district_rows_df, "result-lines"), metric_columns
    )
    output_dir = output_dir or new_scratch_path(spark, "result-files")
    exported_df = publish_result_files(
        filter_by_ids(wide_df, election_id=election_id), output_dir, election_id
    )
    return exports.unpivot_metrics(exported_df, metric_columns)
