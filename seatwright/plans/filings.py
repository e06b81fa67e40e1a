"""Store initialization and ingestion of candidate, party and party list filings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwright.operators import filings
from seatwright.operators.joins import flag_matches
from seatwright.operators.lookups import get_or_create_ids
from seatwright.sources import seeds
from seatwright.sources.csv_files import (
    CANDIDATE_FILE_FORMAT,
    DISTRICT_FILE_FORMAT,
    read_csv_files,
)
from seatwright.sources.scratch import materialize, new_scratch_path
from seatwright.sources.store import Snapshot, StoreSource, Store, Update, open_snapshot


def _read_candidate_lines(source: Snapshot) -> DataFrame:
    return filings.normalize_lines(source.table("candidate_file"))


def _build_seed_tables(
    spark: SparkSession, data_dir: str | None
) -> dict[str, DataFrame]:
    tables = {
        name: seeds.build_placeholder_row(spark, name)
        for name in ("parties", "candidates")
    }
    if data_dir is not None:
        source = Store(spark, data_dir)
        return tables | {name: source.table(name) for name in ("elections", "states")}
    tables["parties"] = tables["parties"].unionByName(seeds.german(spark, "parties"))
    return tables | {
        name: seeds.german(spark, name) for name in ("elections", "states")
    }


def load_district_file(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    data_dir: str | None = None,
) -> DataFrame:
    """Initialize a store with elections, states, placeholder rows and districts from a CSV file.

    Elections and states are copied from ``data_dir``. If it is omitted, the built-in German seed
    data is used, including the parties of the German chart. Existing store contents are replaced.
    Lines with an unknown state or an invalid or conflicting district number are written to
    ``rejected_districts``. Returns the loaded districts joined with their states.
    """
    lines = read_csv_files(spark, input_dir, DISTRICT_FILE_FORMAT)
    seed_tables = _build_seed_tables(spark, data_dir)
    store = Store(spark, store_dir or new_scratch_path(spark, "store"))
    with store.update(reset=True) as update:
        for name, df in seed_tables.items():
            update.replace(name, df)
        validated = filings.validate_district_lines(lines, seed_tables["states"])
        valid_districts = validated.filter("reason IS NULL").select(
            "district_id", "district_name", "state_id"
        )
        update.replace("districts", valid_districts)
        update.replace("rejected_districts", validated.filter("reason IS NOT NULL"))

    return (
        store.table("districts")
        .join(store.table("states"), "state_id")
        .select("district_id", "district_name", "state_id", "state_code", "base_seats")
    )


def candidate_file_rejects(spark: SparkSession, data_dir: StoreSource) -> DataFrame:
    """Return the candidate lines that fail validation, each with its first rejection reason."""
    source = open_snapshot(spark, data_dir)
    tables = source.tables("elections", "states", "districts")
    return filings.get_rejected_lines(
        filings.validate_lines(_read_candidate_lines(source), *tables)
    )


def merge_parties(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge all filed party names into ``parties`` and return every party with an ``is_new`` flag."""
    source = Store(spark, data_dir)
    store = source.branch(store_dir)
    with store.update() as update:
        existing = update.table("parties")
        update.replace(
            "parties", filings.merge_parties(existing, _read_candidate_lines(source))
        )
    merged = flag_matches(
        store.table("parties"), existing.select("party_id"), "was_stored"
    )
    return merged.selectExpr(
        "party_id", "party_name", "is_minority", "NOT was_stored AS is_new"
    )


def merge_candidates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Get or create one ``candidates`` row per filed person, deduplicated across elections.

    Returns the filed persons with their ids. ``stored_id`` is null for new candidates.
    """
    source = Store(spark, data_dir)
    with source.branch(store_dir).update() as update:
        existing = filings.get_known_candidates(
            *update.tables("candidates", "nominations")
        )
        persons = filings.extract_persons(_read_candidate_lines(source))
        persons = get_or_create_ids(
            persons, existing, filings.PERSON_KEY, "candidate_id"
        )
        persons = materialize(persons, "persons")
        update.replace("candidates", filings.append_new_rows(existing, persons))
    return persons.select(
        "candidate_id", *filings.PERSON_KEY, "stored_id", "line_count"
    )


def load_party_lists(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Add one ``party_lists`` row per filed party, state and election.

    Unresolved lists are written to ``skipped_party_lists``. Returns both loaded and skipped lists,
    distinguished by ``status``.
    """
    source = Store(spark, data_dir)
    store = source.branch(store_dir)
    with store.update() as update:
        filed_lists = filings.extract_party_lists(
            _read_candidate_lines(source), *update.tables("elections", "states")
        )
        filed_lists = materialize(filed_lists, "party-lists")
        update.replace("skipped_party_lists", filed_lists.filter("status <> 'loaded'"))
        existing = update.table("party_lists")
        loaded = filed_lists.filter("status = 'loaded'")
        update.replace("party_lists", filings.merge_party_lists(existing, loaded))
    lists_with_ids = filed_lists.join(
        store.table("party_lists"), filings.PARTY_LIST_KEY, "left"
    )
    return lists_with_ids.select(*filed_lists.columns, "list_id")


def _merge_parties_and_candidates(update: Update, lines: DataFrame) -> DataFrame:
    """Merge the parties and candidates from accepted lines, and return the lines with their ids."""
    parties = update.table("parties")
    candidates = filings.get_known_candidates(
        *update.tables("candidates", "nominations")
    )
    update.replace("parties", filings.merge_parties(parties, lines))
    update.replace("candidates", filings.merge_candidates(candidates, lines))

    lines = filings.with_candidate_ids(lines, update.table("candidates"), candidates)
    return filings.with_party_ids(lines, update.table("parties"), parties)


def _merge_nominations(update: Update, loaded: DataFrame) -> None:
    """Merge loaded lines into ``nominations`` and refresh the tables derived from it."""
    existing = update.table("nominations")
    update.replace("nominations", filings.merge_nominations(existing, loaded))

    nominations = existing.select(*filings.NOMINATION_COLUMNS).unionByName(
        loaded.select(*filings.NOMINATION_COLUMNS)
    )
    entries = filings.get_list_entries(nominations, update.table("parties"))
    update.replace("candidacies", filings.get_candidacies(nominations))
    update.replace(
        "party_lists", filings.merge_party_lists(update.table("party_lists"), entries)
    )
    update.replace(
        "list_positions", filings.list_positions(entries, update.table("party_lists"))
    )


def load_candidate_files(
    spark: SparkSession, data_dir: str, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the candidate CSV files in ``input_dir``, reusing existing candidates and parties.

    Merges them into ``parties``, ``candidates``, ``nominations``, ``candidacies``, ``party_lists``
    and ``list_positions`` in one transaction. Existing ids are preserved, so the load is
    idempotent. Invalid lines are written to ``rejected_candidate_lines`` with a reason. Returns
    the accepted records with their ids.
    """
    raw_lines = read_csv_files(spark, input_dir, CANDIDATE_FILE_FORMAT)
    malformed = (
        raw_lines.filter("unparsed_line IS NOT NULL")
        .groupBy("unparsed_line")
        .agg(F.expr("'malformed_line' AS reason"), F.expr("count(*) AS copies"))
    )
    lines = filings.normalize_lines(raw_lines.filter("unparsed_line IS NULL"))
    with Store(spark, data_dir).branch(store_dir).update() as update:
        validated = filings.validate_lines(
            lines, *update.tables("elections", "states", "districts")
        )
        validated = materialize(validated, "checked-lines")
        rejected = filings.get_rejected_lines(validated).unionByName(
            malformed, allowMissingColumns=True
        )
        update.replace("rejected_candidate_lines", rejected)

        loaded = _merge_parties_and_candidates(
            update, filings.get_accepted_lines(validated)
        )
        loaded = materialize(loaded, "loaded-lines")
        _merge_nominations(update, loaded)

    return loaded.select(
        "election_id",
        "candidate_id",
        *filings.PERSON_KEY,
        "party_id",
        "party_name",
        "district_id",
        "list_state_id",
        "list_position",
        "is_new_candidate",
        "is_new_party",
    )
