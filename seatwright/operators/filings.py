"""Validate district and candidate filings and match them to existing records.

Names are matched exactly: differences in case, whitespace or Unicode normalization produce distinct
persons and parties. Records with the same name and birth year are treated as one person.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwright.functions.records import first_matching_label
from seatwright.functions.text import empty_to_null, parse_number
from seatwright.operators.hot_keys import salt_hot_keys
from seatwright.operators.joins import flag_matches, never_broadcast
from seatwright.operators.lookups import get_or_create_ids
from seatwright.sources.scratch import materialize

LINE_COLUMNS = [
    "last_name",
    "first_name",
    "birth_year",
    "election_date",
    "district_id",
    "party_name",
    "state_code",
    "list_position",
]
PERSON_KEY = ["first_name", "last_name", "birth_year"]
PARTY_LIST_KEY = ["election_id", "state_id", "party_name"]
NOMINATION_COLUMNS = [
    "election_id",
    "candidate_id",
    *PERSON_KEY,
    "party_id",
    "district_id",
    "list_state_id",
    "list_position",
]


def validate_district_lines(lines: DataFrame, states: DataFrame) -> DataFrame:
    """Deduplicate district lines, adding ``state_id`` and a rejection ``reason`` if invalid."""
    state_ids = states.groupBy("state_name").agg(F.expr("min(state_id) AS state_id"))
    rejection_reason = first_matching_label(
        {
            "malformed_line": "unparsed_line IS NOT NULL",
            "bad_number": "district_id IS NULL",
            "unknown_state": "state_id IS NULL",
        }
    )
    has_conflict = "count_if(reason IS NULL) OVER (PARTITION BY district_id) > 1"
    return (
        lines.select("district_number", "district_name", "state_name", "unparsed_line")
        .distinct()
        .fillna({"district_name": ""})
        .withColumn("district_id", F.expr("try_cast(district_number AS bigint)"))
        .join(state_ids, "state_name", "left")
        .withColumn("reason", rejection_reason)
        .withColumn(
            "reason", F.expr(f"coalesce(reason, if({has_conflict}, 'conflict', NULL))")
        )
    )


def normalize_lines(candidate_lines: DataFrame) -> DataFrame:
    """Select the candidate line columns and convert empty strings to null."""
    normalized_columns = {
        name: empty_to_null(name) for name in LINE_COLUMNS if name != "district_id"
    }
    return candidate_lines.select(*LINE_COLUMNS).withColumns(normalized_columns)


def _with_election_and_state(
    lines: DataFrame, elections: DataFrame, states: DataFrame
) -> DataFrame:
    election_lookup = elections.selectExpr(
        "election_id", "date_format(election_date, 'yyyy-MM-dd') AS election_date"
    )
    state_lookup = states.select("state_id", "state_code")
    return lines.join(election_lookup, "election_date", "left").join(
        state_lookup, "state_code", "left"
    )


def validate_lines(
    lines: DataFrame, elections: DataFrame, states: DataFrame, districts: DataFrame
) -> DataFrame:
    """Deduplicate normalized lines, adding a ``copies`` count and any rejection ``reason``."""
    rejection_reason = first_matching_label(
        {
            "no_name": "first_name IS NULL OR last_name IS NULL",
            "bad_birth_year": "year IS NULL",
            "unknown_election": "election_id IS NULL",
            "unknown_district": "district_id IS NOT NULL AND NOT known_district",
            "unknown_state": "state_code IS NOT NULL AND state_id IS NULL",
            "bad_position": "is_on_list AND position IS NULL",
        }
    )
    parsed_columns = {
        "year": parse_number("birth_year"),
        "position": parse_number("list_position"),
        "is_on_list": F.expr("party_name IS NOT NULL AND state_code IS NOT NULL"),
    }
    distinct_lines = lines.groupBy(*LINE_COLUMNS).agg(F.expr("count(*) AS copies"))
    enriched = _with_election_and_state(distinct_lines, elections, states)
    enriched = flag_matches(enriched, districts.select("district_id"), "known_district")
    return enriched.withColumns(parsed_columns).withColumn("reason", rejection_reason)


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation."""
    return validated_lines.filter("reason IS NOT NULL").select(
        *LINE_COLUMNS, "reason", "copies"
    )


def get_accepted_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the valid lines with typed columns.

    Lines that differed only in number formatting become duplicates.
    """
    return validated_lines.filter("reason IS NULL").selectExpr(
        "election_id",
        "first_name",
        "last_name",
        "cast(year AS int) AS birth_year",
        "party_name",
        "district_id",
        "if(is_on_list, state_id, NULL) AS list_state_id",
        "if(is_on_list, cast(position AS int), NULL) AS list_position",
    )


def extract_persons(lines: DataFrame) -> DataFrame:
    """Count normalized lines (``line_count``) for each person with a full name and birth year."""
    return (
        lines.withColumn("birth_year", parse_number("birth_year").cast("int"))
        .dropna(subset=PERSON_KEY)
        .groupBy(*PERSON_KEY)
        .agg(F.expr("count(*) AS line_count"))
    )


def extract_party_lists(
    lines: DataFrame, elections: DataFrame, states: DataFrame
) -> DataFrame:
    """Extract distinct party lists from normalized lines, with ``status`` 'loaded' if resolved."""
    status = first_matching_label(
        {
            "unknown_state": "state_id IS NULL",
            "unknown_election": "election_id IS NULL",
            "no_party": "party_name IS NULL",
        },
        otherwise="loaded",
    )
    key_columns = ["state_code", "party_name", "election_date"]
    distinct_lists = (
        lines.filter("state_code IS NOT NULL").select(*key_columns).distinct()
    )
    return _with_election_and_state(distinct_lists, elections, states).select(
        *key_columns, "state_id", "election_id", status.alias("status")
    )


def get_known_candidates(candidates: DataFrame, nominations: DataFrame) -> DataFrame:
    """Return the distinct candidates from the candidate and nomination tables."""
    return candidates.unionByName(
        nominations.select("candidate_id", *PERSON_KEY)
    ).distinct()


def append_new_rows(existing: DataFrame, rows_with_ids: DataFrame) -> DataFrame:
    """Append the rows that ``get_or_create_ids`` assigned a new id to the existing table."""
    new_rows = rows_with_ids.filter("stored_id IS NULL")
    return existing.unionByName(new_rows, allowMissingColumns=True).select(
        *existing.columns
    )


def _merge(
    existing: DataFrame, incoming: DataFrame, key: list[str], id_column: str
) -> DataFrame:
    incoming_keys = incoming.select(*key).distinct()
    return append_new_rows(
        existing, get_or_create_ids(incoming_keys, existing, key, id_column)
    )


def merge_parties(parties: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the party table with any new party names from ``incoming`` appended."""
    return _merge(
        parties, incoming.filter("party_name IS NOT NULL"), ["party_name"], "party_id"
    )


def merge_candidates(candidates: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the candidate table with any new persons from ``incoming`` appended."""
    return _merge(candidates, incoming, PERSON_KEY, "candidate_id")


def merge_party_lists(party_lists: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the party list table with any new lists from ``incoming`` appended."""
    return _merge(party_lists, incoming, PARTY_LIST_KEY, "list_id")


def merge_nominations(nominations: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the nomination table with any new nominations from ``incoming`` appended."""
    return _merge(nominations, incoming, NOMINATION_COLUMNS, "nomination_id")


def _ids(merged: DataFrame, existing: DataFrame, key: Column, entity: str) -> DataFrame:
    """Return the ``<entity>_id`` for each key in ``merged``, flagging ids created by the merge."""
    id_column = f"{entity}_id"
    max_existing_id = existing.selectExpr(f"greatest(max({id_column}), 0L)").scalar()
    ids = merged.groupBy(key).agg(F.min(id_column).alias(id_column))
    return ids.withColumn(f"is_new_{entity}", F.col(id_column) > max_existing_id)


def with_party_ids(
    lines: DataFrame, merged: DataFrame, existing: DataFrame
) -> DataFrame:
    """Add ``party_id`` and ``is_new_party``, given the party table after and before a merge."""
    # Materialize so Spark can broadcast the ids if small, or otherwise split skewed join partitions.
    ids = materialize(_ids(merged, existing, F.col("party_name"), "party"), "party-ids")
    return lines.join(ids, "party_name", "left").fillna({"is_new_party": False})


def with_candidate_ids(
    lines: DataFrame, merged: DataFrame, existing: DataFrame
) -> DataFrame:
    """Deduplicate lines and add ``candidate_id`` and ``is_new_candidate``.

    ``merged`` and ``existing`` are the candidate table after and before a merge.
    """
    person_key = F.struct(*PERSON_KEY).alias("person")
    ids = _ids(merged, existing, person_key, "candidate")
    lines, ids = salt_hot_keys(
        lines.select("*", person_key), ids, "person", *lines.columns
    )
    return (
        lines.distinct()
        .join(never_broadcast(ids), ["person", "salt"])
        .drop("person", "salt")
    )


def get_candidacies(nominations: DataFrame) -> DataFrame:
    """Return the distinct district candidacies. Independents have a null ``party_id``."""
    district_nominations = nominations.filter("district_id IS NOT NULL")
    return district_nominations.select(
        "election_id", "district_id", "candidate_id", "party_id"
    ).distinct()


def get_list_entries(nominations: DataFrame, parties: DataFrame) -> DataFrame:
    """Return the candidates on each party list with their positions."""
    return (
        nominations.dropna(subset=["list_state_id", "list_position"])
        .join(parties, "party_id")
        .withColumnRenamed("list_state_id", "state_id")
        .select(*PARTY_LIST_KEY, "candidate_id", "list_position")
    )


def list_positions(entries: DataFrame, party_lists: DataFrame) -> DataFrame:
    """Return the distinct list entries with their ``list_id``."""
    matched_entries = entries.join(party_lists, PARTY_LIST_KEY)
    return matched_entries.select("list_id", "candidate_id", "list_position").distinct()
