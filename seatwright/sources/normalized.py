"""Schemas and transformations for election data from a fully normalized relational database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.functions.records import first_matching_label
from seatwright.schemas import TABLE_SCHEMAS

_VOTES_SCHEMA = """vote_id bigint, is_invalid boolean NOT NULL, choice_id bigint, district_id bigint,
            election_id bigint"""

# Schemas of the eleven tables, with columns in dump order.
NORMALIZED_SCHEMAS = {
    **{
        name: TABLE_SCHEMAS[name]
        for name in ("elections", "states", "districts", "parties", "voters")
    },
    "candidates": """
        candidate_id bigint NOT NULL, first_name string NOT NULL, last_name string NOT NULL,
        birth_year int NOT NULL""",
    "candidacies": """
        election_id bigint NOT NULL, candidate_id bigint NOT NULL, district_id bigint NOT NULL,
        party_id bigint""",
    "party_lists": """
        list_id bigint NOT NULL, party_id bigint NOT NULL, election_id bigint NOT NULL,
        list_state_id bigint NOT NULL""",
    "list_positions": """
        list_id bigint NOT NULL, candidate_id bigint NOT NULL, list_position int NOT NULL""",
    "first_votes": _VOTES_SCHEMA,
    "second_votes": _VOTES_SCHEMA,
}

# Schema variants for databases that leave seat quotas and chart order to the application.
MINIMAL_SCHEMAS = {
    "states": "state_id bigint NOT NULL, state_name string NOT NULL",
    "parties": "party_id bigint NOT NULL, party_name string NOT NULL, is_minority boolean",
}


def enrich_states(tables: Mapping[str, DataFrame], quotas_df: DataFrame) -> DataFrame:
    """Add state codes and base seats to the minimal states table."""
    error_expr = "raise_error(concat('No base seats for state: ', state_id))"
    return (
        tables["states"]
        .join(quotas_df.drop("state_name"), "state_id", "left")
        .selectExpr(
            "state_id",
            "state_code",
            "state_name",
            f"coalesce(base_seats, {error_expr}) AS base_seats",
        )
    )


def enrich_parties(tables: Mapping[str, DataFrame], chart_df: DataFrame) -> DataFrame:
    """Add the national chart's display order to the minimal parties table, joining on name."""
    display_order_df = chart_df.select("party_name", "display_order")
    enriched_df = tables["parties"].join(display_order_df, "party_name", "left")
    return enriched_df.select("party_id", "party_name", "is_minority", "display_order")


def party_lists(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add the join keys used to match later candidate files to the party lists."""
    party_names_df = (
        tables["parties"]
        .groupBy("party_id")
        .agg(F.min("party_name").alias("party_name"))
    )
    enriched_df = tables["party_lists"].join(party_names_df, "party_id", "left")
    return enriched_df.withColumn("state_id", F.col("list_state_id"))


def nominations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build one nomination per candidacy and per list position, without assigning IDs.

    ``reason`` identifies any unresolved reference. Candidates are deduplicated by ID, keeping the
    first in name order.
    """
    person = F.min(F.struct("last_name", "first_name", "birth_year")).alias("person")
    candidates_df = tables["candidates"].groupBy("candidate_id").agg(person)
    list_positions_df = tables["list_positions"].join(
        tables["party_lists"], "list_id", "left"
    )
    reasons = {
        "unknown_list": "election_id IS NULL",
        "unknown_candidate": "last_name IS NULL",
    }
    return (
        tables["candidacies"]
        .unionByName(list_positions_df, allowMissingColumns=True)
        .join(candidates_df.select("candidate_id", "person.*"), "candidate_id", "left")
        .withColumn("reason", first_matching_label(reasons))
    )
