"""Parse and validate published result sheets: one wide row of string counts per polling station.

A count column is named ``<party>_s1`` for first votes or ``<party>_s2`` for second votes, with the
party name in lower case. The set of parties is inferred from the input columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.functions.text import parse_number, parse_numbers, quoted
from seatwright.operators.contests import get_district_nominees
from seatwright.operators.fanout import repeat_rows
from seatwright.operators.lookups import flag_known_place
from seatwright.operators.tally import sum_votes
from seatwright.schemas import (
    COUNT_KEY,
    FIRST_VOTE,
    ELECTION_DISTRICT_KEY,
    PLACEHOLDER_ID,
    SECOND_VOTE,
)

SHEET_KEY = ["sheet_id", *ELECTION_DISTRICT_KEY]
SUFFIXES = {FIRST_VOTE: "_s1", SECOND_VOTE: "_s2"}

# These columns follow the party naming pattern but hold totals.
SUMMARY_PREFIXES = ("invalid", "valid", "others")


def get_party_columns(sheets: DataFrame, kind: str) -> list[str]:
    """Return the party column names for the given vote kind."""
    suffix = SUFFIXES[kind]
    return [
        name
        for name in sheets.columns
        if name.endswith(suffix) and name.removesuffix(suffix) not in SUMMARY_PREFIXES
    ]


def get_count_columns(sheets: DataFrame) -> list[str]:
    """Return the names of all columns that hold counts for the sheet's election."""
    suffixes = tuple(SUFFIXES.values())
    return [
        "voters",
        "voted",
        *(name for name in sheets.columns if name.endswith(suffixes)),
    ]


def _get_vote_columns(sheets: DataFrame) -> list[str]:
    """Return the invalid-vote and party column names, each of which maps to a single choice."""
    invalid_columns = [f"invalid{suffix}" for suffix in SUFFIXES.values()]
    return invalid_columns + [
        name for kind in SUFFIXES for name in get_party_columns(sheets, kind)
    ]


def _unpivot_cells(
    wide_df: DataFrame, id_columns: list[str], value_columns: list[str], **labels: list
) -> DataFrame:
    """Unpivot to one row per ``cell``. Each list in ``labels`` holds one label per value column."""
    explode_expr = f"posexplode(array({', '.join(map(quoted, value_columns))})) AS (position, cell)"
    label_columns = [
        F.get(F.lit(values), "position").alias(name) for name, values in labels.items()
    ]
    return wide_df.selectExpr(*id_columns, explode_expr).select(
        *id_columns, *label_columns, "cell"
    )


def _unpivot_vote_cells(wide_df: DataFrame, id_columns: list[str]) -> DataFrame:
    vote_columns = _get_vote_columns(wide_df)
    kinds = [
        FIRST_VOTE if name.endswith(SUFFIXES[FIRST_VOTE]) else SECOND_VOTE
        for name in vote_columns
    ]
    prefixes = [name.rpartition("_")[0] for name in vote_columns]
    return _unpivot_cells(
        wide_df, id_columns, vote_columns, kind=kinds, prefix=prefixes
    ).selectExpr(
        *id_columns,
        "kind",
        "nullif(prefix, 'invalid') AS party_key",
        "prefix = 'invalid' AS is_invalid",
        "cell",
    )


def malformed_cells(sheets: DataFrame) -> DataFrame:
    """Return the count cells that are neither blank nor numeric."""
    count_columns = get_count_columns(sheets)
    cells = _unpivot_cells(sheets, SHEET_KEY, count_columns, column_name=count_columns)
    return cells.filter(parse_number("cell", blank=0).isNull())


def unpivot_results(sheets: DataFrame) -> DataFrame:
    """Unpivot the parseable party and invalid-vote cells. The latter have a null ``party_key``."""
    cells = _unpivot_vote_cells(sheets, SHEET_KEY).withColumn(
        "votes", parse_number("cell")
    )
    return cells.filter("votes IS NOT NULL").drop("cell")


def resolve_counts(
    sheets: DataFrame, nominations: DataFrame, parties: DataFrame
) -> DataFrame:
    """Sum each vote column per district and resolve it to a party or its district nominee.

    Multiple matches resolve to the lowest id and unmatched columns to the placeholder id, so the
    joins never drop or duplicate votes. Sheets are aggregated first, so only sums are unpivoted.
    """
    sum_exprs = [
        F.sum(parse_number(name)).alias(name) for name in _get_vote_columns(sheets)
    ]
    party_ids = parties.groupBy(F.expr("lower(party_name) AS party_key")).agg(
        F.expr("min(party_id) AS party_id")
    )
    candidate_ids = nominations.groupBy(*ELECTION_DISTRICT_KEY, "party_id").agg(
        F.expr("min(candidate_id) AS candidate_id")
    )
    choice_expr = "if(kind = 'first', candidate_id, party_id)"
    return (
        _unpivot_vote_cells(
            sheets.groupBy(*ELECTION_DISTRICT_KEY).agg(*sum_exprs),
            ELECTION_DISTRICT_KEY,
        )
        .filter("cell IS NOT NULL")
        .join(party_ids, "party_key", "left")
        .join(candidate_ids, [*ELECTION_DISTRICT_KEY, "party_id"], "left")
        .selectExpr(
            *ELECTION_DISTRICT_KEY,
            "kind",
            "party_key",
            "is_invalid",
            f"coalesce({choice_expr}, {PLACEHOLDER_ID}) AS choice_id",
            f"{choice_expr} IS NOT NULL AS is_matched",
            "cell AS votes",
        )
    )


def split_other_votes(sheets: DataFrame, nominations: DataFrame) -> DataFrame:
    """Distribute each sheet's ``others_s1`` votes evenly among the district's independents.

    The remainder is assigned one vote at a time in ascending candidate id order. If the district
    has no independents, all of these votes go to the placeholder id.
    """
    partition_clause = "PARTITION BY election_id, district_id"
    independents = (
        get_district_nominees(nominations)
        .filter("party_id IS NULL")
        .selectExpr(
            *ELECTION_DISTRICT_KEY,
            "candidate_id",
            f"row_number() OVER ({partition_clause} ORDER BY candidate_id) AS turn",
            f"count(*) OVER ({partition_clause}) AS sharers",
        )
    )
    return (
        sheets.select(*SHEET_KEY, parse_number("others_s1").alias("pooled"))
        .filter("pooled > 0")
        .join(independents, ELECTION_DISTRICT_KEY, "left")
        .fillna({"candidate_id": PLACEHOLDER_ID, "turn": 1, "sharers": 1})
        .withColumn(
            "votes", F.expr("pooled div sharers + if(turn <= pooled % sharers, 1, 0)")
        )
        .filter("votes > 0")
        .select(*SHEET_KEY, "candidate_id", "votes")
    )


def compute_sheet_counts(
    sheets: DataFrame, nominations: DataFrame, parties: DataFrame
) -> DataFrame:
    """Convert result sheets to vote counts. Invalid votes use the placeholder id."""
    resolved_counts = resolve_counts(sheets, nominations, parties).filter("votes > 0")
    other_counts = split_other_votes(sheets, nominations).selectExpr(
        *ELECTION_DISTRICT_KEY,
        "'first' AS kind",
        "candidate_id AS choice_id",
        "false AS is_invalid",
        "votes",
    )
    return sum_votes(
        resolved_counts.select(*COUNT_KEY, "votes").unionByName(other_counts)
    )


def expand_votes(counts: DataFrame) -> DataFrame:
    """Explode ``counts`` to one row per vote, with ``vote_no`` starting at 1 for each input row."""
    return repeat_rows(counts, "votes", "vote_no")


def audit_sheets(
    sheets: DataFrame, elections: DataFrame, districts: DataFrame
) -> DataFrame:
    """Run data quality checks and return one row per sheet and failed check.

    Blank cells count as 0, and totals are checked only if the sheet has no malformed cells.
    ``amount`` is the number of malformed cells or the discrepancy in a total.
    """
    count_columns = get_count_columns(sheets)
    diff_exprs = {"over_turnout": "greatest(voted - voters, 0)"}
    for kind, suffix in SUFFIXES.items():
        sum_expr = " + ".join(
            map(quoted, [*get_party_columns(sheets, kind), f"others{suffix}"])
        )
        diff_exprs[f"{kind}_total"] = f"valid{suffix} + invalid{suffix} - voted"
        diff_exprs[f"{kind}_sum"] = f"{sum_expr} - valid{suffix}"
    check_exprs = {
        "unknown_place": "if(known_place, 0L, 1L)",
        "malformed_cells": "cast(malformed AS bigint)",
        **{name: f"if(malformed = 0, {expr}, 0)" for name, expr in diff_exprs.items()},
    }
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in check_exprs.items())
    count_exprs = [
        f"get(numbers, {index}) AS {quoted(name)}"
        for index, name in enumerate(count_columns)
    ]
    return (
        flag_known_place(sheets, elections, districts)
        .withColumn("numbers", parse_numbers(count_columns, blank=0))
        .selectExpr(
            *SHEET_KEY,
            *count_exprs,
            "known_election AND known_district AS known_place",
            "size(numbers) - size(array_compact(numbers)) AS malformed",
        )
        .selectExpr(
            *SHEET_KEY, f"stack({len(check_exprs)}, {stack_args}) AS (problem, amount)"
        )
        .filter("amount <> 0")
    )
