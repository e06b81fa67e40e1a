"""The store's integrity constraints. Parquet enforces none, so they are checked after loading."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.functions.text import trim_token_padding
from seatwright.operators.joins import flag_matches
from seatwright.operators.tally import split_choice_column
from seatwright.schemas import PLACEHOLDER_ID


@dataclass(frozen=True)
class TableRules:
    """Integrity constraints for one table.

    Attributes:
        references: Foreign key columns, each mapped to the table where its non-null ids must exist.
        max_lengths: Maximum length of each text column, in code points.
        not_null: Columns that must not be null.
        unique: Columns that must not contain duplicate values.
    """

    references: Mapping[str, str] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()


_PLACE_REFERENCES = {"election_id": "elections", "district_id": "districts"}
_NAME_LENGTHS = {"first_name": 60, "last_name": 60}

RULES = {
    "states": TableRules(max_lengths={"state_name": 30}),
    "districts": TableRules({"state_id": "states"}, {"district_name": 150}),
    "parties": TableRules(max_lengths={"party_name": 30}),
    "nominations": TableRules(
        {**_PLACE_REFERENCES, "party_id": "parties", "list_state_id": "states"},
        _NAME_LENGTHS,
    ),
    "votes": TableRules(
        {**_PLACE_REFERENCES, "party_id": "parties", "candidate_id": "nominations"},
        not_null=("election_id", "district_id"),
    ),
    "voters": TableRules(
        {
            "district_id": "districts",
            "first_election": "elections",
            "last_election": "elections",
            "last_voted": "elections",
        },
        {**_NAME_LENGTHS, "address": 100, "gender": 1},
        unique=("voter_id",),
    ),
    "tokens": TableRules(_PLACE_REFERENCES, {"token": 128}, unique=("token",)),
}

# The id column of each table referenced by a foreign key.
ID_COLUMNS = {
    "elections": "election_id",
    "states": "state_id",
    "districts": "district_id",
    "parties": "party_id",
    "nominations": "candidate_id",
}


def _apply_exemptions(table_name: str, df: DataFrame) -> DataFrame:
    """Remove exempt values: token padding and the placeholder candidate, which is never nominated."""
    if table_name == "tokens":
        return df.withColumn("token", trim_token_padding())
    if table_name == "votes":
        return df.withColumn(
            "candidate_id", F.expr(f"nullif(candidate_id, {PLACEHOLDER_ID})")
        )
    return df


def _build_violation_report(
    table_name: str, df: DataFrame, aggregations: Mapping[tuple[str, str], str]
) -> DataFrame:
    """Return one row per column and rule, each computed by an aggregate expression over ``df``."""
    entries = ", ".join(
        f"struct('{column}' AS column_name, '{rule}' AS rule, coalesce({agg_sql}, 0L) AS violations)"
        for (column, rule), agg_sql in aggregations.items()
    )
    return df.selectExpr(f"array({entries}) AS entries").selectExpr(
        f"'{table_name}' AS table_name", "inline(entries)"
    )


def count_table_violations(
    table_name: str, df: DataFrame, tables: Mapping[str, DataFrame], weight: str = "1L"
) -> DataFrame:
    """Count the rows of ``df`` that violate each rule for ``table_name``, weighted by ``weight``.

    Rows are pre-aggregated by their foreign keys before the lookups, so the joins process each key
    combination only once.
    """
    rules = RULES[table_name]
    df = _apply_exemptions(table_name, df)
    predicates = {
        (c, "length"): f"length({c}) > {max_length}"
        for c, max_length in rules.max_lengths.items()
    }
    predicates |= {(c, "not_null"): f"{c} IS NULL" for c in rules.not_null}
    groups = df.groupBy(*rules.references).agg(
        F.expr(f"sum({weight}) AS size"),
        *(
            F.expr(f"sum(if({predicate}, {weight}, 0)) AS {r}_{c}")
            for (c, r), predicate in predicates.items()
        ),
    )
    aggregations = {
        (column, rule): f"sum({rule}_{column})" for column, rule in predicates
    }
    for column, parent in rules.references.items():
        parent_ids = tables[parent].select(ID_COLUMNS[parent]).distinct().toDF(column)
        groups = flag_matches(groups, parent_ids, f"known_{column}")
        aggregations[column, "reference"] = (
            f"sum(if({column} IS NULL OR known_{column}, 0, size))"
        )
    report = _build_violation_report(table_name, groups, aggregations)
    if duplicate_aggs := {
        (c, "unique"): f"count({c}) - count(DISTINCT {c})" for c in rules.unique
    }:
        report = report.unionByName(
            _build_violation_report(table_name, df, duplicate_aggs)
        )
    return report


def count_all_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the violation count for each table, column and rule."""
    reports = (count_table_violations(name, tables[name], tables) for name in RULES)
    return reduce(DataFrame.unionByName, reports)


def count_vote_violations(
    counts: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count vote violations from the aggregated ``counts``, without rescanning the raw votes."""
    return count_table_violations(
        "votes", split_choice_column(counts, "votes"), tables, weight="votes"
    )
