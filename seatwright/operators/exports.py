"""Export vote counts as wide result sheets with one row per district: the inverse of ``sheets``."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwright.functions.text import quoted
from seatwright.operators.contests import get_district_nominees
from seatwright.operators.fanout import cross_join_small_list
from seatwright.operators.sheets import SUFFIXES, SUMMARY_PREFIXES
from seatwright.schemas import (
    FIRST_VOTE,
    ELECTION_DISTRICT_KEY,
    PLACEHOLDER_ID,
    SECOND_VOTE,
)

PREVIOUS_SUFFIX = "_prev"


def get_party_keys(parties: DataFrame) -> DataFrame:
    """Return ``party_id`` and ``party_key`` (lowercase name) for parties with their own columns."""
    party_keys = parties.selectExpr("party_id", "lower(party_name) AS party_key")
    is_reserved = F.col("party_key").isin(*SUMMARY_PREFIXES)
    return party_keys.filter((F.col("party_id") != PLACEHOLDER_ID) & ~is_reserved)


def get_metric_columns(party_keys: Iterable[str]) -> list[str]:
    """Return a sheet's metric column names. Parties with the same key share their columns."""
    prefixes = [*SUMMARY_PREFIXES, *sorted(set(party_keys))]
    return [
        "voters",
        "voted",
        *(p + suffix for suffix in SUFFIXES.values() for p in prefixes),
    ]


def _map_counts_to_metrics(
    counts: DataFrame, nominations: DataFrame, party_keys: DataFrame
) -> DataFrame:
    """Explode each count into one row per metric it contributes to, named in ``heading``."""
    nominees = get_district_nominees(nominations).selectExpr(
        *ELECTION_DISTRICT_KEY,
        "'first' AS kind",
        "candidate_id AS choice_id",
        "party_id",
    )
    prefixes_sql = "if(is_invalid, array('invalid'), array('valid', coalesce(party_key, 'others')))"
    suffix_sql = (
        f"if(kind = 'first', '{SUFFIXES[FIRST_VOTE]}', '{SUFFIXES[SECOND_VOTE]}')"
    )
    return (
        counts.join(nominees, [*ELECTION_DISTRICT_KEY, "kind", "choice_id"], "left")
        .withColumn("party_id", F.expr("if(kind = 'first', party_id, choice_id)"))
        .join(party_keys, "party_id", "left")
        .selectExpr("*", f"explode({prefixes_sql}) AS prefix")
        .selectExpr(
            *ELECTION_DISTRICT_KEY,
            f"prefix || {suffix_sql} AS heading",
            "votes AS total",
        )
    )


def build_district_rows(
    counts: DataFrame,
    eligible: DataFrame,
    elections: DataFrame,
    districts: DataFrame,
    nominations: DataFrame,
    party_keys: DataFrame,
    columns: list[str],
) -> DataFrame:
    """Build one row per district for each known election that has votes.

    The ``figures`` array holds the metric values in ``columns`` order. A valid vote is counted
    under its party or its nominee's party, falling back to ``others``.
    """
    metric_totals = (
        _map_counts_to_metrics(counts, nominations, party_keys)
        .union(eligible.selectExpr(*ELECTION_DISTRICT_KEY, "'voters'", "eligible"))
        .groupBy(*ELECTION_DISTRICT_KEY, "heading")
        .agg(F.expr("sum(total) AS total"))
        .groupBy(ELECTION_DISTRICT_KEY)
        .agg(F.expr("map_from_entries(collect_list(struct(heading, total))) AS totals"))
    )

    def get_total(metric: Column | str) -> Column:
        return F.coalesce(F.try_element_at("totals", F.lit(metric)), F.lit(0))

    ballots_cast = F.greatest(
        *(get_total(f"valid{s}") + get_total(f"invalid{s}") for s in SUFFIXES.values())
    )
    metrics = F.transform(
        F.lit(columns),
        lambda name: F.when(name == "voted", ballots_cast).otherwise(get_total(name)),
    )
    elections_with_votes = elections.join(
        counts.select("election_id").distinct(), "election_id"
    )
    election_districts = cross_join_small_list(
        districts, elections_with_votes.select("election_id")
    )
    return election_districts.join(metric_totals, ELECTION_DISTRICT_KEY, "left").select(
        *ELECTION_DISTRICT_KEY, metrics.alias("figures")
    )


def pivot_with_previous_election(
    district_rows: DataFrame, columns: list[str]
) -> DataFrame:
    """Pivot each metric into a current column and a previous-election column (null if absent)."""
    previous_rows = district_rows.selectExpr(
        "election_id + 1 AS election_id", "district_id", "figures previous"
    )
    metric_exprs = [
        f"{array_column}[{index}] AS {quoted(name + suffix)}"
        for index, name in enumerate(columns)
        for array_column, suffix in (("figures", ""), ("previous", PREVIOUS_SUFFIX))
    ]
    return district_rows.join(previous_rows, ELECTION_DISTRICT_KEY, "left").selectExpr(
        *ELECTION_DISTRICT_KEY, *metric_exprs
    )


def unpivot_metrics(wide_df: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot each sheet row into one row per metric, with ``total`` and ``previous_total``."""
    struct_exprs = (
        f"struct({quoted(n)} total, {quoted(n + PREVIOUS_SUFFIX)} previous)"
        for n in columns
    )
    return wide_df.selectExpr(
        *ELECTION_DISTRICT_KEY,
        f"posexplode(array({', '.join(struct_exprs)})) AS (at, cell)",
    ).select(
        *ELECTION_DISTRICT_KEY,
        F.get(F.lit(columns), "at").alias("column_name"),
        "cell.total",
        F.col("cell.previous").alias("previous_total"),
    )
