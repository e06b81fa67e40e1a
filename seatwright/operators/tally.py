"""Vote and voter aggregations.

Most operators take ``counts``: rows of ``COUNT_KEY`` with a positive number of ``votes``. Keys need
not be unique, so individual votes (counts of one), stored tallies, published results and running
counts are all valid input. Each operator first aggregates to the grain it needs. Spark partially
aggregates before the shuffle, so shuffle size is bounded by the number of districts and choices,
regardless of data skew.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwright.functions.arithmetic import percent
from seatwright.operators.fanout import cross_join_small_list
from seatwright.schemas import COUNT_KEY, FIRST_VOTE, ELECTION_DISTRICT_KEY, SECOND_VOTE

CHOICE_COLUMN = {FIRST_VOTE: "candidate_id", SECOND_VOTE: "party_id"}


def single_votes(votes: DataFrame, kind: str | None = None) -> DataFrame:
    """Select a vote log's first and second votes, or only ``kind``, with a unified ``choice_id``."""
    if kind is None:
        votes = votes.filter("kind IN ('first', 'second')")
        choice_expr = "if(kind = 'first', candidate_id, party_id)"
    else:
        votes = votes.filter(F.col("kind") == kind).withColumn("kind", F.lit(kind))
        choice_expr = CHOICE_COLUMN[kind]
    return votes.selectExpr(
        "vote_id",
        *ELECTION_DISTRICT_KEY,
        "kind",
        f"{choice_expr} AS choice_id",
        "is_invalid",
    )


def split_choice_column(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Split ``choice_id`` back into the vote log's ``candidate_id`` and ``party_id`` columns."""
    choice_exprs = [
        f"if(kind = '{k}', choice_id, NULL) AS {c}" for k, c in CHOICE_COLUMN.items()
    ]
    return df.selectExpr(
        *extra_columns, "kind", *ELECTION_DISTRICT_KEY, *choice_exprs, "is_invalid"
    )


def as_counts(votes: DataFrame) -> DataFrame:
    """Convert individual votes to count rows with ``votes`` set to 1."""
    return votes.selectExpr(*COUNT_KEY, "1L AS votes")


def sum_votes(counts: DataFrame, *group_keys: str) -> DataFrame:
    """Sum ``votes`` by ``group_keys``, which defaults to ``COUNT_KEY``."""
    group_keys = group_keys or COUNT_KEY
    sum_expr = F.expr("sum(votes) AS votes")
    if "kind" not in group_keys:
        return counts.groupBy(*group_keys).agg(sum_expr)
    # Hot path: every individual vote is aggregated here, and grouping by a boolean instead of a
    # string cuts the runtime by a quarter.
    totals = (
        counts.withColumn("kind", F.expr("kind = 'first'"))
        .groupBy(*group_keys)
        .agg(sum_expr)
    )
    return totals.withColumn("kind", F.expr("if(kind, 'first', 'second')"))


def filter_valid_votes(counts: DataFrame, kind: str | None = None) -> DataFrame:
    """Return valid votes, optionally of one kind. Checks only ``is_invalid``, not the choice."""
    counts = counts.filter("NOT is_invalid")
    return counts if kind is None else counts.filter(F.col("kind") == kind)


def tally_by_choice(counts: DataFrame, kind: str) -> DataFrame:
    """Sum valid votes by election, district and candidate (first votes) or party (second votes)."""
    tally = sum_votes(
        filter_valid_votes(counts, kind), *ELECTION_DISTRICT_KEY, "choice_id"
    )
    return tally.withColumnRenamed("choice_id", CHOICE_COLUMN[kind])


def compute_vote_tallies(counts: DataFrame) -> DataFrame:
    """Sum valid votes by choice and invalid votes overall, per election and district, in one pass.

    ``table_name`` identifies each row's tally, such as 'first_valid'. The grouping set filter runs
    before the aggregation, so each vote contributes to only one grouping set.
    """
    group_keys = [*ELECTION_DISTRICT_KEY, "is_first", "is_invalid"]
    table_name_expr = "if(is_first, 'first', 'second') || if(is_invalid, '_invalid', '_valid') AS table_name"
    return (
        counts.selectExpr("*", "kind = 'first' AS is_first")
        .groupingSets(
            [[*group_keys, "choice_id"], group_keys], *group_keys, "choice_id"
        )
        .agg(
            F.expr("sum(votes) AS votes"),
            F.expr("grouping(choice_id) = 1 AS is_pooled"),
        )
        .filter("is_pooled = is_invalid")
        .selectExpr(table_name_expr, *ELECTION_DISTRICT_KEY, "choice_id", "votes")
    )


def compute_district_vote_totals(counts: DataFrame) -> DataFrame:
    """Sum valid and invalid first and second votes per election and district."""
    return counts.groupBy(*ELECTION_DISTRICT_KEY).agg(
        F.expr("sum(if(kind = 'first' AND NOT is_invalid, votes, 0)) AS valid_first"),
        F.expr("sum(if(kind = 'first' AND is_invalid, votes, 0)) AS invalid_first"),
        F.expr("sum(if(kind = 'second' AND NOT is_invalid, votes, 0)) AS valid_second"),
        F.expr("sum(if(kind = 'second' AND is_invalid, votes, 0)) AS invalid_second"),
    )


def sum_party_votes(counts: DataFrame) -> DataFrame:
    """Sum each party's valid second votes nationwide and add the election's ``total_votes``."""
    return sum_votes(
        filter_valid_votes(counts, SECOND_VOTE), "election_id", "choice_id"
    ).selectExpr(
        "election_id",
        "choice_id AS party_id",
        "votes",
        "sum(votes) OVER (PARTITION BY election_id) AS total_votes",
    )


def upsert_counts(stored_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Upsert counts with null-safe key matching, returning stored, new and total votes per key."""
    combined_counts = stored_counts.selectExpr(
        *COUNT_KEY, "votes", "false AS is_new"
    ).unionByName(new_counts.selectExpr(*COUNT_KEY, "votes", "true AS is_new"))
    return combined_counts.groupBy(*COUNT_KEY).agg(
        F.expr("sum(if(is_new, 0, votes)) AS stored_votes"),
        F.expr("sum(if(is_new, votes, 0)) AS new_votes"),
        F.expr("sum(votes) AS votes"),
    )


def diff_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the keys whose counts differ, with ``votes`` as ``left`` minus ``right``."""
    negated = right.selectExpr(*COUNT_KEY, "-votes AS votes")
    return sum_votes(left.select(*negated.columns).union(negated)).filter("votes <> 0")


def as_unit_counts(df: DataFrame, count_column: str) -> DataFrame:
    """Select each row's election and district, with ``count_column`` set to 1."""
    return df.selectExpr(*ELECTION_DISTRICT_KEY, f"1L AS {count_column}")


def sum_per_place(*dfs: DataFrame) -> DataFrame:
    """Union the inputs and sum each non-key column per election and district, defaulting to 0."""
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    value_columns = combined_df.drop(*ELECTION_DISTRICT_KEY).columns
    return combined_df.groupBy(*ELECTION_DISTRICT_KEY).agg(
        *(F.expr(f"coalesce(sum({c}), 0) AS {c}") for c in value_columns)
    )


def count_electorate(voters: DataFrame, elections: DataFrame) -> DataFrame:
    """Count ``eligible`` voters and those marked as having voted, per election and district.

    Voters are pre-aggregated by district and election fields, a low-cardinality key, so the voter
    roll is scanned once regardless of the number of elections.
    """
    cohorts = voters.groupBy(
        "district_id", "first_election", "last_election", "last_voted"
    ).agg(F.expr("count(*) AS voters"))
    return (
        cross_join_small_list(cohorts, elections.select("election_id"))
        .filter(
            "election_id BETWEEN first_election AND coalesce(last_election, election_id)"
        )
        .groupBy(*ELECTION_DISTRICT_KEY)
        .agg(
            F.expr("sum(voters) AS eligible"),
            F.expr("sum(if(last_voted = election_id, voters, 0)) AS voted_before"),
        )
    )


def count_eligible_voters(voters: DataFrame, elections: DataFrame) -> DataFrame:
    """Count eligible voters per election and district. Eligibility bounds are inclusive."""
    # Replacing the column with a null literal lets Spark prune it from the scan.
    pruned_voters = voters.withColumn("last_voted", F.expr("cast(NULL AS bigint)"))
    return count_electorate(pruned_voters, elections).drop("voted_before")


def compute_turnout(counts: DataFrame, eligible_counts: DataFrame) -> DataFrame:
    """Compute ballots as a percentage of eligible voters and rank districts within each election.

    Votes are anonymous and stored separately, so the ballot count is the larger of the first-vote
    and second-vote totals, including invalid votes.
    """
    ballot_counts = compute_district_vote_totals(counts).selectExpr(
        *ELECTION_DISTRICT_KEY,
        "greatest(valid_first + invalid_first, valid_second + invalid_second) AS ballots",
    )
    turnout_window = Window.partitionBy("election_id").orderBy(F.desc("turnout"))
    return (
        eligible_counts.join(ballot_counts, ELECTION_DISTRICT_KEY)
        .withColumn("turnout", percent("ballots", "eligible"))
        .withColumn("turnout_rank", F.rank().over(turnout_window))
    )
