"""District vote rankings, used as the basis for all district reports and seat allocation.

Votes are aggregated and ranked before they are joined to nominees or parties. Votes for a null,
placeholder or unlisted choice therefore count in the denominator of every share, and a district
in which such a choice ranks first has no winner.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.operators.tally import sum_votes, filter_valid_votes
from seatwright.schemas import FIRST_VOTE, ELECTION_DISTRICT_KEY, SECOND_VOTE

# SQL window spec that groups the choices ranked against each other.
CONTEST_WINDOW = "PARTITION BY district_id, election_id, kind, is_invalid"


def get_district_nominees(nominations: DataFrame) -> DataFrame:
    """Return each district's nominees, deduplicated by keeping the lowest ``nomination_id``."""
    row_number_sql = """row_number() OVER (
        PARTITION BY election_id, district_id, candidate_id ORDER BY nomination_id)"""
    return (
        nominations.filter("district_id IS NOT NULL")
        .withColumn("filing_no", F.expr(row_number_sql))
        .filter("filing_no = 1")
        .select(
            *ELECTION_DISTRICT_KEY,
            "candidate_id",
            "nomination_id",
            "first_name",
            "last_name",
            "party_id",
        )
    )


def rank_choices(counts: DataFrame) -> DataFrame:
    """Sum votes per count key, adding the contest total (``counted``) and rank (``place``).

    Tied choices share a rank and are flagged ``is_tied``. The result is partitioned by district,
    so later windows within a district need no extra shuffle, even across vote kinds and elections.
    """
    return (
        sum_votes(counts.filter("election_id IS NOT NULL"))
        .repartition("district_id")
        .selectExpr(
            "*",
            f"sum(votes) OVER ({CONTEST_WINDOW}) AS counted",
            f"rank() OVER ({CONTEST_WINDOW} ORDER BY votes DESC) AS place",
            f"count(*) OVER ({CONTEST_WINDOW} ORDER BY votes DESC RANGE CURRENT ROW) > 1 AS is_tied",
        )
    )


def with_nominees(ranked: DataFrame, nominations: DataFrame) -> DataFrame:
    """Join nominees to first-vote choices and add ``party_id`` and ``is_winner`` to every row."""
    nominees = get_district_nominees(nominations).selectExpr(
        "* EXCEPT (candidate_id)", "'first' AS kind", "candidate_id AS choice_id"
    )
    return ranked.join(
        nominees, [*ELECTION_DISTRICT_KEY, "kind", "choice_id"], "left"
    ).selectExpr(
        "* EXCEPT (party_id)",
        "if(kind = 'second', choice_id, party_id) AS party_id",
        "NOT is_invalid AND place = 1 AND nomination_id IS NOT NULL AS is_winner",
    )


def with_party_name(df: DataFrame, parties: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``party_name``. The default inner join drops rows without a known party."""
    return df.join(parties.select("party_id", "party_name"), "party_id", how)


def rank_district_candidates(
    counts: DataFrame, nominations: DataFrame, districts: DataFrame
) -> DataFrame:
    """Rank choices by valid first votes in each known district and join their nominees."""
    ranked = rank_choices(filter_valid_votes(counts, FIRST_VOTE)).join(
        districts, "district_id"
    )
    return with_nominees(ranked, nominations).withColumnRenamed(
        "choice_id", "candidate_id"
    )


def rank_district_parties(
    counts: DataFrame, districts: DataFrame, parties: DataFrame
) -> DataFrame:
    """Rank all choices by valid second votes in each known district, then keep known parties."""
    ranked = rank_choices(filter_valid_votes(counts, SECOND_VOTE)).join(
        districts, "district_id"
    )
    return with_party_name(ranked.withColumnRenamed("choice_id", "party_id"), parties)


def compute_outcomes(
    counts: DataFrame, nominations: DataFrame, districts: DataFrame
) -> DataFrame:
    """Compute the seat allocation inputs in one pass: district winners and all valid second votes.

    Second votes from unknown districts count nationally, and are kept with a null state.
    """
    return (
        with_nominees(rank_choices(filter_valid_votes(counts)), nominations)
        .join(districts, "district_id", "left")
        .filter("kind = 'second' OR (is_winner AND state_id IS NOT NULL)")
    )


def get_winners(district_outcomes: DataFrame) -> DataFrame:
    """Return the nominees with the most first votes in each district, including ties."""
    return district_outcomes.filter("kind = 'first'").withColumnRenamed(
        "choice_id", "candidate_id"
    )


def count_direct_mandates(district_winners: DataFrame) -> DataFrame:
    """Count districts won per election, state and party. Independents have a null ``party_id``."""
    return district_winners.groupBy("election_id", "state_id", "party_id").agg(
        F.expr("count(*) AS mandates")
    )


def extract_second_votes(standings: DataFrame) -> DataFrame:
    """Convert ``party_standings`` output to valid second-vote counts without a district column."""
    return standings.filter("votes > 0").selectExpr(
        "election_id",
        "'second' AS kind",
        "party_id AS choice_id",
        "false AS is_invalid",
        "votes",
    )


def party_standings(district_outcomes: DataFrame) -> DataFrame:
    """Aggregate second ``votes`` and districts won (``mandates``) per election, state and party."""
    return district_outcomes.groupBy("election_id", "state_id", "party_id").agg(
        F.expr("sum(if(kind = 'second', votes, 0)) AS votes"),
        F.expr("count_if(is_winner) AS mandates"),
    )
