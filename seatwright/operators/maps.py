"""District map data. ``intensity`` sets the shading and is normalized to each map's maximum."""

from pyspark.sql import DataFrame

from seatwright.functions.arithmetic import percent
from seatwright.operators.contests import rank_choices, with_nominees, with_party_name
from seatwright.operators.tally import filter_valid_votes
from seatwright.rules import STANDARD_RULES, Rules
from seatwright.schemas import ELECTION_DISTRICT_KEY

_ELECTION_WINDOW = "PARTITION BY election_id"
_PARTY_WINDOW = "PARTITION BY election_id, party_id"


def _intensity_sql(value_sql: str, window: str) -> str:
    return f"try_divide({value_sql}, max({value_sql}) OVER ({window})) AS intensity"


def _build_share_map(df: DataFrame, id_columns: list[str], window: str) -> DataFrame:
    return df.withColumn("share", percent("votes", "counted")).selectExpr(
        *ELECTION_DISTRICT_KEY,
        *id_columns,
        "district_name",
        "party_name",
        "share",
        _intensity_sql("share", window),
    )


def build_second_vote_leader_map(ranked_parties: DataFrame) -> DataFrame:
    """Build a map of the known parties with the most second votes in each district."""
    return _build_share_map(
        ranked_parties.filter("place = 1"), ["party_id"], _ELECTION_WINDOW
    )


def build_second_vote_share_map(ranked_parties: DataFrame) -> DataFrame:
    """Build one map per party of its second-vote share in districts where it received votes."""
    return _build_share_map(ranked_parties, ["party_id"], _PARTY_WINDOW)


def build_first_vote_leader_map(
    ranked_candidates: DataFrame, parties: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Build a map of each district winner's party and vote share."""
    join_type = "left" if rules.include_independents else "inner"
    winners = with_party_name(ranked_candidates.filter("is_winner"), parties, join_type)
    return _build_share_map(winners, ["candidate_id"], _ELECTION_WINDOW)


def build_first_vote_share_map(
    ranked_candidates: DataFrame, parties: DataFrame
) -> DataFrame:
    """Build one map per party of its nominees' first-vote shares."""
    return _build_share_map(
        with_party_name(ranked_candidates, parties),
        ["candidate_id", "party_id"],
        _PARTY_WINDOW,
    )


def compute_winner_popularity(
    counts: DataFrame, nominations: DataFrame, districts: DataFrame, parties: DataFrame
) -> DataFrame:
    """Score each winner's lead over their party's second votes, relative to the average winner.

    The score is ``25 * gap / mean gap - 20``, so it changes sign at 80% of the mean gap.
    ``popularity`` is its absolute value and ``is_popular`` indicates a positive score. Both are
    null if the mean is zero.
    """
    ranked = rank_choices(filter_valid_votes(counts)).join(districts, "district_id")
    party_votes_sql = """max(if(kind = 'second', votes, NULL))
                     OVER (PARTITION BY district_id, election_id, party_id) AS party_votes"""
    vote_gaps = (
        with_nominees(ranked, nominations)
        .selectExpr("*", party_votes_sql)
        .filter("is_winner AND party_votes IS NOT NULL")
        .selectExpr("*", "votes - party_votes AS vote_gap")
    )
    # Use integer arithmetic until the final division so that a zero score has no rounding error.
    total_gap = f"sum(vote_gap) OVER ({_ELECTION_WINDOW})"
    winner_count = f"count(*) OVER ({_ELECTION_WINDOW})"
    score_sql = f"try_divide(25 * vote_gap * {winner_count} - 20 * {total_gap}, {total_gap}) AS score"
    return (
        with_party_name(vote_gaps, parties)
        .selectExpr("*", score_sql)
        .selectExpr(
            *ELECTION_DISTRICT_KEY,
            "choice_id AS candidate_id",
            "district_name",
            "vote_gap",
            "abs(score) AS popularity",
            "score > 0 AS is_popular",
            _intensity_sql("abs(score)", _ELECTION_WINDOW),
        )
    )
