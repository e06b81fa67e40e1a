"""Winning and losing margins in district races.

The operators take the ranked first votes from ``contests.rank_district_candidates``. Winners and
runners-up are collected with a window partitioned by district, which avoids a self-join.
"""

from pyspark.sql import DataFrame

from seatwright.operators.contests import CONTEST_WINDOW, with_party_name
from seatwright.schemas import ELECTION_DISTRICT_KEY

_NOMINEE_COLUMNS = [
    *ELECTION_DISTRICT_KEY,
    "district_name",
    "candidate_id",
    "first_name",
    "last_name",
    "party_id",
]


def _compute_pairwise_margins(races: DataFrame) -> DataFrame:
    """Return one row per nominee and rival, with the vote ``margin`` and an ``is_won`` flag.

    An outright winner is compared with each runner-up, nominated or not. All other nominees are
    compared with the winners. A tie for first leaves no second place, so tied winners are only
    compared with each other.
    """
    rival_struct = "struct(candidate_id AS rival_id, votes AS rival_votes)"
    return (
        races.selectExpr(
            "*",
            f"collect_list(if(is_winner, {rival_struct}, NULL)) OVER ({CONTEST_WINDOW}) AS winners",
            f"collect_list(if(place = 2, {rival_struct}, NULL)) OVER ({CONTEST_WINDOW}) AS runners_up",
        )
        .filter("nomination_id IS NOT NULL")
        .selectExpr("*", "is_winner AND size(runners_up) > 0 AS is_won")
        .selectExpr(
            *_NOMINEE_COLUMNS,
            "votes",
            "is_won",
            "inline(if(is_won, runners_up, winners))",
        )
        .filter("rival_id IS DISTINCT FROM candidate_id")
        .selectExpr(
            *_NOMINEE_COLUMNS, "is_won", "rival_id", "votes - rival_votes AS margin"
        )
    )


def _rank_by_margin(margins: DataFrame, rival_column: str) -> DataFrame:
    margin_rank = (
        "rank() OVER (PARTITION BY election_id ORDER BY abs(margin)) AS margin_rank"
    )
    return margins.selectExpr(
        *_NOMINEE_COLUMNS, f"rival_id AS {rival_column}", "margin", margin_rank
    )


def compute_winning_margins(races: DataFrame) -> DataFrame:
    """Compute each outright winner's lead over each runner-up, ranked within the election."""
    return _rank_by_margin(
        _compute_pairwise_margins(races).filter("is_won"), "runner_up_id"
    )


def compute_losing_margins(races: DataFrame) -> DataFrame:
    """Compute nominees' margins behind each winner, ranked within the election.

    Includes every nominee who received votes but did not win outright.
    """
    return _rank_by_margin(
        _compute_pairwise_margins(races).filter("NOT is_won"), "winner_id"
    )


def find_closest_races(races: DataFrame, parties: DataFrame, top_n: int) -> DataFrame:
    """Return each party's ``top_n`` narrowest wins, or its narrowest losses if it has no wins."""
    party_window = "PARTITION BY election_id, party_id"
    race_no = f"row_number() OVER ({party_window} ORDER BY abs(margin), district_id, candidate_id)"
    return (
        with_party_name(_compute_pairwise_margins(races), parties)
        .selectExpr("*", f"max(is_won) OVER ({party_window}) AS has_wins")
        .filter("is_won = has_wins")
        .selectExpr(
            "election_id",
            "party_id",
            f"{race_no} AS race_no",
            "party_name",
            "if(is_won, 'won', 'lost') AS outcome",
            "candidate_id",
            "first_name",
            "last_name",
            "district_id",
            "district_name",
            "margin",
        )
        .filter(f"race_no <= {top_n:d}")
    )
