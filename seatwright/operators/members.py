"""Assign seats to candidates: district winners first, then party list candidates in list order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.operators.contests import with_party_name
from seatwright.rules import STANDARD_RULES, Rules

_LIST_KEY = ["election_id", "state_id", "party_id"]
LIST_ORDER = ["election_id", "list_state_id", "party_id", "list_position"]


def filter_list_nominations(nominations: DataFrame) -> DataFrame:
    """Return the nominations that have a position on a party's state list."""
    return nominations.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in LIST_ORDER[1:])
    )


def rank_remaining_list_candidates(
    nominations: DataFrame, winners: DataFrame
) -> DataFrame:
    """Exclude district winners from the list nominations and rank the rest as ``list_rank``.

    Gaps in list positions are removed, and equal positions share a rank.
    """
    list_window = (
        "PARTITION BY election_id, list_state_id, party_id ORDER BY list_position"
    )
    return (
        filter_list_nominations(nominations)
        .join(winners, ["election_id", "candidate_id"], "left_anti")
        .selectExpr("*", f"rank() OVER ({list_window}) AS list_rank")
    )


def _join_open_seats_to_candidates(
    state_seats: DataFrame, list_candidates: DataFrame, how: str
) -> DataFrame:
    open_seats = state_seats.selectExpr(*_LIST_KEY, "seats - mandates AS open_seats")
    return open_seats.join(
        list_candidates.withColumnRenamed("list_state_id", "state_id"), _LIST_KEY, how
    )


def count_open_list_seats(
    state_seats: DataFrame, list_candidates: DataFrame
) -> DataFrame:
    """Count each state list's open seats, filled seats and seats left empty for lack of candidates."""
    return (
        _join_open_seats_to_candidates(state_seats, list_candidates, "left")
        .groupBy(*_LIST_KEY, "open_seats")
        .agg(
            F.expr("count(list_rank) AS remaining"),
            F.expr("count_if(list_rank <= open_seats) AS filled_seats"),
        )
        .selectExpr("*", "greatest(open_seats - filled_seats, 0) AS empty_seats")
    )


def get_elected_members(
    winners: DataFrame, state_seats: DataFrame, nominations: DataFrame
) -> DataFrame:
    """Return elected nominations with their state and ``seat_type``. List seats have no district."""
    member_columns = [
        *_LIST_KEY,
        "nomination_id",
        "candidate_id",
        "first_name",
        "last_name",
    ]
    list_candidates = rank_remaining_list_candidates(nominations, winners)
    list_members = (
        _join_open_seats_to_candidates(state_seats, list_candidates, "inner")
        .filter("list_rank <= open_seats")
        .selectExpr(*member_columns, "'list' AS seat_type")
    )
    direct_members = winners.selectExpr(
        *member_columns, "'direct' AS seat_type", "district_id", "district_name"
    )
    return direct_members.unionByName(list_members, allowMissingColumns=True)


def build_member_directory(
    members: DataFrame,
    states: DataFrame,
    parties: DataFrame,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return members with their party and state names, and a ``sort_order`` by last name."""
    name_window = (
        "PARTITION BY election_id ORDER BY last_name, first_name, nomination_id"
    )
    return (
        with_party_name(
            members, parties, "left" if rules.include_independents else "inner"
        )
        .join(states, "state_id")
        .selectExpr(
            "nomination_id",
            "election_id",
            "candidate_id",
            "first_name",
            "last_name",
            "party_name",
            "state_name",
            "seat_type",
            "district_id",
            "district_name",
            f"row_number() OVER ({name_window}) AS sort_order",
        )
    )
