"""National reports: seat composition, vote shares and changes between elections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.functions.arithmetic import percent, swing
from seatwright.functions.records import collect_sorted_list
from seatwright.operators.contests import with_party_name

_PARTY_KEY = ["election_id", "party_id"]


def _sort_order_sql(order_by: str) -> str:
    return f"row_number() OVER (PARTITION BY election_id ORDER BY {order_by}) AS sort_order"


def filter_charted_parties(parties: DataFrame) -> DataFrame:
    """Return the parties shown in the national chart."""
    return parties.filter("display_order IS NOT NULL")


def seat_composition(party_seats: DataFrame, parties: DataFrame) -> DataFrame:
    """Return the seat count of each known party, with a ``sort_order`` by name."""
    return with_party_name(party_seats, parties).selectExpr(
        *_PARTY_KEY, "party_name", "seats", _sort_order_sql("party_name, party_id")
    )


def get_parties_with_votes(party_votes: DataFrame, parties: DataFrame) -> DataFrame:
    """Return known parties with valid second votes per election, with a ``sort_order`` by name."""
    return with_party_name(
        party_votes.filter("election_id IS NOT NULL"), parties
    ).selectExpr(*_PARTY_KEY, "party_name", _sort_order_sql("party_name, party_id"))


def national_vote_shares(party_votes: DataFrame, parties: DataFrame) -> DataFrame:
    """Compute each charted party's share of the valid second votes for all parties, charted or not."""
    return (
        party_votes.filter("election_id IS NOT NULL")
        .join(filter_charted_parties(parties), "party_id")
        .withColumn("share", percent("votes", "total_votes"))
        .select(*_PARTY_KEY, "party_name", "display_order", "votes", "share")
    )


def build_vote_share_history(
    vote_totals: DataFrame,
    sheet_totals: DataFrame,
    elections: DataFrame,
    parties: DataFrame,
) -> DataFrame:
    """Compute charted parties' vote shares per election, using result sheets if it has no votes.

    ``vote_totals`` and ``sheet_totals`` hold second ``votes`` per election and party, and
    ``total_votes``.
    """
    combined_totals = vote_totals.selectExpr("*", "'votes' AS source").unionByName(
        sheet_totals.selectExpr("*", "'sheets' AS source")
    )
    has_votes = F.expr("any(source = 'votes') OVER (PARTITION BY election_id)")
    share_struct = "struct(party_id, party_name, votes, share)"
    sort_columns = ["display_order", "party_id"]
    shares_by_election = (
        combined_totals.withColumn("has_votes", has_votes)
        .filter("has_votes = (source = 'votes')")
        .join(filter_charted_parties(parties), "party_id", "left")
        .withColumn("share", percent("votes", "total_votes"))
        .groupBy("election_id", "source", "total_votes")
        .agg(
            collect_sorted_list(
                share_struct, sort_columns, "display_order IS NOT NULL"
            ).alias("shares")
        )
    )
    return elections.join(shares_by_election, "election_id", "left").selectExpr(
        "election_id",
        "coalesce(source, 'none') AS source",
        "coalesce(total_votes, 0) AS total_votes",
        "coalesce(shares, array()) AS shares",
    )


def build_result_series_json(composition: DataFrame, shares: DataFrame) -> DataFrame:
    """Serialize each election's seats and vote shares as JSON chart series."""
    seat_points = collect_sorted_list(
        "struct(party_name AS name, seats AS y)",
        ["sort_order"],
        where="seats IS NOT NULL",
    )
    # Each pair mixes a string and a number, which requires an array of variants.
    share_points = collect_sorted_list(
        "struct(party_name, share)",
        ["display_order", "party_id"],
        where="share IS NOT NULL",
    )
    to_pair = "point -> array(cast(point.party_name AS variant), cast(point.share AS variant))"
    return (
        composition.unionByName(shares, allowMissingColumns=True)
        .groupBy("election_id")
        .agg(
            seat_points.alias("seat_points"),
            share_points.alias("share_points"),
            F.expr("coalesce(sum(seats), 0) AS total_seats"),
        )
        .selectExpr(
            "election_id",
            "to_json(seat_points) AS seats_json",
            f"to_json(transform(share_points, {to_pair})) AS shares_json",
            "size(seat_points) AS seat_entries",
            "size(share_points) AS share_entries",
            "total_seats",
        )
    )


def build_overhang_report(
    proportional_seats: DataFrame, states: DataFrame, parties: DataFrame
) -> DataFrame:
    """Return overhang seats per state and party, with a ``sort_order`` by state name.

    Overhang occurs when a party wins more districts than its second votes entitle it to.
    """
    return (
        with_party_name(proportional_seats.filter("mandates > seats"), parties)
        .join(states, "state_id")
        .selectExpr(
            "election_id",
            "state_id",
            "party_id",
            "state_name",
            "party_name",
            "mandates",
            "seats AS proportional_seats",
            "mandates - seats AS overhang",
            _sort_order_sql("state_name, state_id, party_id"),
        )
    )


def _replicate_to_next_election(df: DataFrame) -> DataFrame:
    """Emit each row twice: for its own election and, flagged ``is_previous``, for the next one."""
    return df.selectExpr("*", "explode(array(false, true)) AS is_previous").withColumn(
        "election_id", F.expr("election_id + if(is_previous, 1, 0)")
    )


def _compute_district_changes(winners: DataFrame) -> DataFrame:
    return (
        _replicate_to_next_election(winners)
        .groupBy(*_PARTY_KEY, "district_id")
        .agg(
            F.expr("any(NOT is_previous) AS holds"), F.expr("any(is_previous) AS held")
        )
        .groupBy(*_PARTY_KEY)
        .agg(
            F.expr("count_if(holds AND held) AS districts_kept"),
            F.expr("count_if(holds AND NOT held) AS districts_gained"),
            F.expr("count_if(held AND NOT holds) AS districts_lost"),
        )
    )


def compare_elections(
    party_votes: DataFrame,
    party_seats: DataFrame,
    winners: DataFrame,
    parties: DataFrame,
) -> DataFrame:
    """Compare each party's vote share, seats and districts with the immediately preceding election.

    Only pairs of elections that both have second votes are compared.
    """
    results = party_votes.join(
        party_seats.select(*_PARTY_KEY, "seats"), _PARTY_KEY, "left"
    )
    agg_exprs = [
        F.expr(
            f"sum({name}) FILTER (WHERE is_previous = {is_previous}) AS {prefix}{name}"
        )
        for name in ("votes", "seats")
        for prefix, is_previous in (("", "false"), ("previous_", "true"))
    ]
    count_columns = [
        "seats",
        "previous_seats",
        "districts_kept",
        "districts_gained",
        "districts_lost",
    ]
    comparison = (
        _replicate_to_next_election(results.filter("election_id IS NOT NULL"))
        .groupBy(*_PARTY_KEY)
        .agg(*agg_exprs)
        .selectExpr(
            "*",
            "sum(votes) OVER (PARTITION BY election_id) AS total",
            "sum(previous_votes) OVER (PARTITION BY election_id) AS previous_total",
        )
        .filter("total > 0 AND previous_total > 0")
    )
    return (
        with_party_name(comparison, parties)
        .join(_compute_district_changes(winners), _PARTY_KEY, "left")
        .select(
            *_PARTY_KEY,
            "party_name",
            percent("coalesce(votes, 0)", "total").alias("share"),
            swing("votes", "total", "previous_votes", "previous_total").alias("swing"),
            *count_columns,
        )
        .fillna(0, count_columns)
    )
