"""District reports: winners, turnout, and vote share and swing per candidate and party."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.functions.arithmetic import percent, swing
from seatwright.functions.records import collect_sorted_list
from seatwright.operators.contests import rank_choices, with_nominees, with_party_name
from seatwright.rules import STANDARD_RULES, Rules
from seatwright.schemas import ELECTION_DISTRICT_KEY

_DISTRICT_WINDOW = "PARTITION BY district_id, election_id"
_VOTE_RANK = f"rank() OVER ({_DISTRICT_WINDOW} ORDER BY votes DESC) AS vote_rank"
_CANDIDATE_NAME = "concat(first_name, ' ', last_name)"
_IS_NOMINEE = "(NOT is_invalid AND nomination_id IS NOT NULL)"
_IS_KNOWN_PARTY = "(NOT is_invalid AND kind = 'second' AND party_name IS NOT NULL)"


def _with_share_and_swing(ranked: DataFrame) -> DataFrame:
    """Add ``share``, and ``swing`` since the previous election for the same party and vote kind.

    The window frame covers only the previous election, so a party that skipped it gets a null
    swing instead of a comparison with an older result. Swing is also null for independents.
    """
    previous_election_window = """PARTITION BY district_id, kind, is_invalid, party_id
                   ORDER BY election_id RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"""
    return ranked.selectExpr(
        "*",
        f"sum(if(party_id IS NULL, NULL, votes)) OVER ({previous_election_window}) AS previous_votes",
        f"max(counted) OVER ({previous_election_window}) AS previous_counted",
    ).withColumns(
        {
            "share": percent("votes", "counted"),
            "swing": swing("votes", "counted", "previous_votes", "previous_counted"),
        }
    )


def _with_turnout(ranked: DataFrame, eligible: DataFrame) -> DataFrame:
    """Add the district's ``turnout``. The input must still include invalid votes."""
    ballots_sql = f"""greatest(sum(if(kind = 'first', votes, 0)) OVER ({_DISTRICT_WINDOW}),
                           sum(if(kind = 'second', votes, 0)) OVER ({_DISTRICT_WINDOW})) AS ballots"""
    return (
        ranked.selectExpr("*", ballots_sql)
        .join(eligible, ELECTION_DISTRICT_KEY, "left")
        .withColumn("turnout", percent("ballots", "eligible"))
    )


def build_summary(
    counts: DataFrame, eligible: DataFrame, nominations: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return one row per district winner, with the district's name and turnout."""
    ranked = _with_turnout(rank_choices(counts), eligible).join(
        districts, "district_id"
    )
    winners = with_nominees(ranked, nominations).filter("is_winner")
    return winners.selectExpr(
        *ELECTION_DISTRICT_KEY,
        "choice_id AS candidate_id",
        "district_name",
        "first_name",
        "last_name",
        "turnout",
    )


def compute_candidate_results(
    ranked_candidates: DataFrame, parties: DataFrame
) -> DataFrame:
    """Compute votes, share and swing for every nominee with a valid first vote."""
    results = _with_share_and_swing(ranked_candidates).filter(_IS_NOMINEE)
    return with_party_name(results, parties, "left").selectExpr(
        *ELECTION_DISTRICT_KEY,
        "candidate_id",
        f"{_CANDIDATE_NAME} AS candidate_name",
        "party_name",
        "votes",
        "share",
        "swing",
        _VOTE_RANK,
    )


def compute_party_results(ranked_parties: DataFrame) -> DataFrame:
    """Compute district votes, share and swing for every known party with a valid second vote."""
    return _with_share_and_swing(ranked_parties).selectExpr(
        *ELECTION_DISTRICT_KEY,
        "party_id",
        "party_name",
        "votes",
        "share",
        "swing",
        _VOTE_RANK,
    )


def compute_full_results(
    counts: DataFrame,
    eligible: DataFrame,
    nominations: DataFrame,
    districts: DataFrame,
    parties: DataFrame,
) -> DataFrame:
    """Compute all report metrics for every first- and second-vote choice in known districts."""
    ranked = _with_turnout(rank_choices(counts), eligible).join(
        districts, "district_id"
    )
    results = _with_share_and_swing(with_nominees(ranked, nominations))
    return with_party_name(results, parties, "left")


def build_nested_report(results: DataFrame) -> DataFrame:
    """Aggregate full results into one nested record per election and district."""
    common_fields = "party_name, votes, share, swing"
    candidate_struct = f"struct(choice_id AS candidate_id, {_CANDIDATE_NAME} AS candidate_name, {common_fields})"
    party_struct = f"struct(choice_id AS party_id, {common_fields})"
    sort_keys = ["-votes", "choice_id"]
    return results.groupBy(*ELECTION_DISTRICT_KEY, "district_name").agg(
        collect_sorted_list(_CANDIDATE_NAME, ["choice_id"], where="is_winner").alias(
            "winners"
        ),
        F.expr("max(turnout) AS turnout"),
        collect_sorted_list(candidate_struct, sort_keys, where=_IS_NOMINEE).alias(
            "candidates"
        ),
        collect_sorted_list(party_struct, sort_keys, where=_IS_KNOWN_PARTY).alias(
            "parties"
        ),
    )


def build_flat_report(results: DataFrame) -> DataFrame:
    """Format full results as one row per nominee and per known party."""
    return results.filter(f"{_IS_NOMINEE} OR {_IS_KNOWN_PARTY}").selectExpr(
        *ELECTION_DISTRICT_KEY,
        "kind",
        "choice_id",
        f"if(kind = 'first', {_CANDIDATE_NAME}, party_name) AS choice_name",
        "party_name",
        "votes",
        "share",
        "swing",
        "is_winner",
        "turnout",
    )


def build_overview(
    outcomes: DataFrame, parties: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Pair each winner's party with the second-vote leader. Ties yield one row per combination."""
    top_ranked = outcomes.filter("place = 1 AND state_id IS NOT NULL")
    leaders_sql = f"collect_list(if(kind = 'second', party_name, NULL)) OVER ({_DISTRICT_WINDOW}) AS leaders"
    show_leaders_sql = (
        "true" if rules.include_independents else "party_name IS NOT NULL"
    )
    return (
        with_party_name(top_ranked, parties, "left")
        .selectExpr("*", leaders_sql)
        .filter("is_winner")
        .selectExpr(
            *ELECTION_DISTRICT_KEY,
            "district_name",
            "choice_id AS candidate_id",
            "party_name AS winner_party",
            f"explode_outer(if({show_leaders_sql}, leaders, NULL)) AS leading_party",
        )
    )
