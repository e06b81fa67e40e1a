"""Check-in at the polling station: a voter on the roll is admitted once per election."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.functions.arithmetic import percent
from seatwright.functions.records import first_matching_label
from seatwright.operators.hot_keys import grant_claims, salt_hot_keys
from seatwright.operators.joins import (
    flag_matches,
    never_broadcast,
    anti_join,
    join_aggregates,
)
from seatwright.operators.roll import VOTER_COLUMNS
from seatwright.rules import STANDARD_RULES, Rules
from seatwright.schemas import ELECTION_DISTRICT_KEY

ELIGIBILITY_COLUMNS = [
    "voter_id",
    "district_id",
    "first_election",
    "last_election",
    "last_voted",
]
_HAS_VOTED = "last_voted >= election_id"


def _ineligible_sql(rules: Rules) -> str:
    comparison_op = "<" if rules.inclusive_last_election else "<="
    return f"first_election > election_id OR last_election {comparison_op} election_id"


def _admissible_sql(rules: Rules) -> str:
    return f"({_ineligible_sql(rules)} OR {_HAS_VOTED}) IS NOT TRUE"


def filter_checkin_requests(requests: DataFrame) -> DataFrame:
    """Filter desk requests to check-ins."""
    checkins = requests.filter("request_type = 'checkin'")
    return checkins.select("request_id", "ts", "election_id", "voter_id")


def assign_checkin_status(
    checkins: DataFrame,
    voters: DataFrame,
    elections: DataFrame,
    row_count: int,
    rules: Rules = STANDARD_RULES,
    processed: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate check-ins and add their ``status``, skipping request ids in ``processed``.

    Each voter's requests are evaluated in timestamp order. An admission blocks further check-ins
    for that election and all earlier ones. ``row_count`` is the number of rows in ``checkins``.
    """
    roll = voters.select(*ELIGIBILITY_COLUMNS)
    requests, roll = salt_hot_keys(
        checkins, roll, "voter_id", "request_id", total=row_count
    )
    requests = requests.distinct()
    if processed is not None:
        requests = anti_join(requests, processed, "request_id")
    fault = first_matching_label(
        {
            "unknown_election": "NOT known_election",
            "unknown_voter": "first_election IS NULL",
            "not_eligible": _ineligible_sql(rules),
            "already_voted": _HAS_VOTED,
        }
    )
    checked = (
        flag_matches(requests, elections.select("election_id"), "known_election")
        .join(never_broadcast(roll), ["voter_id", "salt"], "left")
        .withColumn("fault", fault)
    )
    claim = F.expr("if(fault IS NULL, election_id, NULL)")
    status = F.expr("coalesce(fault, if(is_granted, 'admitted', 'already_voted'))")
    return grant_claims(checked, "voter_id", claim, ["ts", "request_id"]).withColumn(
        "status", status
    )


def get_admissible_voters(
    checkins: DataFrame,
    voters: DataFrame,
    elections: DataFrame,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return each election and voter with a check-in that is admissible under the current roll."""
    return (
        checkins.join(elections, "election_id", "left_semi")
        .select("election_id", "voter_id")
        .distinct()
        .join(never_broadcast(voters), "voter_id")
        .filter(_admissible_sql(rules))
        .select("election_id", "voter_id", "district_id")
    )


def mark_voted(voters: DataFrame, admissions: DataFrame) -> DataFrame:
    """Return the full roll with ``last_voted`` advanced to each voter's latest admission."""
    last_voted_sql = "greatest(last_voted, admitted_to)"
    change_type_sql = f"if({last_voted_sql} <=> last_voted, 'kept', 'voted')"
    return (
        join_aggregates(
            voters, admissions, "voter_id", "max(election_id) AS admitted_to"
        )
        .withColumns(
            {
                "last_voted": F.expr(last_voted_sql),
                "change_type": F.expr(change_type_sql),
            }
        )
        .select(*VOTER_COLUMNS, "change_type")
    )


def build_attendance(voters: DataFrame, admissions: DataFrame) -> DataFrame:
    """Return one row per voter and election voted in, with its ``source``: 'checkin' or 'roll'.

    The roll stores only the latest election voted in, but each admission records the value it
    overwrote, so the result is the same before and after admissions are merged into the roll.
    """
    aggregations = (
        "collect_set(election_id) AS admitted",
        "collect_set(previous_voted) AS overwritten",
    )
    voted_elections_sql = (
        "array_union(coalesce(admitted || overwritten, array()), array(last_voted))"
    )
    return (
        join_aggregates(voters, admissions, "voter_id", *aggregations)
        .selectExpr("*", f"explode({voted_elections_sql}) AS election_id")
        .filter("election_id IS NOT NULL")
        .selectExpr(
            "election_id",
            "voter_id",
            "district_id",
            "if(array_contains(admitted, election_id), 'checkin', 'roll') AS source",
            "greatest(last_voted, array_max(admitted)) AS last_voted",
        )
    )


def apply_admissions(voters: DataFrame, admissions: DataFrame) -> DataFrame:
    """Update each voter's ``last_voted`` from an admissions log."""
    latest_admissions = admissions.groupBy("voter_id").agg(
        F.expr("max(election_id) AS admitted_to")
    )
    return (
        voters.join(never_broadcast(latest_admissions), "voter_id", "left")
        .withColumn("last_voted", F.greatest("last_voted", "admitted_to"))
        .drop("admitted_to")
    )


def summarize_admissions(admissions: DataFrame) -> DataFrame:
    """Return the last election each voter voted in before and after the logged admissions."""
    return admissions.groupBy("voter_id").agg(
        F.expr("max_by(district_id, election_id) AS district_id"),
        F.expr("min_by(previous_voted, election_id) AS previous_voted"),
        F.expr("max(election_id) AS last_voted"),
    )


def update_turnout(
    turnout: DataFrame, new_admissions: DataFrame, electorate: DataFrame
) -> DataFrame:
    """Add ``new_admissions`` to the live turnout. Each row must be a voter not yet counted."""
    return (
        turnout.select(*ELECTION_DISTRICT_KEY, "checked_in")
        .unionByName(
            new_admissions.selectExpr(*ELECTION_DISTRICT_KEY, "1L AS checked_in")
        )
        .groupBy(*ELECTION_DISTRICT_KEY)
        .agg(F.expr("sum(checked_in) AS checked_in"))
        .join(electorate, ELECTION_DISTRICT_KEY)
        .select(*ELECTION_DISTRICT_KEY, "eligible", "voted_before", "checked_in")
        .withColumn("turnout", percent("voted_before + checked_in", "eligible"))
    )
