"""Electoral roll maintenance. Voters are only ever soft-deleted, by setting ``last_election``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.functions.records import first_matching_label
from seatwright.functions.text import parse_number
from seatwright.operators.joins import prefilter_by_keys, anti_join
from seatwright.operators.lookups import flag_known_place
from seatwright.operators.selection import find_nth_lowest
from seatwright.schemas import ELECTION_DISTRICT_KEY
from seatwright.sources.scratch import materialize

PERSON_COLUMNS = ["first_name", "last_name", "birth_date", "address", "gender"]
VOTER_COLUMNS = [
    "voter_id",
    *PERSON_COLUMNS,
    "district_id",
    "first_election",
    "last_election",
    "last_voted",
]


def compute_electorate_changes(sheets: DataFrame) -> DataFrame:
    """Compute each district's change in electorate since the last election that reported one."""
    previous_electorate = (
        "lag(electorate, 1, 0) OVER (PARTITION BY district_id ORDER BY election_id)"
    )
    return (
        sheets.groupBy(*ELECTION_DISTRICT_KEY)
        .agg(F.sum(parse_number("voters")).alias("electorate"))
        .filter("electorate IS NOT NULL")
        .selectExpr("*", f"{previous_electorate} AS previous_electorate")
        .selectExpr(
            "*",
            "greatest(electorate - previous_electorate, 0) AS to_add",
            "greatest(previous_electorate - electorate, 0) AS to_retire",
        )
    )


def find_discrepancies(changes: DataFrame, eligible_counts: DataFrame) -> DataFrame:
    """Find districts whose published electorate differs from the roll's eligible voter count."""
    return (
        changes.join(eligible_counts, ELECTION_DISTRICT_KEY, "left")
        .selectExpr(
            *ELECTION_DISTRICT_KEY, "electorate", "coalesce(eligible, 0) AS eligible"
        )
        .selectExpr("*", "electorate - eligible AS missing_voters")
        .filter("missing_voters <> 0")
    )


def find_duplicate_voters(voters: DataFrame) -> DataFrame:
    """Return one row per name, birth date and address registered under more than one voter id.

    The ids are summarized rather than collected or paired, because a roll of placeholder voters
    can have millions under one name.
    """
    return (
        voters.groupBy("first_name", "last_name", "birth_date", "address")
        .agg(
            F.expr("count(*) AS entries"),
            F.expr("count_if(last_election IS NULL) AS open_entries"),
            F.expr("min(voter_id) AS lowest_voter_id"),
            F.expr("max(voter_id) AS highest_voter_id"),
        )
        .filter("entries > 1")
    )


def find_duplicate_entries(voters: DataFrame) -> DataFrame:
    """Return every roll entry of each duplicate voter, with that person's ``lowest_voter_id``."""
    person_key = ["first_name", "last_name", "birth_date", "address"]
    # Materialize first so the join gets its own shuffle, where Spark can split skewed partitions.
    duplicates = materialize(find_duplicate_voters(voters), "duplicate-voters")
    return voters.join(duplicates, person_key).select(
        "voter_id", "lowest_voter_id", "district_id", "first_election", "last_election"
    )


def _can_retire_after_sql(election: str) -> str:
    return f"first_election <= {election} AND last_voted <= {election}"


def plan_retirements(voters: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``retired_after`` to the roll: the new last election of voters to retire, otherwise null.

    If a district shrank by n, the n lowest ids are selected among its voters who last voted before
    the decrease. Only the cutoff id is computed and then compared with each voter in place, so the
    roll is neither shuffled nor sorted, regardless of district size.
    """
    quotas = changes.filter("to_retire > 0").selectExpr(
        "district_id", "election_id - 1 AS final_election", "to_retire"
    )
    retirable_voters = voters.join(
        materialize(quotas, "retirement-quotas"), "district_id"
    )
    retirable_voters = retirable_voters.filter(_can_retire_after_sql("final_election"))
    cutoffs = (
        find_nth_lowest(
            retirable_voters, ["district_id", "final_election"], "voter_id", "to_retire"
        )
        .groupBy("district_id")
        .agg(F.expr("collect_list(struct(final_election, cutoff)) AS quotas"))
    )
    should_retire = f"quota -> voter_id <= quota.cutoff AND {_can_retire_after_sql('quota.final_election')}"
    return voters.join(cutoffs, "district_id", "left").selectExpr(
        *VOTER_COLUMNS,
        f"array_max(filter(quotas, {should_retire}).final_election) AS retired_after",
    )


def get_retired_voters(retirement_plan: DataFrame) -> DataFrame:
    """Return the voters selected by ``plan_retirements``, with their old and new last election."""
    return retirement_plan.filter("retired_after IS NOT NULL").selectExpr(
        "voter_id",
        "district_id",
        "last_election AS old_last_election",
        "retired_after AS last_election",
    )


def apply_retirements(retirement_plan: DataFrame) -> DataFrame:
    """Apply ``plan_retirements`` output to the full roll, labelling voters 'retired' or 'kept'."""
    return retirement_plan.withColumn(
        "last_election", F.coalesce("retired_after", "last_election")
    ).selectExpr(
        *VOTER_COLUMNS, "if(retired_after IS NULL, 'kept', 'retired') AS change_type"
    )


def validate_enrolments(
    requests: DataFrame, elections: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return enrolment requests with their first validation error in ``fault``, null if valid."""
    validation_error = first_matching_label(
        {
            "unknown_election": "NOT known_election",
            "unknown_district": "NOT known_district",
            "no_voter_id": "voter_id IS NULL",
            "incomplete_person": " OR ".join(
                f"person.{name} IS NULL" for name in PERSON_COLUMNS
            ),
        }
    )
    enrolments = requests.filter("request_type = 'enroll'")
    return flag_known_place(enrolments, elections, districts).withColumn(
        "fault", validation_error
    )


def get_accepted_enrolments(
    validated_requests: DataFrame, voters: DataFrame
) -> DataFrame:
    """Return the earliest valid request for each voter id that is not already on the roll."""
    earliest_request = (
        "min(struct(ts, request_id, election_id, district_id, person)) AS earliest"
    )
    earliest_per_voter = (
        validated_requests.filter("fault IS NULL")
        .groupBy("voter_id")
        .agg(F.expr(earliest_request))
    )
    existing_voters = prefilter_by_keys(
        voters, validated_requests, "voter_id", validated_requests.count()
    )
    return anti_join(earliest_per_voter, existing_voters, "voter_id").select(
        "voter_id", "earliest.*"
    )


def refused_enrolments(
    validated_requests: DataFrame, accepted_requests: DataFrame
) -> DataFrame:
    """Return the deduplicated requests that were not accepted, with a rejection ``reason``."""
    reason = "coalesce(fault, 'already_enrolled') AS reason"
    requests = validated_requests.selectExpr(
        "request_id", "ts", *ELECTION_DISTRICT_KEY, "voter_id", "person", reason
    )
    return anti_join(requests.distinct(), accepted_requests, "request_id")


def build_new_voters(accepted_requests: DataFrame) -> DataFrame:
    """Convert accepted enrolment requests to electoral roll rows."""
    return accepted_requests.selectExpr(
        "voter_id",
        "person.*",
        "district_id",
        "election_id AS first_election",
        "cast(NULL AS bigint) AS last_election",
        "cast(NULL AS bigint) AS last_voted",
        "'enrolled' AS change_type",
    )
