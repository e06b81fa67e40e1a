"""Generate a placeholder electoral roll from the published electorate and ballot counts.

In each election, a district's roll changes in one of three ways:

- It grows by more than the ballot count. One new voter per ballot is *marked* as having voted.
- It grows by at most the ballot count. Ballots are attributed to previously marked voters, lowest
  voter numbers first.
- It shrinks by n, and n marked voters are retired, again lowest voter numbers first.

A voter's history therefore depends only on their rank among the district's marked voters. The rules
are evaluated on runs of consecutive voters with the same history, and only then are the runs
expanded to one row per voter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.functions.text import parse_number
from seatwright.operators.fanout import repeat_rows
from seatwright.operators.roll import compute_electorate_changes
from seatwright.schemas import ELECTION_DISTRICT_KEY

# Dummy name and personal details shared by all placeholder voters.
PLACEHOLDER_PERSON = [
    "'FN' AS first_name",
    "'LN' AS last_name",
    "DATE '1900-01-01' AS birth_date",
    "'AD' AS address",
    "'?' AS gender",
]

_DISTRICT_WINDOW = "PARTITION BY district_id ORDER BY election_id"


def _build_cohorts(sheets: DataFrame) -> DataFrame:
    """Build a cohort of new voters per election and district, with offsets and ``later`` changes."""
    ballot_counts = (
        sheets.filter(parse_number("voters").isNotNull())
        .groupBy(ELECTION_DISTRICT_KEY)
        .agg(F.coalesce(F.sum(parse_number("voted")), F.lit(0)).alias("voted"))
    )
    following_window = (
        f"{_DISTRICT_WINDOW} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING"
    )
    return (
        compute_electorate_changes(sheets)
        .join(ballot_counts, ELECTION_DISTRICT_KEY)
        .selectExpr(
            "*",
            "if(to_add > voted, voted, 0) AS marked",
            "if(to_add BETWEEN 1 AND voted, voted, 0) AS to_mark",
        )
        .selectExpr(
            "*",
            f"sum(to_add) OVER ({_DISTRICT_WINDOW}) - to_add AS numbers_before",
            f"sum(marked) OVER ({_DISTRICT_WINDOW}) - marked AS marked_before",
            f"collect_list(struct(election_id, to_mark, to_retire)) OVER ({following_window}) AS later",
            # This unpartitioned window sees one row per election and district, regardless of voter count.
            "sum(to_add) OVER (ORDER BY district_id, election_id) - to_add AS ids_before",
        )
    )


def _split_cohorts(cohorts: DataFrame) -> DataFrame:
    """Split cohorts at later change boundaries into runs of ``size`` voters at offset ``skipped``."""
    clamp_to_cohort = "ranks -> least(greatest(ranks - marked_before, 0), marked)"
    boundaries = f"array(0, marked, to_add) || transform(later.to_mark || later.to_retire, {clamp_to_cohort})"

    def latest_election_sql(quota_field: str) -> str:
        applicable_changes = (
            f"filter(later, change -> change.{quota_field} >= marked_before + run_end)"
        )
        return f"array_max({applicable_changes}.election_id)"

    return (
        cohorts.selectExpr("*", f"sort_array(array_distinct({boundaries})) AS ends")
        .selectExpr("*", "posexplode(ends) AS (run, run_end)")
        .filter("run > 0")
        .selectExpr(
            "district_id",
            "ids_before",
            "numbers_before",
            "get(ends, run - 1) AS skipped",
            "run_end - get(ends, run - 1) AS size",
            "election_id AS first_election",
            f"if(run_end <= marked, {latest_election_sql('to_retire')} - 1, NULL) AS last_election",
            f"if(run_end <= marked, coalesce({latest_election_sql('to_mark')}, election_id), NULL) last_voted",
        )
    )


def generate_placeholder_roll(sheets: DataFrame, id_offset: int = 0) -> DataFrame:
    """Generate one row per voter implied by result sheets. ``voter_no`` starts at 1 per district."""
    return repeat_rows(
        _split_cohorts(_build_cohorts(sheets)), "size", "number"
    ).selectExpr(
        f"{id_offset} + ids_before + skipped + number AS voter_id",
        "district_id",
        "numbers_before + skipped + number AS voter_no",
        *PLACEHOLDER_PERSON,
        "first_election",
        "last_election",
        "last_voted",
    )
