"""K-anonymous turnout statistics by region, gender and age.

Groups below the minimum size are merged by progressively generalizing their quasi-identifiers.
Published groups never share a voter, which prevents differencing attacks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.functions.arithmetic import percent

QUASI_IDENTIFIERS = ["state_id", "district_id", "gender", "birth_decade"]

# Levels in the order they are applied, each with the columns it suppresses.
GENERALIZATION_LEVELS = {
    "district": [],
    "state": ["district_id"],
    "nation": ["state_id"],
    "rest": ["gender", "birth_decade"],
}
_REGIONAL_LEVELS = "district", "state"


def count_voters_by_cohort(voters: DataFrame) -> DataFrame:
    """Aggregate the roll into ``voters`` counts by every column the turnout statistics need."""
    birth_decade = F.expr(
        "year(birth_date) - pmod(year(birth_date), 10) AS birth_decade"
    )
    election_cols = "first_election", "last_election", "last_voted"
    return voters.groupBy("district_id", "gender", birth_decade, *election_cols).agg(
        F.expr("count(*) voters")
    )


def anonymous_turnout(
    cohort_counts: DataFrame,
    elections: DataFrame,
    districts: DataFrame,
    min_group_size: int,
) -> DataFrame:
    """Compute turnout from ``count_voters_by_cohort`` for the latest known election with votes.

    Voters in unknown districts start at the national level. A residual group with fewer than
    ``min_group_size`` voters is suppressed.
    """
    elections_with_votes = cohort_counts.selectExpr("last_voted AS election_id").join(
        elections, "election_id"
    )
    groups = (
        cohort_counts.withColumn(
            "election_id", elections_with_votes.select(F.max("election_id")).scalar()
        )
        .filter(
            "election_id BETWEEN first_election AND coalesce(last_election, election_id)"
        )
        .join(districts, "district_id", "left")
        .selectExpr(
            "*",
            "cast(NULL AS string) AS group_level",
            "voters AS eligible",
            "if(last_voted = election_id, voters, 0) AS voted",
        )
    )
    for level, suppressed_cols in GENERALIZATION_LEVELS.items():
        masked_cols = {
            name: F.when(F.isnotnull("group_level"), F.col(name))
            for name in suppressed_cols
        }
        region_condition = (
            "state_id IS NOT NULL" if level in _REGIONAL_LEVELS else "true"
        )
        level_sql = (
            f"if({region_condition} AND eligible >= {min_group_size}, '{level}', NULL)"
        )
        groups = (
            groups.withColumns(masked_cols)
            .groupBy("election_id", "group_level", *QUASI_IDENTIFIERS)
            .agg(*(F.sum(name).alias(name) for name in ("eligible", "voted")))
            .withColumn("group_level", F.expr(f"coalesce(group_level, {level_sql})"))
        )
    published = groups.filter("group_level IS NOT NULL")
    return published.withColumn("turnout", percent("voted", "eligible"))
