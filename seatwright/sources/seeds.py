"""Seed data for initializing a new store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seatwright.schemas import (
    LEDGER_SCHEMAS,
    PLACEHOLDER_ID,
    PLACEHOLDER_NAME,
    TABLE_SCHEMAS,
)

# The German states with their codes and base seats (598 in total, before overhang and levelling).
GERMAN_STATES = [
    (1, "BW", "Baden-Württemberg", 76),
    (2, "BY", "Bayern", 92),
    (3, "BE", "Berlin", 24),
    (4, "BB", "Brandenburg", 19),
    (5, "HB", "Bremen", 5),
    (6, "HH", "Hamburg", 13),
    (7, "HE", "Hessen", 43),
    (8, "MV", "Mecklenburg-Vorpommern", 13),
    (9, "NI", "Niedersachsen", 59),
    (10, "NW", "Nordrhein-Westfalen", 128),
    (11, "RP", "Rheinland-Pfalz", 30),
    (12, "SL", "Saarland", 7),
    (13, "SN", "Sachsen", 32),
    (14, "ST", "Sachsen-Anhalt", 18),
    (15, "SH", "Schleswig-Holstein", 22),
    (16, "TH", "Thüringen", 17),
]

# The German federal elections of 2009 and 2013.
GERMAN_ELECTIONS = [(1, date(2009, 9, 27)), (2, date(2013, 9, 22))]

# The parties in the German national chart, in display order.
GERMAN_PARTY_CHART_ORDER = [
    "CDU",
    "CSU",
    "SPD",
    "DIE LINKE",
    "GRÜNE",
    "FDP",
    "PIRATEN",
    "AfD",
]

GERMAN_SEED_ROWS = {
    "states": GERMAN_STATES,
    "elections": GERMAN_ELECTIONS,
    "parties": [
        (rank, name, False, rank)
        for rank, name in enumerate(GERMAN_PARTY_CHART_ORDER, start=1)
    ],
}
PLACEHOLDER_ROWS = {
    "parties": (PLACEHOLDER_ID, PLACEHOLDER_NAME, False, None),
    "candidates": (PLACEHOLDER_ID, PLACEHOLDER_NAME, PLACEHOLDER_NAME, 1900),
}


def _build_literal_table(
    spark: SparkSession, name: str, rows: list[tuple]
) -> DataFrame:
    """Build a table from literals in the query plan, so no Python worker is needed."""
    row_structs = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    schema = StructType.fromDDL((TABLE_SCHEMAS | LEDGER_SCHEMAS)[name])
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(row_structs))
        .toDF(*schema.names)
        .to(schema)
    )


def german(spark: SparkSession, name: str) -> DataFrame:
    """Return the German seed data for ``states``, ``elections`` or the chart's ``parties``."""
    return _build_literal_table(spark, name, GERMAN_SEED_ROWS[name])


def build_placeholder_row(spark: SparkSession, name: str) -> DataFrame:
    """Build the ``parties`` or ``candidates`` placeholder row that receives unmatched votes."""
    return _build_literal_table(spark, name, [PLACEHOLDER_ROWS[name]])
