"""Store maintenance: validation after bulk loads and detection of superseded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwright.operators import ballots, constraints
from seatwright.sources.store import StoreSource, Store, open_snapshot
from seatwright.sources.votes import read_base_tables, recount


def check_constraints(spark: SparkSession, data_dir: StoreSource) -> DataFrame:
    """Count the rows violating each unique, foreign key, not-null and length constraint."""
    table_names = {*constraints.RULES, *constraints.ID_COLUMNS}
    return constraints.count_all_violations(
        read_base_tables(open_snapshot(spark, data_dir), table_names)
    )


def audit_stored_votes(spark: SparkSession, data_dir: StoreSource) -> DataFrame:
    """Report stored votes that are marked valid but fail the ballot intake checks."""
    store = open_snapshot(spark, data_dir)
    tables = store.tables("elections", "districts", "nominations")
    return ballots.audit_votes(recount(store), *tables)


def superseded_files(spark: SparkSession, store_dir: str) -> DataFrame:
    """List the manifests and directories the latest snapshot doesn't need, without deleting them.

    Deleting them frees space and erases earlier ballot box totals, which could be diffed to reveal
    which votes were cast together. Only delete them when no job is running and no other store has
    been branched from an earlier snapshot of this one.
    """
    paths = F.lit(Store(spark, store_dir).superseded_paths()).cast("array<string>")
    return spark.range(1).select(F.explode(paths).alias("path"))
