"""Join helpers for large tables that scale with the number of voters.

Dimension tables and materialized aggregates do not need these helpers: Spark knows their size and
broadcasts them only if they are within the session's broadcast threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.operators.bloom import BloomFilter

# This limit only applies to rows with a few numeric columns, so it amounts to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to prevent a large DataFrame from being broadcast.

    Spark estimates size from compressed files and the number of columns read, which can be a
    hundred times too low for sequential ids. A sort-merge join can spill to disk instead.
    """
    return rows.hint("merge")


def flag_matches(rows: DataFrame, keys: DataFrame, flag: str) -> DataFrame:
    """Add the boolean column ``flag``, indicating whether each row has a match in ``keys``.

    Joins on all columns of ``keys``, which must not contain duplicates. Null keys never match.
    """
    joined = rows.join(keys.selectExpr("*", f"true AS {flag}"), keys.columns, "left")
    return joined.withColumn(flag, F.expr(f"{flag} IS NOT NULL"))


def anti_join(rows: DataFrame, table: DataFrame, *key: str) -> DataFrame:
    """Return the rows whose ``key`` is not in a large table, such as the voter roll or a ledger.

    Uses an outer join because Spark may push an anti join below the aggregation that deduplicated
    ``rows``, which would shuffle all duplicates of a hot key to one task.
    """
    flagged = flag_matches(rows, never_broadcast(table.select(*key)), "is_present")
    return flagged.filter("NOT is_present").drop("is_present")


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small enough to broadcast. Triggers a count action."""
    return rows.count() <= MAX_BROADCAST_ROWS


def prefilter_by_keys(
    table: DataFrame, requests: DataFrame, key: str, total: int
) -> DataFrame:
    """Filter a large table to rows whose ``key`` is in ``requests``, allowing false positives.

    The voter roll or ledger is only scanned, so shuffle size scales with the ``total`` number of
    requests. Small batches broadcast their key hashes directly, while large batches use a Bloom
    filter. ``key`` may contain several comma-separated SQL expressions.
    """
    if total > MAX_BROADCAST_ROWS:
        return BloomFilter.of(requests, key, total).thin_out(table, key)
    key_hashes = F.broadcast(requests.selectExpr(f"xxhash64({key}) AS requested"))
    return table.join(key_hashes, F.expr(f"xxhash64({key}) = requested"), "left_semi")


def join_aggregates(
    table: DataFrame, ledger: DataFrame, key: str, *agg_exprs: str
) -> DataFrame:
    """Aggregate the ledger by ``key`` with SQL ``agg_exprs`` and left join it onto a large table.

    The aggregates of a small ledger are broadcast. For a large ledger the table is scanned twice:
    rows that pass a Bloom filter of the ledger's keys are joined, and the rest bypass the shuffle.
    The join key must have the same type on both sides.
    """
    ledger_count = ledger.count()
    aggregated = ledger.groupBy(key).agg(*map(F.expr, agg_exprs))
    if ledger_count <= MAX_BROADCAST_ROWS:
        return table.join(F.broadcast(aggregated), key, "left")
    bloom_filter = BloomFilter.of(ledger, key, ledger_count)
    joined = bloom_filter.thin_out(table, key).join(
        never_broadcast(aggregated), key, "left"
    )
    return joined.unionByName(
        bloom_filter.strangers(table, key), allowMissingColumns=True
    )
