"""Joins and first-come-first-served conflict resolution on heavily skewed keys.

A stuck terminal or an attack can make one token or voter account for a large share of requests.
These hot keys are salted to distribute their rows across tasks. Other keys are not split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwright.session import get_shuffle_partitions

# Size salt buckets so that this many fit in one task, which lets hashing balance the load.
BUCKETS_PER_TASK = 4

# Minimum bucket size. Keys with at most this many rows are not worth salting.
MIN_PIECE_ROWS = 1_000

# Expected number of sampled rows per full bucket, which determines the sampling rate.
SAMPLES_PER_BUCKET = 100


def _find_hot_keys(rows: DataFrame, key: str, total: int) -> tuple[list[int], int]:
    """Return the hashes of keys estimated to exceed one bucket, and the maximum buckets per key.

    Hot keys cannot outnumber the buckets, so the collected result does not grow with the input.
    """
    num_buckets = BUCKETS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    if total <= MIN_PIECE_ROWS:
        return [], 1
    rows_per_bucket = max(total // num_buckets, MIN_PIECE_ROWS)
    sample_rate = min(SAMPLES_PER_BUCKET / rows_per_bucket, 1.0)
    buckets_by_hash = dict(
        rows.select(key)
        .sample(sample_rate, seed=0)
        .groupBy(F.xxhash64(key))
        .agg(F.ceil(F.count("*") / (sample_rate * rows_per_bucket)).alias("pieces"))
        .filter("pieces > 1")
        .collect()
    )
    return sorted(buckets_by_hash), max(buckets_by_hash.values(), default=1)


def salt_hot_keys(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    *salt_columns: str,
    total: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column to both sides so that a join on key and salt avoids partition skew.

    Hot keys in ``rows`` are salted by the hash of ``salt_columns``, and their ``lookup`` rows are
    replicated for each salt value. Hot key detection runs eagerly and affects only load balancing,
    never the result. Pass the row count as ``total``, if known, to skip counting ``rows``.
    """
    hot_hashes, num_salts = _find_hot_keys(
        rows, key, rows.count() if total is None else total
    )
    is_hot = F.xxhash64(key).isin(hot_hashes)
    row_salt = F.when(
        is_hot, F.pmod(F.hash(*salt_columns), F.lit(num_salts))
    ).otherwise(0)
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    return (
        rows.withColumn("salt", row_salt),
        lookup.withColumn("salt", F.explode(F.sequence(F.lit(0), max_salt))),
    )


def grant_claims(
    rows: DataFrame, key: str, claim: Column, order: Sequence[str]
) -> DataFrame:
    """Add ``is_granted``: whether a row's claim is higher than all earlier claims on its key.

    Null claims are never granted and do not affect other rows. ``rows`` must be salted. Claims are
    compared within each salt bucket first, and only the remaining ones are shuffled to one task
    per key. The result is exact: any claim that an eliminated claim would block is also blocked by
    the claim that eliminated it.
    """

    def nullify_blocked_claims(bucket: Column | str) -> Column:
        window = Window.partitionBy(key, bucket).orderBy(*order)
        previous_max = F.max("claim").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.when(F.col("claim") <= previous_max, None).otherwise(F.col("claim"))

    return (
        rows.withColumn("claim", claim)
        .withColumn("claim", nullify_blocked_claims("salt"))
        .withColumn(
            "is_granted",
            nullify_blocked_claims(F.expr("if(claim IS NULL, salt, -1)")).isNotNull(),
        )
        .drop("claim", "salt")
    )
