"""SHA-256 digests of the sorted members of arbitrarily large groups."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Members are collected into the same span if they differ only in this many low bits.
SPAN_BITS = 12

_DIGESTS_PER_BATCH = 10_000


def digest_members(members_df: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Compute the ``sha256`` of each group's distinct integer members, ascending and comma-joined.

    ``group_col`` must be binary. Members are sorted and serialized one span at a time. Hashing is
    sequential, so a single task then streams a group's spans without loading them all into memory.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = (
            row
            for b in batches
            for row in zip(b[group_col].to_pylist(), b["listed"].to_pylist())
        )
        groups = groupby(spans, itemgetter(0))
        while digests := {
            key: _digest_parts(p) for key, p in islice(groups, _DIGESTS_PER_BATCH)
        }:
            yield pa.record_batch(
                {group_col: list(digests), "sha256": list(digests.values())}
            )

    members_csv = F.array_join(
        F.sort_array(F.collect_set(member_col)).cast("array<string>"), ","
    )
    return (
        members_df.groupBy(group_col, F.shiftright(member_col, SPAN_BITS).alias("span"))
        .agg(members_csv.alias("listed"))
        .repartition(group_col)
        .sortWithinPartitions(group_col, "span")
        .mapInArrow(digest_partition, f"{group_col} binary, sha256 string")
    )


def _digest_parts(parts: Iterator[tuple[int, str]]) -> str:
    hasher = hashlib.sha256(next(parts)[1].encode())
    for _, members_csv in parts:
        hasher.update(f",{members_csv}".encode())
    return hasher.hexdigest()
