"""Distributed sample sort with a custom comparator that returns results to their source rows.

Each input row is a *strip*: a bounded chunk of a long sequence, stored as packed arrays and
identified by the ``strip`` column. Each record's sort result is routed back to its source strip.

Records are range-partitioned by splitters, recursively, until each bucket fits in worker memory.
Only the first-level splitters are broadcast. Deeper splitters are selected on the executors and
shuffled with their range, so per-process memory does not grow with the input size.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seatwright.llm.support import exchange
from seatwright.llm.support.arrays import chunk_by_size, row_hashes
from seatwright.llm.support.exchange import BLOCK_SCHEMA, Records, count_records
from seatwright.sources.scratch import materialize

RECORDS_PER_BUCKET = 300_000
SAMPLES_PER_BUCKET = 24

ExtractRecordsFn = Callable[[dict], Records]
"""Extracts the records to sort from one strip."""

CompareFn = Callable[[Records, np.ndarray], tuple[np.ndarray, np.ndarray]]
"""Counts, for each record, the mask-selected records that are less than it and equal to it."""

FinalizeFn = Callable[[int, Records, np.ndarray], Records]
"""Computes per-record results from a bucket ID, the bucket's records and their ranks."""


def _sample_records(
    batches: Iterable[pa.RecordBatch], extract_records: ExtractRecordsFn, stride: int
) -> Iterator[Records]:
    """Sample about one in ``stride`` records, deterministically across task retries."""
    for batch in batches:
        for row_idx in range(len(batch)):
            [strip] = batch.slice(row_idx, 1).to_pylist()
            records = extract_records(strip)
            length = count_records(records)
            origin = {
                "strip": np.full(length, strip["strip"]),
                "index": np.arange(length),
            }
            sort_state = {
                "interval": np.zeros(length, np.int64),
                "is_tied": np.zeros(length, bool),
            }
            selection = (
                row_hashes(*origin.values()) % stride == 0
                if stride > 1
                else slice(None)
            )
            yield exchange.take(records | origin | sort_state, selection)


def _rank_records(records: Records, compare: CompareFn) -> np.ndarray:
    return compare(records, np.ones(count_records(records), bool))[0]


@dataclass(frozen=True)
class _RangePartitioner:
    """Splits a key range into subranges, ``fan_out`` of them on average."""

    compare: CompareFn
    fan_out: int

    @property
    def max_parts(self) -> int:
        """Maximum subrange count. Ties and sampling error can roughly double a range's size."""
        return 2 * self.fan_out + 1

    def splitters(self, sample: Records, num_parts: int) -> Records:
        """Return the boundary records that divide a range's sample into equal-sized parts."""
        order = np.argsort(_rank_records(sample, self.compare))
        return exchange.take(
            sample, order[np.arange(1, num_parts) * len(order) // num_parts]
        )

    def splitter_block(
        self, range_id: int, sample: Records
    ) -> Iterator[pa.RecordBatch]:
        """Yield a block of splitters routed to their range.

        Larger ranges get more splitters, so sampling error does not compound across levels.
        """
        num_parts = min(-(-count_records(sample) // SAMPLES_PER_BUCKET), self.max_parts)
        yield exchange.scatter(
            self.splitters(sample, num_parts),
            np.full(num_parts - 1, range_id),
            self.fan_out,
        )

    def split(
        self, range_id: int, records: Records, splitters: list[Records]
    ) -> pa.RecordBatch:
        """Partition a range's records into subranges and update their splitter ``interval``.

        Records equal to a splitter are spread over several ranges, so later levels must treat
        them as ties.
        """
        length = count_records(records)
        combined = exchange.concatenate([records, *splitters])
        counts = self.compare(combined, np.arange(count_records(combined)) >= length)
        num_less, num_equal = (count[:length] for count in counts)
        local_interval = np.where(records["is_tied"], 0, 2 * num_less + num_equal)
        interval = records["interval"] * 2 * self.max_parts + local_interval
        salts = row_hashes(records["strip"], records["index"], interval) >> 1
        bucket_ids = (
            range_id * self.max_parts
            + num_less
            + salts.view(np.int64) % (num_equal + 1)
        )
        sort_state = {
            "interval": interval,
            "is_tied": records["is_tied"] | (num_equal > 0),
        }
        return exchange.scatter(records | sort_state, bucket_ids, self.fan_out)


def _collect_sample(
    strips_df: DataFrame, extract_records: ExtractRecordsFn, stride: int
) -> list[Records]:
    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = list(_sample_records(batches, extract_records, stride))
        if sum(map(count_records, samples)):
            yield pa.record_batch(
                {"block": [exchange.pack(exchange.concatenate(samples))]}
            )

    blocks = strips_df.mapInArrow(sample_partition, "block binary").collect()
    return [exchange.unpack(bytes(row.block)) for row in blocks]


def _range_partition(
    strips_df: DataFrame,
    extract_records: ExtractRecordsFn,
    partitioner: _RangePartitioner,
    num_levels: int,
    total: int,
) -> DataFrame:
    """Range-partition all records over ``num_levels`` levels into blocks, one route per range."""

    def stride_for(level: int) -> int:
        return max(total // (partitioner.fan_out**level * SAMPLES_PER_BUCKET), 1)

    samples = _collect_sample(strips_df, extract_records, stride_for(1))
    splitters = (
        [partitioner.splitters(exchange.concatenate(samples), partitioner.fan_out)]
        if samples
        else []
    )
    broadcast_splitters = strips_df.sparkSession.sparkContext.broadcast(splitters)
    splitter_dfs = []

    def apply_splitters(stride: int) -> DataFrame:
        def split_first_level(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sampled = _sample_records(batches, extract_records, stride)
            for chunk in chunk_by_size(sampled, count_records, RECORDS_PER_BUCKET):
                yield partitioner.split(
                    0, exchange.concatenate(chunk), broadcast_splitters.value
                )

        blocks_df = strips_df.mapInArrow(split_first_level, BLOCK_SCHEMA)
        for level, level_splitters_df in enumerate(splitter_dfs, start=1):
            blocks_df = exchange.relay(
                blocks_df,
                partitioner.fan_out**level,
                partitioner.split,
                level_splitters_df,
            )
        return blocks_df

    for level in range(2, num_levels + 1):
        samples_df = apply_splitters(stride_for(level))
        splitters_df = exchange.gather(
            samples_df, partitioner.fan_out, partitioner.splitter_block, BLOCK_SCHEMA
        )
        splitter_dfs.append(materialize(splitters_df, "splitters"))
    return apply_splitters(stride=1)


def sort_batches(
    strips_df: DataFrame,
    extract_records: ExtractRecordsFn,
    compare: CompareFn,
    total: int,
    finalize: FinalizeFn | None = None,
) -> DataFrame:
    """Sort about ``total`` records and return each ``strip`` with its packed ``answers``.

    By default, the result is a ``values`` array of positive ranks that increase in sort order.
    Ranks have gaps, so each bucket can be ranked without the sizes of the others. A hot key that
    equals several splitters is spread over all buckets between them.
    """
    num_buckets = exchange.bucket_count(
        strips_df.sparkSession, total, RECORDS_PER_BUCKET
    )
    num_levels = 1
    while exchange.MAX_FAN_OUT**num_levels < num_buckets:
        num_levels += 1
    partitioner = _RangePartitioner(
        compare, fan_out=math.ceil(num_buckets ** (1 / num_levels))
    )

    def sort_bucket(bucket_id: int, records: Records) -> Iterator[pa.RecordBatch]:
        local_ranks = np.where(records["is_tied"], 0, _rank_records(records, compare))
        ranks = (records["interval"] << 32) + local_ranks + 1
        results = finalize(bucket_id, records, ranks) if finalize else {"values": ranks}
        yield exchange.scatter_responses(records, results, num_buckets)

    blocks_df = _range_partition(
        strips_df, extract_records, partitioner, num_levels, total
    )
    responses_df = exchange.gather(
        blocks_df, partitioner.fan_out, sort_bucket, BLOCK_SCHEMA
    )
    return exchange.gather_responses(responses_df, num_buckets)


def unpack_values(packed: bytes) -> np.ndarray:
    """Unpack the ``values`` array from a packed column such as ``answers``."""
    return exchange.unpack(packed)["values"]
