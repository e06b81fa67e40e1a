"""Block-based shuffle for large numbers of small records, such as one per word of a corpus.

As Spark rows, records of two or three numbers would take several times the space of their source
text. Tasks therefore pack all records for a bucket into a compressed block, and Spark shuffles the
blocks. Buckets are sized to fit in worker memory, so the bucket count grows with the input.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from seatwright.llm.support.arrays import (
    chunk_by_size,
    mix64,
    run_offsets,
    hash_to_bucket,
)

Records = dict[str, np.ndarray]
"""Equal-length columns. Each is an integer array or a byte matrix with one row per record."""

CombineFn = Callable[[Records], Records]
"""A combiner that partially aggregates records, for example by summing per key."""

BLOCK_SCHEMA = "route int, block binary"

# Above this many buckets, records are shuffled in multiple hops to avoid tiny blocks.
MAX_FAN_OUT = 2048

_RECORDS_PER_HOP = 1_000_000


def count_records(records: Records) -> int:
    """Return the number of records."""
    return len(next(iter(records.values())))


def take(records: Records, index: np.ndarray | slice) -> Records:
    """Select records by position or boolean mask."""
    return {name: column[index] for name, column in records.items()}


def concatenate(parts: Sequence[Records]) -> Records:
    """Concatenate the records of all parts, preserving order."""
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _byte_planes(column: np.ndarray) -> Iterable[np.ndarray]:
    """Split a column into one plane per byte position, omitting unused high-order bytes."""
    if column.itemsize == 1:
        return [column.ravel().view(np.uint8)]
    num_planes = (
        int(column.view(f"u{column.itemsize}").max(initial=0)).bit_length() + 7
    ) // 8
    return (
        np.ascontiguousarray(column)
        .view(np.uint8)
        .reshape(-1, column.itemsize)
        .T[:num_planes]
    )


def pack(records: Records, compressor: zstandard.ZstdCompressor | None = None) -> bytes:
    """Serialize records into a compressed block.

    Byte planes are compressed separately because their value distributions differ. Sorted columns
    are delta-encoded.
    """
    headers, all_planes = [], []
    for name, column in records.items():
        is_sorted = column.itemsize > 1 and (column[1:] >= column[:-1]).all()
        planes = _byte_planes(
            np.ediff1d(column, to_begin=column[:1]) if is_sorted else column
        )
        header = name, column.dtype.str, int(is_sorted), len(planes), *column.shape
        headers.append(" ".join(map(str, header)))
        all_planes.extend(planes)
    stream = (compressor or zstandard.ZstdCompressor(1)).compressobj(
        sum(map(len, all_planes))
    )
    parts = [";".join(headers).encode(), b"\n"]
    for plane in all_planes:
        parts += stream.compress(plane.tobytes()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*parts, stream.flush()])


def unpack(block: bytes) -> Records:
    """Deserialize a block produced by ``pack``."""
    header, _, body = block.partition(b"\n")
    data = np.frombuffer(zstandard.decompress(body), np.uint8)
    records = {}
    for name, dtype, is_sorted, num_planes, *shape in map(
        str.split, header.decode().split(";")
    ):
        column = records[name] = np.zeros([int(dim) for dim in shape], dtype)
        planes = column.reshape(-1).view(np.uint8).reshape(-1, column.itemsize).T
        for plane in planes[: int(num_planes)]:
            plane[:], data = data[: column.size], data[column.size :]
        if int(is_sorted):
            np.cumsum(column, dtype=dtype, out=column)
    return records


def _pack_blocks(routes: np.ndarray, records: Records) -> pa.RecordBatch:
    # Downcast the routes, since small integer types sort in linear time.
    order = np.argsort(
        routes.astype(np.min_scalar_type(routes.max(initial=0))), kind="stable"
    )
    routes = routes[order]
    compressor = zstandard.ZstdCompressor(1)
    offsets = run_offsets(routes)
    blocks = [
        pack(take(records, order[a:b]), compressor)
        for a, b in zip(offsets, offsets[1:])
    ]
    columns = [
        pa.array(routes[offsets[:-1]], pa.int32()),
        pa.array(blocks, pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["route", "block"])


def _group_by_route(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[Records]]]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["route"].to_pylist(), batch["block"])
    )
    for route, group in groupby(rows, itemgetter(0)):
        yield route, (unpack(block.as_py()) for _, block in group)


def _num_shuffle_partitions(spark: SparkSession) -> int:
    # This whole module is shipped to workers, so it can't import from outside its package.
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_count(spark: SparkSession, total: int, per_bucket: int) -> int:
    """Return a bucket count that fits ``total`` and is a multiple of the shuffle partition count."""
    num_partitions = _num_shuffle_partitions(spark)
    return num_partitions * (total // (per_bucket * num_partitions) + 1)


def _buckets_per_route(num_buckets: int) -> list[int]:
    """Return the number of buckets that share a route at each hop."""
    route_sizes = [1]
    while route_sizes[0] * MAX_FAN_OUT < num_buckets:
        route_sizes.insert(0, route_sizes[0] * MAX_FAN_OUT)
    return route_sizes


def _route_records(
    records: Records, bucket_ids: np.ndarray, route_size: int
) -> pa.RecordBatch:
    return _pack_blocks(
        bucket_ids // route_size,
        records if route_size == 1 else {**records, "_target": bucket_ids},
    )


def scatter(
    records: Records, bucket_ids: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Pack records into blocks routed to their target buckets, as ``BLOCK_SCHEMA`` rows."""
    return _route_records(records, bucket_ids, _buckets_per_route(num_buckets)[0])


def relay(
    blocks_df: DataFrame,
    num_routes: int,
    reroute: Callable[[int, Records, list[Records]], pa.RecordBatch],
    side_inputs_df: DataFrame | None = None,
) -> DataFrame:
    """Run one shuffle hop, sharding each route across tasks if tasks outnumber routes.

    ``reroute`` repartitions a bounded chunk of records. It receives the route, the records and the
    route's blocks from ``side_inputs_df``, which are replicated to every shard of the route.
    """

    def reroute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        side_inputs = {}
        for sort_key, parts in _group_by_route(batches):
            route, has_records = divmod(sort_key, 2)
            if has_records:
                for chunk in chunk_by_size(parts, count_records, _RECORDS_PER_HOP):
                    yield reroute(route, concatenate(chunk), side_inputs.get(route, []))
            else:
                side_inputs = {route: list(parts)}

    num_partitions = _num_shuffle_partitions(blocks_df.sparkSession)
    num_shards = -(-num_partitions // num_routes)
    # Shard by partition ID: a retried task may pack records differently but must route them the same.
    sharded_df = blocks_df.selectExpr(
        "*", f"spark_partition_id() % {num_shards} AS share", "1 AS has_records"
    )
    if side_inputs_df is not None:
        sharded_df = sharded_df.union(
            side_inputs_df.selectExpr(
                "*", f"explode(sequence(0, {num_shards - 1}))", "0"
            )
        )
    # Give each route two sort keys so that its side inputs sort immediately before its records.
    keyed_df = sharded_df.selectExpr(
        f"route * {num_shards} + share AS task",
        "2 * route + has_records AS route",
        "block",
    )
    shuffled_df = keyed_df.repartitionById(num_partitions, "task")
    return shuffled_df.sortWithinPartitions("route").mapInArrow(
        reroute_partition, BLOCK_SCHEMA
    )


def _forward(
    blocks_df: DataFrame, num_routes: int, route_size: int, combine: CombineFn
) -> DataFrame:
    def reroute(
        _route: int, records: Records, _side_inputs: list[Records]
    ) -> pa.RecordBatch:
        records = combine(records)
        bucket_ids = records.pop("_target")
        return _route_records(records, bucket_ids, route_size)

    return relay(blocks_df, num_routes, reroute)


def _merge_parts(parts: Iterable[Records], combine: CombineFn) -> Records:
    buffer = []
    for chunk in chunk_by_size(parts, count_records, 2 * _RECORDS_PER_HOP):
        buffer = [combine(concatenate(buffer)), *chunk] if buffer else chunk
    return concatenate(buffer)


def gather(
    blocks_df: DataFrame,
    num_buckets: int,
    process_bucket: Callable[[int, Records], Iterable[pa.RecordBatch]],
    schema: str,
    combine: CombineFn = dict,
) -> DataFrame:
    """Call ``process_bucket`` with each non-empty bucket's ID and its records, in arbitrary order.

    ``combine`` is applied at every hop and whenever a bucket's buffer grows large, so a hot key
    emitted by every map task uses no more memory than any other key.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bucket_id, parts in _group_by_route(batches):
            yield from process_bucket(bucket_id, _merge_parts(parts, combine))

    for prev_route_size, route_size in pairwise(_buckets_per_route(num_buckets)):
        blocks_df = _forward(
            blocks_df, -(-num_buckets // prev_route_size), route_size, combine
        )
    shuffled_df = blocks_df.repartitionById(
        _num_shuffle_partitions(blocks_df.sparkSession), "route"
    )
    return shuffled_df.sortWithinPartitions("route").mapInArrow(
        process_partition, schema
    )


def scatter_responses(
    requests: Records, answers: Records, num_buckets: int
) -> pa.RecordBatch:
    """Route each response back to its request's source row (``strip``) and position (``index``)."""
    origins = {name: requests[name] for name in ("strip", "index")}
    return scatter(
        origins | answers,
        hash_to_bucket(mix64(requests["strip"]), num_buckets),
        num_buckets,
    )


def gather_responses(responses_df: DataFrame, num_buckets: int) -> DataFrame:
    """Return each ``strip`` with its responses packed into ``answers`` in request order."""

    def reassemble_responses(_: int, responses: Records) -> Iterator[pa.RecordBatch]:
        responses = take(responses, np.argsort(responses["strip"], kind="stable"))
        strip_ids = responses.pop("strip")
        indices = responses.pop("index")
        for start, end in pairwise(run_offsets(strip_ids)):
            order = np.empty(end - start, np.int64)
            order[indices[start:end]] = np.arange(start, end)
            packed = pack(take(responses, order))
            yield pa.record_batch(
                {"strip": [int(strip_ids[start])], "answers": [packed]}
            )

    return gather(
        responses_df, num_buckets, reassemble_responses, "strip long, answers binary"
    )
