"""Find the exact byte boundaries of repeats within suffix array intervals.

Suffixes in an interval share a head, so their windows can differ only in the bytes before and after
it. Only these context bytes (``flanks``) are shuffled, partitioned by interval to co-locate its
anchors. A very large interval is split into parts, whose distinct windows are then compared in a
second shuffle.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seatwright.llm.suffix_array.phrases import PhraseSplitter
from seatwright.llm.support import exchange
from seatwright.llm.support.arrays import (
    extend,
    chunk_by_size,
    argsort_hashes,
    mix64,
    row_hashes,
    run_offsets,
    run_start_mask,
    hash_to_bucket,
)
from seatwright.llm.support.documents import DOC_KEY
from seatwright.llm.support.exchange import BLOCK_SCHEMA, Records, count_records

ANCHORS_PER_BUCKET = 60_000

# Number of anchors whose windows are hashed together, sized so the windows fit in the CPU cache.
ANCHORS_PER_CHUNK = 1_500

# Fields of a packed anchor, stored as one row of 64-bit integers.
ANCHOR_COLUMNS = "anchor", "lead", "windows", "extent", "interval", "part"

# The ``part`` of an anchor whose interval isn't split.
WHOLE_INTERVAL = 0

SPAN_COLUMNS = "doc_id long, checksum long, min_bytes long, start long, end long"


def _anchors_with_context(
    batches: Iterable[pa.RecordBatch], splitter: PhraseSplitter
) -> Iterator[Records]:
    """Yield anchors with the window bytes surrounding their head, padded to a fixed width."""
    head_bytes = splitter.head_bytes
    left_bytes = splitter.reach - 1
    right_bytes = max(splitter.lengths) - head_bytes
    columns = [*DOC_KEY, "text", "anchors"]
    for row in (
        row for batch in batches for row in zip(*batch.select(columns).columns)
    ):
        doc_id, checksum, text, packed = (value.as_py() for value in row)
        matrix = np.frombuffer(packed, np.int64).reshape(-1, len(ANCHOR_COLUMNS))
        all_anchors = dict(zip(ANCHOR_COLUMNS, matrix.T))
        for offset in range(0, count_records(all_anchors), ANCHORS_PER_BUCKET):
            anchors = exchange.take(
                all_anchors, slice(offset, offset + ANCHORS_PER_BUCKET)
            )
            starts, positions = (
                anchors["anchor"] - anchors["lead"],
                anchors["anchor"].tolist(),
            )
            ends = starts + anchors["extent"]
            context = b"".join(
                text[start:pos].rjust(left_bytes)
                + text[pos + head_bytes : end].ljust(right_bytes)
                for start, pos, end in zip(starts.tolist(), positions, ends.tolist())
            )
            yield anchors | {
                "doc_id": np.full(len(positions), doc_id),
                "checksum": np.full(len(positions), checksum),
                "flanks": np.frombuffer(context, np.uint8).reshape(len(positions), -1),
            }


def _hash_anchor_windows(
    anchors: Records, splitter: PhraseSplitter
) -> Iterator[Records]:
    """For each length, yield every window's anchor index (``owner``), ``start`` and ``hash``."""
    width = anchors["flanks"].shape[1]
    left_bytes = splitter.reach - 1
    shifts = np.arange(splitter.reach)
    prefix_sums = np.zeros((count_records(anchors), width + 1), np.uint64)
    np.multiply(anchors["flanks"], mix64(np.arange(width)), out=prefix_sums[:, 1:])
    np.cumsum(prefix_sums, axis=1, out=prefix_sums)
    first_shifts = (left_bytes - anchors["lead"])[:, None]
    interval_hashes = mix64(anchors["interval"])
    for length in splitter.lengths:
        counts = np.minimum(anchors["windows"], anchors["extent"] - length + 1)
        is_window = (shifts >= first_shifts) & (shifts < first_shifts + counts[:, None])
        anchor_indices, window_shifts = np.nonzero(is_window)
        end_sums = prefix_sums[:, length - splitter.head_bytes :][:, : splitter.reach]
        context_hashes = (
            end_sums[is_window] - prefix_sums[:, : splitter.reach][is_window]
        )
        yield {
            "owner": anchor_indices,
            "min_bytes": np.broadcast_to(length, len(anchor_indices)),
            "start": anchors["anchor"][anchor_indices] - left_bytes + window_shifts,
            "hash": extend(
                interval_hashes[anchor_indices] + context_hashes,
                window_shifts + (length << 8),
            ),
        }


def _find_duplicates_and_first_indices(
    hashes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of duplicated hashes and the index of one occurrence of each distinct hash."""
    order = argsort_hashes(hashes)
    is_run_start = run_start_mask(hashes[order])
    is_repeated = np.empty(len(hashes), bool)
    is_repeated[order] = ~(is_run_start & np.append(is_run_start[1:], True))
    return is_repeated, order[is_run_start]


def _chunk_anchors_by_interval(anchors: Records) -> Iterator[Records]:
    """Yield a bucket's anchors in small chunks, skipping unsplit intervals with only one anchor."""
    shares_interval = _find_duplicates_and_first_indices(mix64(anchors["interval"]))[0]
    order = np.flatnonzero(shares_interval | (anchors["part"] != WHOLE_INTERVAL))
    part_hashes = row_hashes(anchors["interval"][order], anchors["part"][order])
    order = order[np.argsort(part_hashes)]
    offsets = run_offsets(np.sort(part_hashes))
    for start, end in pairwise(offsets[run_offsets(offsets[:-1] // ANCHORS_PER_CHUNK)]):
        yield exchange.take(anchors, order[start:end])


def _find_repeated_spans(anchors: Records, windows: Records) -> Records:
    """Return runs of windows repeated in this chunk, plus the distinct windows of split intervals."""
    anchor_indices = windows.pop("owner")
    is_repeated, distinct = _find_duplicates_and_first_indices(windows["hash"])
    distinct = np.sort(
        distinct[anchors["part"][anchor_indices[distinct]] != WHOLE_INTERVAL]
    )
    runs = run_offsets(anchor_indices, is_repeated)
    is_repeated_run = is_repeated[runs[:-1]]
    start_indices = np.concatenate([distinct, runs[:-1][is_repeated_run]])
    return exchange.take(windows, start_indices) | {
        **{name: anchors[name][anchor_indices[start_indices]] for name in DOC_KEY},
        "windows": np.concatenate(
            [np.ones_like(distinct), np.diff(runs)[is_repeated_run]]
        ),
        "is_repeated": np.arange(len(start_indices)) >= len(distinct),
    }


def repeated_spans(
    candidates: DataFrame, anchor_count: int, splitter: PhraseSplitter
) -> DataFrame:
    """Return byte ranges covering the repeated windows of each length, as ``SPAN_COLUMNS``.

    ``candidates`` holds each document's key, ``text`` and packed ``anchors``. ``anchor_count`` is
    the approximate total number of anchors. The returned ranges may overlap.
    """
    num_buckets = exchange.bucket_count(
        candidates.sparkSession, anchor_count, ANCHORS_PER_BUCKET
    )

    def partition_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with_context = _anchors_with_context(batches, splitter)
        for group in chunk_by_size(with_context, count_records, ANCHORS_PER_BUCKET):
            anchors = exchange.concatenate(group)
            bucket_ids = hash_to_bucket(
                row_hashes(anchors["interval"], anchors["part"]), num_buckets
            )
            yield exchange.scatter(anchors, bucket_ids, num_buckets)

    def compare_within_parts(bucket: int, anchors: Records) -> Iterator[pa.RecordBatch]:
        hashed = (
            (chunk, _hash_anchor_windows(chunk, splitter))
            for chunk in _chunk_anchors_by_interval(anchors)
        )
        window_runs = (
            _find_repeated_spans(chunk, windows)
            for chunk, by_length in hashed
            for windows in by_length
        )
        for group in chunk_by_size(window_runs, count_records, 10 * ANCHORS_PER_BUCKET):
            spans = exchange.concatenate(group)
            bucket_ids = np.where(
                spans["is_repeated"], bucket, hash_to_bucket(spans["hash"], num_buckets)
            )
            yield exchange.scatter(spans, bucket_ids, num_buckets)

    def compare_across_parts(_: int, window_runs: Records) -> Iterator[pa.RecordBatch]:
        is_repeated = (
            window_runs["is_repeated"]
            | _find_duplicates_and_first_indices(window_runs["hash"])[0]
        )
        repeats, sort_keys = exchange.take(window_runs, is_repeated), [
            *DOC_KEY,
            "min_bytes",
            "start",
        ]
        repeats = exchange.take(
            repeats, np.lexsort([repeats[name] for name in reversed(sort_keys)])
        )
        # Gaps and islands: contiguous runs have the same offset from the cumulative window count.
        offsets = repeats["start"] - (
            np.cumsum(repeats["windows"]) - repeats["windows"]
        )
        runs = run_offsets(*(repeats[name] for name in sort_keys[:-1]), offsets)
        ends = repeats["start"] + repeats["windows"] - 1 + repeats["min_bytes"]
        spans = {name: repeats[name][runs[:-1]] for name in sort_keys}
        yield pa.record_batch({**spans, "end": ends[runs[1:] - 1]})

    blocks = candidates.mapInArrow(partition_anchors, BLOCK_SCHEMA)
    blocks = exchange.gather(blocks, num_buckets, compare_within_parts, BLOCK_SCHEMA)
    return exchange.gather(blocks, num_buckets, compare_across_parts, SPAN_COLUMNS)
