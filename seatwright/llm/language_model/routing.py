"""Distributed token lookups for tables too large to memory-map on every worker.

Texts are grouped into token batches of a few megabytes, identified by the ``strip`` column. Each
batch's distinct hashes are shuffled to the task that maps their shard, and the counts are shuffled
back. No worker holds more than one shard of the model at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.llm.language_model.hash_arrays import HashTableLayout
from seatwright.llm.language_model.model import Tokens
from seatwright.llm.support import exchange
from seatwright.llm.support.arrays import (
    factorize_hashes,
    lengths_to_offsets,
    row_hashes,
)
from seatwright.llm.support.batches import iter_text_chunks
from seatwright.llm.support.documents import DOC_KEY
from seatwright.llm.support.exchange import BLOCK_SCHEMA, Records, pack, unpack
from seatwright.operators.joins import never_broadcast
from seatwright.sources.scratch import materialize

STRIP_BYTES = 4 << 20

# Token batches served per shard bucket. Limits skew, since every batch requests common n-grams.
STRIPS_PER_BUCKET = 500_000


@dataclass(frozen=True)
class LookupResult:
    """Table ``rows`` fetched for a set of hashes, in ascending hash order."""

    rows: np.ndarray

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row for each hash. ``hashes`` must be the same set that was fetched."""
        return self.rows.take(factorize_hashes(hashes)[1], axis=0)


@dataclass(frozen=True)
class TokenBatch:
    """Document ``keys`` and ``tokens``, with lookup results from the ``tables`` queried so far."""

    number: int
    keys: Records
    tokens: Tokens
    tables: list[LookupResult]

    @classmethod
    def each_in(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[TokenBatch]:
        """Deserialize the rows of ``build_batches_with_lookups``, one at a time."""
        for [row] in (
            b.slice(i, 1).to_pylist() for b in batches for i in range(len(b))
        ):
            keys = unpack(row["keys"])
            words = unpack(row["words"])
            tokens = Tokens(
                words["hashes"], words["codes"], lengths_to_offsets(keys.pop("length"))
            )
            counts = (
                np.column_stack(list(unpack(block).values())) for block in row["tables"]
            )
            yield cls(
                row["strip"],
                keys,
                tokens,
                [LookupResult(c.astype(np.int64)) for c in counts],
            )

    def next_hashes(self, order: int) -> np.ndarray:
        """Return the hashes for the next table lookup: words, then n-grams of increasing order."""
        if not self.tables:
            return self.tokens.hashes
        word_ids = self.tokens.numbered(self.tables[0], order)[0]
        length = len(self.tables)
        return row_hashes(
            *(word_ids[i : len(word_ids) - length + 1 + i] for i in range(length))
        )


def _build_token_batches(texts: DataFrame) -> DataFrame:
    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_text_chunks(batches, STRIP_BYTES):
            tokens = Tokens.of(chunk)
            keys = {
                name: rows[name].to_numpy()
                for name in DOC_KEY
                if name in rows.column_names
            }
            words = pack({"hashes": tokens.hashes, "codes": tokens.codes})
            keys = pack(keys | {"length": np.diff(tokens.offsets)})
            yield pa.record_batch({"keys": [keys], "words": [words]})

    new_columns = {
        "strip": F.monotonically_increasing_id(),
        "tables": F.array().cast("array<binary>"),
    }
    packed_df = texts.mapInArrow(tokenize_partition, "keys binary, words binary")
    return materialize(packed_df.withColumns(new_columns), "strips")


def _lookup_table_rows(
    batches_df: DataFrame, count: int, folder: str, table: HashTableLayout, order: int
) -> DataFrame:
    num_salts = count // STRIPS_PER_BUCKET + 1
    # Spread requests over about as many buckets as there are batches, even for a small table.
    buckets_per_shard = max(count // (table.shards * num_salts), 1) * num_salts
    num_request_buckets = table.shards * buckets_per_shard
    num_response_buckets = exchange.bucket_count(batches_df.sparkSession, count, 1)

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for token_batch in TokenBatch.each_in(batches):
            hashes = token_batch.next_hashes(order)
            hashes = hashes[factorize_hashes(hashes)[0]]
            request_keys = {
                "strip": np.full(len(hashes), token_batch.number),
                "index": np.arange(len(hashes)),
            }
            salt = row_hashes(request_keys["strip"]) % num_salts
            bucket_offsets = (row_hashes(hashes, salt) % buckets_per_shard).astype(
                np.int64
            )
            target_buckets = table.shard_of(hashes) * buckets_per_shard + bucket_offsets
            yield exchange.scatter(
                request_keys | {"hash": hashes}, target_buckets, num_request_buckets
            )

    def handle_requests(bucket: int, requests: Records) -> Iterator[pa.RecordBatch]:
        rows = table.rows_in(
            table.read(folder, bucket // buckets_per_shard), requests["hash"]
        )
        columns = {
            f"count{i}": column.copy()
            for i, column in enumerate(rows.astype(np.int64).T)
        }
        yield exchange.scatter_responses(requests, columns, num_response_buckets)

    responses_df = exchange.gather(
        batches_df.mapInArrow(send_requests, BLOCK_SCHEMA),
        num_request_buckets,
        handle_requests,
        BLOCK_SCHEMA,
    )
    return exchange.gather_responses(responses_df, num_response_buckets)


def build_batches_with_lookups(
    texts: DataFrame, folder: str, tables: Sequence[HashTableLayout], order: int
) -> DataFrame:
    """Build token batches and attach lookup results from the vocabulary, then any n-gram tables."""
    batches_df = _build_token_batches(texts)
    count = batches_df.count()
    for table in tables:
        responses_df = materialize(
            _lookup_table_rows(batches_df, count, folder, table, order), "answers"
        )
        joined_df = batches_df.join(never_broadcast(responses_df), "strip")
        batches_df = joined_df.withColumn(
            "tables", F.array_append("tables", F.col("answers"))
        )
        batches_df = batches_df.drop("answers")
    return batches_df
