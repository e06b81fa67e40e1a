"""Split oversized buckets by each text's rarest k-mers, keeping near duplicates together.

The rarest k-mer shared by two near duplicates, together with all more frequent ones, covers at
least the threshold fraction of either text. Only k-mers with that property need to be indexed, so
a text that shares little more than boilerplate with others needs no index entries.

Texts are processed in batches, identified by the ``strip`` column. Each batch pre-aggregates its
k-mers before requesting global counts, so even the most frequent one is shuffled once per batch.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.llm.near_duplicates.sketches import OrderMinHash, hash_kmer_occurrences
from seatwright.llm.support import exchange
from seatwright.llm.support.arrays import (
    factorize_hashes,
    lengths_to_offsets,
    row_hashes,
    hash_to_bucket,
    sliding_reduce,
)
from seatwright.llm.support.batches import iter_text_chunks
from seatwright.llm.support.exchange import BLOCK_SCHEMA, Records, pack, unpack
from seatwright.operators.joins import never_broadcast
from seatwright.sources.scratch import materialize

STRIP_BYTES = 4 << 20
KMERS_PER_BUCKET = 1_000_000

# Sentinel that replaces a node or root id when there is more than one.
_MULTIPLE_ROOTS = -1


def _build_kmer_batches(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    def extract_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_text_chunks(batches, STRIP_BYTES):
            kmers = chunk.plain_words().windows(method.kmer_words)
            nodes = {name: rows[name].to_numpy() for name in ("node", "root")}
            nodes = pack(nodes | {"kmers": np.diff(kmers.offsets)})
            packed = {
                "nodes": [nodes],
                "kmers": [pack({"hash": hash_kmer_occurrences(kmers)})],
            }
            yield pa.record_batch({"size": [len(kmers.hashes)], **packed})

    kmer_batches = texts.mapInArrow(
        extract_kmers, "size long, nodes binary, kmers binary"
    )
    return materialize(
        kmer_batches.withColumn("strip", F.monotonically_increasing_id()), "kmers"
    )


def _unpack_kmer_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, np.ndarray, Records]]:
    """Yield each k-mer batch, its text offsets, and its k-mers with their ``node`` and ``root``."""
    for [row] in (b.slice(i, 1).to_pylist() for b in batches for i in range(len(b))):
        nodes = unpack(row["nodes"])
        labels = {
            name: np.repeat(nodes[name], nodes["kmers"]) for name in ("node", "root")
        }
        yield row, lengths_to_offsets(nodes["kmers"]), unpack(row["kmers"]) | labels


def _aggregate_kmers(kmers: Records) -> tuple[Records, np.ndarray]:
    """Return distinct k-mer hashes with their ``uses`` count and ``root``, and inverse indices."""
    first_indices, inverse = factorize_hashes(kmers["hash"])
    roots = kmers["root"][first_indices]
    roots[inverse[kmers["root"] != roots[inverse]]] = _MULTIPLE_ROOTS
    counts = np.bincount(inverse, kmers.get("uses")).astype(np.int64)
    return {
        "hash": kmers["hash"][first_indices],
        "uses": counts,
        "root": roots,
    }, inverse


def _compute_document_frequencies(kmer_batches: DataFrame) -> DataFrame:
    """Return, per batch, each distinct k-mer's document frequency and whether it spans classes."""
    total_kmers = kmer_batches.agg(F.sum("size")).first()[0] or 0
    num_buckets = exchange.bucket_count(
        kmer_batches.sparkSession, total_kmers, KMERS_PER_BUCKET
    )

    def request_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, _, kmers in _unpack_kmer_batches(batches):
            requests = _aggregate_kmers(kmers)[0]
            count = exchange.count_records(requests)
            requests |= {
                "strip": np.full(count, row["strip"]),
                "index": np.arange(count),
            }
            yield exchange.scatter(
                requests, hash_to_bucket(requests["hash"], num_buckets), num_buckets
            )

    def sum_counts(_: int, requests: Records) -> Iterator[pa.RecordBatch]:
        totals = exchange.take(*_aggregate_kmers(requests))
        responses = {
            "uses": totals["uses"],
            "is_mixed": totals["root"] == _MULTIPLE_ROOTS,
        }
        yield exchange.scatter_responses(requests, responses, num_buckets)

    response_blocks = exchange.gather(
        kmer_batches.mapInArrow(request_counts, BLOCK_SCHEMA),
        num_buckets,
        sum_counts,
        BLOCK_SCHEMA,
    )
    return materialize(exchange.gather_responses(response_blocks, num_buckets), "uses")


def _select_rarest_kmers(
    kmers: np.ndarray, doc_freqs: np.ndarray, method: OrderMinHash
) -> np.ndarray:
    """Return the indices of a text's rarest shared k-mers, in descending order of frequency.

    The result starts at the k-mer where cumulative word coverage reaches the threshold.
    """
    width = method.kmer_words
    shared = np.flatnonzero(doc_freqs > 1)
    shared = shared[np.lexsort([kmers[shared], -doc_freqs[shared]])]
    ranks = np.full(len(kmers) + 2 * (width - 1), len(shared))
    ranks[shared + width - 1] = np.arange(len(shared))
    coverage_ranks = np.sort(sliding_reduce(ranks, width, np.minimum))
    return shared[coverage_ranks[-1 - method.limit(len(coverage_ranks))] :]


def rare_kmer_buckets(
    texts: DataFrame, method: OrderMinHash, max_members: int
) -> DataFrame:
    """Return ``bucket``, ``root`` and ``node`` for buckets where a text may match another class.

    A k-mer found in more than ``max_members`` texts yields one row per class, with a null ``node``.
    """

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, offsets, kmers in _unpack_kmer_batches(batches):
            hashes, responses = kmers["hash"], unpack(row["answers"])
            doc_freqs, is_mixed = exchange.take(
                responses, factorize_hashes(hashes)[1]
            ).values()
            selected = [
                a + _select_rarest_kmers(hashes[a:b], doc_freqs[a:b], method)
                for a, b in pairwise(offsets)
            ]
            selected = np.concatenate(selected)
            kmers["node"][doc_freqs > max_members] = _MULTIPLE_ROOTS
            entries = exchange.take(kmers, selected[is_mixed[selected]])
            entries = exchange.take(
                entries, factorize_hashes(row_hashes(*entries.values()))[0]
            )
            columns = {
                "bucket": entries["hash"].view(np.int64),
                "root": entries["root"],
            }
            nodes = pa.array(entries["node"], mask=entries["node"] == _MULTIPLE_ROOTS)
            yield pa.record_batch(columns | {"node": nodes})

    kmer_batches = _build_kmer_batches(texts, method)
    schema = "bucket long, root long, node long"
    with_freqs = never_broadcast(kmer_batches).join(
        _compute_document_frequencies(kmer_batches), "strip"
    )
    return materialize(
        with_freqs.mapInArrow(assign_buckets, schema).distinct(), "buckets"
    )
