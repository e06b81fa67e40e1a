"""Count all n-grams in a corpus, with one shuffle per order and no joins.

The tasks that aggregate an order write its arrays and emit each n-gram's contribution to the next
lower order: a continuation count for its suffix and successor counts for its prefix. Records are
pre-aggregated before each shuffle and partitioned by the full n-gram, so frequent words or
contexts do not cause skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwright.llm.language_model.hash_arrays import (
    HashTableLayout,
    MappedHashTable,
    fits_on_workers,
    share_with_workers,
)
from seatwright.llm.language_model.model import (
    BEGIN,
    COUNT_COLUMNS,
    FIRST_WORD,
    NgramModel,
    Tokens,
)
from seatwright.llm.language_model.routing import (
    LookupResult,
    TokenBatch,
    build_batches_with_lookups,
)
from seatwright.llm.support import exchange
from seatwright.llm.support.arrays import (
    chunk_by_size,
    argsort_hashes,
    lengths_to_offsets,
    row_hashes,
    run_offsets,
)
from seatwright.llm.support.batches import iter_text_chunks
from seatwright.llm.support.documents import text_bytes, total_bytes
from seatwright.llm.support.exchange import BLOCK_SCHEMA, Records
from seatwright.sources.files import FileSystemClient
from seatwright.sources.scratch import new_scratch_path, scratch_scope

RECORDS_PER_SHARD = 750_000
TEXT_BYTES_PER_VOCABULARY_SHARD = 24 << 20

# Used when an order's discounts cannot be estimated from its counts of counts.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

_CHUNK_BYTES = 4 << 20
_METADATA_FILE = "model.json"


def _words(order: int) -> list[str]:
    return [f"word{position}" for position in range(order)]


def _sum_counts_by_hash(
    records: Records, hashes: np.ndarray, sort_keys: np.ndarray | None = None
) -> tuple[Records, np.ndarray]:
    """Sort the records and collapse each run of equal hashes into one record, summing its counts."""
    sort_indices = argsort_hashes(hashes if sort_keys is None else sort_keys)
    hashes = hashes[sort_indices]
    runs = run_offsets(hashes)
    first_indices = sort_indices[runs[:-1]]
    aggregated = {
        name: (
            np.diff(lengths_to_offsets(column[sort_indices])[runs])
            if name in COUNT_COLUMNS
            else column[first_indices]
        )
        for name, column in records.items()
    }
    return aggregated, hashes[runs[:-1]]


def _hash_ngrams(records: Records, order: int) -> np.ndarray:
    return row_hashes(*(records[word] for word in _words(order)))


def _partition_ngrams(
    records: Records, order: int, table: HashTableLayout
) -> pa.RecordBatch:
    """Pre-aggregate n-gram counts and partition them by shard.

    A single sort groups records by shard, first word (for better compression) and n-gram.
    """
    hashes = _hash_ngrams(records, order)
    first_words = records["word0"]
    word_bits = int(first_words.max(initial=0)).bit_length()
    sort_prefix = (table.shard_of(hashes) << word_bits | first_words).view(np.uint64)
    prefix_bits = word_bits + table.shards.bit_length()
    records, hashes = _sum_counts_by_hash(
        records, hashes, sort_prefix << (64 - prefix_bits) | hashes >> prefix_bits
    )
    return exchange.scatter(records, table.shard_of(hashes), table.shards)


def _lower_order_counts(ngrams: Records, order: int) -> Records:
    """Return the counts that distinct n-grams contribute to their suffixes and prefixes."""
    ngrams = exchange.take(ngrams, ngrams["count"] > 0)
    words = [ngrams[word] for word in _words(order)]
    count = ngrams["count"]
    zeros = np.zeros(len(count), bool)
    # N-grams at the start of a text have no predecessor, so they keep their raw counts.
    continuation_counts = np.where(words[1] == BEGIN, count, 1)
    suffixes = [*words[1:], continuation_counts, zeros, zeros, zeros, zeros]
    prefixes = [*words[:-1], zeros, count, count == 1, count == 2, count > 2]
    names = [*_words(order - 1), *COUNT_COLUMNS]
    return exchange.concatenate(
        [dict(zip(names, suffixes)), dict(zip(names, prefixes))]
    )


def _force_evaluation(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def _write_vocabulary(texts: DataFrame, folder: str, table: HashTableLayout) -> None:
    def iter_chunk_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        for _, chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            tokens = Tokens.of(chunk)
            yield {"hash": tokens.hashes, "count": np.bincount(tokens.codes)}

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_chunk_counts(batches)
        for group in chunk_by_size(chunks, exchange.count_records, RECORDS_PER_SHARD):
            records = exchange.concatenate(group)
            records, hashes = _sum_counts_by_hash(records, records["hash"])
            yield exchange.scatter(records, table.shard_of(hashes), table.shards)

    def write_shard(shard: int, records: Records) -> tuple:
        records, hashes = _sum_counts_by_hash(records, records["hash"])
        # Assign small IDs to frequent words so their n-grams compress much better in the shuffles.
        ranks = np.argsort(np.argsort(-records["count"], kind="stable"))
        token_ids = FIRST_WORD + ranks * table.shards + shard
        table.write(folder, shard, hashes, [records["count"], token_ids])
        return ()

    def combine(records: Records) -> Records:
        return _sum_counts_by_hash(records, records["hash"])[0]

    _force_evaluation(
        exchange.gather(
            texts.mapInArrow(count_tokens, BLOCK_SCHEMA),
            table.shards,
            write_shard,
            BLOCK_SCHEMA,
            combine,
        )
    )


def _write_ngram_order(
    partial_counts: DataFrame, folder: str, tables: list[HashTableLayout], order: int
) -> DataFrame:
    table = tables[order - 1]

    def write_shard(shard: int, records: Records) -> Iterator[pa.RecordBatch]:
        records, hashes = _sum_counts_by_hash(records, _hash_ngrams(records, order))
        table.write(
            folder,
            shard,
            hashes,
            [records[name] for name in COUNT_COLUMNS[: table.width]],
        )
        if order > 1:
            yield _partition_ngrams(
                _lower_order_counts(records, order), order - 1, tables[order - 2]
            )

    def combine(records: Records) -> Records:
        return _sum_counts_by_hash(records, _hash_ngrams(records, order))[0]

    return exchange.gather(
        partial_counts, table.shards, write_shard, BLOCK_SCHEMA, combine
    )


def _write_ngram_tables(
    texts: DataFrame,
    folder: str,
    vocabulary: HashTableLayout,
    tables: list[HashTableLayout],
) -> None:
    spark, order = texts.sparkSession, len(tables)

    def count_ngrams(
        tokens: Tokens, vocabulary_lookup: MappedHashTable | LookupResult
    ) -> pa.RecordBatch:
        token_ids, positions, _ = tokens.numbered(vocabulary_lookup, order)
        ngrams = {
            word: token_ids[positions - order + 1 + i]
            for i, word in enumerate(_words(order))
        }
        return _partition_ngrams(
            {**ngrams, "count": np.ones(len(positions), bool)}, order, tables[-1]
        )

    def count_from_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapped_vocabulary = load_vocabulary()
        return (
            count_ngrams(Tokens.of(chunk), mapped_vocabulary)
            for _, chunk in iter_text_chunks(batches, _CHUNK_BYTES)
        )

    def count_from_token_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            count_ngrams(batch.tokens, *batch.tables)
            for batch in TokenBatch.each_in(batches)
        )

    if fits_on_workers(folder, [vocabulary], FileSystemClient(spark).size):
        load_vocabulary = share_with_workers(spark, folder, vocabulary)
        partial_counts = texts.mapInArrow(count_from_texts, BLOCK_SCHEMA)
    else:
        partial_counts = build_batches_with_lookups(
            texts, folder, [vocabulary], order
        ).mapInArrow(count_from_token_batches, BLOCK_SCHEMA)
    for length in range(order, 0, -1):
        partial_counts = _write_ngram_order(partial_counts, folder, tables, length)
    _force_evaluation(partial_counts)


@dataclass(frozen=True)
class _CountStats:
    """A table's total count, number of positive counts, and counts of counts for 1 through 4."""

    total: int
    positive: int
    exactly: list[int]

    def discounts(self) -> list[float]:
        """Estimate the modified Kneser-Ney discounts (Chen and Goodman)."""
        n = self.exactly
        if not all(n):
            return FALLBACK_DISCOUNTS
        base = n[0] / (n[0] + 2 * n[1])
        estimates = [k - (k + 1) * base * n[k] / n[k - 1] for k in (1, 2, 3)]
        return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS

    def as_context(self) -> list[int]:
        """Return context counts, treating every n-gram in the table as a successor."""
        n1, n2, *_ = self.exactly
        return [self.total, n1, n2, self.positive - n1 - n2]


def _compute_count_stats(
    spark: SparkSession, folder: str, table: HashTableLayout
) -> _CountStats:
    names = ["total", "positive", "n1", "n2", "n3", "n4"]

    def compute_shard_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            table.complete(folder, shard_id)
            shard = table.read(folder, shard_id)
            counts = shard.rows[shard.codes, 0]
            terms = [counts, counts > 0, *(counts == k for k in range(1, 5))]
            yield pa.record_batch(
                {name: [int(term.sum())] for name, term in zip(names, terms)}
            )

    shard_stats = spark.range(table.shards).mapInArrow(
        compute_shard_stats, ", ".join(f"{n} long" for n in names)
    )
    total, positive, *counts_of_counts = shard_stats.agg(*map(F.sum, names)).first()
    return _CountStats(total, positive, counts_of_counts)


def train_ngram_model(
    docs: DataFrame, order: int = 3, folder: str | None = None
) -> NgramModel:
    """Train an unpruned n-gram model on all texts and save it to a new ``folder``.

    ``folder`` defaults to a directory under ``spark.checkpoint.dir``. A null or empty text
    contributes only its end-of-text token. Duplicate rows are each counted. Empty input produces
    an empty model that assigns probability 1 to every text.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    spark = docs.sparkSession
    texts = docs.select(text_bytes().alias("text"))
    fs = FileSystemClient(spark)
    folder = fs.qualified(folder or new_scratch_path(spark, "ngram-model"))
    if fs.last_match(f"{folder}/{_METADATA_FILE}"):
        raise FileExistsError(f"There is a model in {folder} already.")

    with scratch_scope(spark):
        num_shards = exchange.bucket_count(
            spark, total_bytes(docs), TEXT_BYTES_PER_VOCABULARY_SHARD
        )
        vocabulary = HashTableLayout.new("vocabulary", num_shards, width=2, exact=True)
        _write_vocabulary(texts, folder, vocabulary)
        vocabulary_stats = _compute_count_stats(spark, folder, vocabulary)

        num_shards = exchange.bucket_count(
            spark, vocabulary_stats.total, RECORDS_PER_SHARD
        )
        tables = [
            HashTableLayout.new(
                f"{length}-grams",
                num_shards,
                width=1 if length == order else len(COUNT_COLUMNS),
            )
            for length in range(1, order + 1)
        ]
        _write_ngram_tables(texts, folder, vocabulary, tables)
        ngram_stats = [_compute_count_stats(spark, folder, table) for table in tables]

    model = NgramModel(
        folder,
        vocabulary,
        tables,
        discounts=[stats.discounts() for stats in ngram_stats],
        empty_context=ngram_stats[0].as_context(),
        tokens=vocabulary_stats.total,
        distinct_tokens=vocabulary_stats.positive,
    )
    fs.publish(f"{folder}/{_METADATA_FILE}", model.to_json())
    return model


def load_ngram_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load a model saved by ``train_ngram_model``."""
    fs = FileSystemClient(spark)
    folder = fs.qualified(folder)
    return NgramModel.from_json(folder, fs.first_line(f"{folder}/{_METADATA_FILE}"))
