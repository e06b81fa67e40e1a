"""Find, flag and drop documents that contain benchmark items."""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.llm.decontamination.matching import ItemMatcher, MatchRule
from seatwright.llm.support.batches import iter_text_chunks
from seatwright.llm.support.documents import (
    DOC_KEY,
    select_keyed_texts,
    text_bytes,
    total_bytes,
    join_on_doc_key,
)
from seatwright.llm.support.texts import chunk_bounds
from seatwright.sources.scratch import materialize, scratch_scope

# Items are broadcast in blocks of this size plus at most one item, with one corpus scan per block.
# The index for a full block uses about 250 MB per worker.
BLOCK_BYTES = 32 << 20

_LEAKS_SCHEMA = (
    "doc_id long, checksum long, item_id long, first_word long, similarity double"
)


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Yield distinct items in size-bounded blocks, collecting one hash bucket at a time."""
    items = benchmark.select(
        F.col("item_id").cast("long"), text_bytes().alias("text")
    ).distinct()
    num_buckets = total_bytes(benchmark) // (BLOCK_BYTES * 9 // 10) + 1
    for bucket in range(num_buckets):
        bucket_items = items.filter(
            F.pmod(F.hash("item_id", "text"), F.lit(num_buckets)) == bucket
        ).toArrow()
        for bounds in chunk_bounds(bucket_items["text"], BLOCK_BYTES):
            yield bucket_items.take(list(range(bounds.start, bounds.stop)))


def _search(docs: DataFrame, items: pa.Table, rule: MatchRule) -> DataFrame:
    items_broadcast = docs.sparkSession.sparkContext.broadcast({"items": items})

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = items_broadcast.value
        for rows, texts in iter_text_chunks(batches):
            # Cache the index in the broadcast value so that all tasks on a worker reuse it.
            if "matcher" not in cache:
                cache["matcher"] = ItemMatcher(cache["items"]["text"], rule)
            if matches := list(cache["matcher"].matches(texts)):
                text_indices, item_indices, first_words, similarities = map(
                    pa.array, zip(*matches)
                )
                columns = {name: rows[name].take(text_indices) for name in DOC_KEY}
                columns["item_id"] = (
                    cache["items"]["item_id"].take(item_indices).combine_chunks()
                )
                columns |= {"first_word": first_words, "similarity": similarities}
                yield pa.record_batch(columns)

    leaks_df = materialize(
        select_keyed_texts(docs).mapInArrow(search_partition, _LEAKS_SCHEMA), "leaks"
    )
    items_broadcast.unpersist()
    return leaks_df


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Search every position of every text for each benchmark item (``item_id``, ``text``).

    Words are case-insensitive runs of letters and digits. Exact matches are always found, as are
    passages above the threshold that have a window within the Hamming radius of an item window.
    Returns one row per matching document and item: ``doc_id``, ``checksum``, ``item_id``, and the
    best passage's ``similarity`` and ``first_word``. Ties resolve to the earliest passage.

    Even single-word items are matched, so exclude items that would not indicate a leak. Texts and
    items without words never match. Duplicate rows in either input count once, and a missing
    ``doc_id`` is replaced by a value above 2^62. If either input is empty, the result is empty.
    """
    spark = docs.sparkSession
    with scratch_scope(spark) as scope:
        match_dfs = (
            _search(docs, items, rule) for items in _iter_benchmark_blocks(benchmark)
        )
        leaks_df = reduce(
            DataFrame.union,
            match_dfs,
            spark.createDataFrame([], _LEAKS_SCHEMA).limit(0),
        )
        best_matches_df = leaks_df.groupBy(*DOC_KEY, "item_id").agg(
            F.max("similarity").alias("similarity"),
            F.min_by("first_word", F.expr("(-similarity, first_word)")).alias(
                "first_word"
            ),
        )
        return scope.keep(best_matches_df, "leaks")


def mark_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Add ``n_leaks`` (items matched per document) and ``leak_similarity`` (their maximum)."""
    leaks_by_document = find_leaks(docs, benchmark, rule).groupBy(*DOC_KEY)
    summary_df = leaks_by_document.agg(
        F.count("*").alias("n_leaks"), F.max("similarity").alias("leak_similarity")
    )
    return join_on_doc_key(docs, summary_df).fillna(
        {"n_leaks": 0, "leak_similarity": 0.0}
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, preserving all columns."""
    return join_on_doc_key(
        docs, find_leaks(docs, benchmark, rule).select(*DOC_KEY), "left_anti"
    )
