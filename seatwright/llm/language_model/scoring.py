"""Score texts against a memory-mapped n-gram model."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seatwright.llm.language_model.hash_arrays import (
    MappedHashTable,
    fits_on_workers,
    share_with_workers,
)
from seatwright.llm.language_model.model import NgramModel, Tokens
from seatwright.llm.language_model.routing import (
    LookupResult,
    TokenBatch,
    build_batches_with_lookups,
)
from seatwright.llm.support.arrays import extend, mix64
from seatwright.llm.support.batches import annotate
from seatwright.llm.support.documents import (
    DOC_KEY,
    select_keyed_texts,
    join_on_doc_key,
)
from seatwright.llm.support.texts import Texts
from seatwright.sources.files import FileSystemClient
from seatwright.sources.scratch import scratch_scope

SCORE_COLUMNS = "n_tokens long, n_known long, unigram_log10 double, log10_probability double, perplexity double"

_CHUNK_BYTES = 3 << 20


def _interpolate(
    counts: np.ndarray,
    context: np.ndarray,
    discounts: list[float],
    lower_order_probs: np.ndarray | float,
) -> np.ndarray:
    """Return discounted probabilities, redistributing the discounted mass via the next lower order."""
    total, *successor_counts = context.T
    backoff_mass = sum(
        discount * count for discount, count in zip(discounts, successor_counts)
    )
    discounted = counts - np.array([0.0, *discounts]).take(counts, mode="clip")
    return np.where(
        total > 0,
        (discounted + backoff_mass * lower_order_probs) / np.maximum(total, 1),
        lower_order_probs,
    )


def _score_tokens(
    model: NgramModel, tables: Sequence[MappedHashTable | LookupResult], tokens: Tokens
) -> dict:
    vocabulary, *ngram_tables = tables
    token_ids, positions, token_counts = tokens.numbered(vocabulary, len(ngram_tables))

    # At each order, element ``i`` corresponds to the n-gram starting at position ``i``.
    uniform = 1 / (model.distinct_tokens + 1)
    hashes = mix64(token_ids)
    rows = ngram_tables[0].look_up(hashes)
    context = np.array(model.empty_context)
    probabilities = _interpolate(rows[:, 0], context, model.discounts[0], uniform)
    for context_length, discounts in enumerate(model.discounts[1:], start=1):
        hashes = extend(hashes[:-1], token_ids[context_length:])
        context = rows[:-1, 1:]
        rows = ngram_tables[context_length].look_up(hashes)
        probabilities = _interpolate(rows[:, 0], context, discounts, probabilities[1:])
    probabilities = probabilities[positions - len(ngram_tables) + 1]

    starts = tokens.offsets[:-1]
    lengths = np.diff(tokens.offsets)
    unigram_probs = (token_counts + 0.5) / (
        model.tokens + 0.5 * (model.distinct_tokens + 1)
    )
    log10_probability = np.add.reduceat(np.log10(probabilities), starts)
    return {
        "n_tokens": lengths,
        "n_known": np.add.reduceat(token_counts > 0, starts),
        "unigram_log10": np.add.reduceat(np.log10(unigram_probs), starts),
        "log10_probability": log10_probability,
        "perplexity": 10 ** (-log10_probability / lengths),
    }


def _score_with_shuffle(docs: DataFrame, model: NgramModel) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in TokenBatch.each_in(batches):
            yield pa.record_batch(
                batch.keys | _score_tokens(model, batch.tables, batch.tokens)
            )

    with scratch_scope(docs.sparkSession) as scope:
        tables = [model.vocabulary, *model.grams]
        token_batches = build_batches_with_lookups(
            select_keyed_texts(docs), model.folder, tables, len(model.grams)
        )
        scores = token_batches.mapInArrow(
            score_partition, f"doc_id long, checksum long, {SCORE_COLUMNS}"
        )
        return scope.keep(scores.dropDuplicates(DOC_KEY), "scores")


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Add language model scores for the full text of each document.

    - ``n_tokens``: word count plus the end-of-text token; ``n_known``: tokens seen in training.
    - ``log10_probability`` and per-token ``perplexity``. Out-of-vocabulary words are treated as
      one additional vocabulary entry.
    - ``unigram_log10``: baseline log probability under a unigram model with add-0.5 smoothing.

    A null or empty text is scored on its end-of-text token only. Rows are scored independently,
    so duplicates are preserved and empty input produces empty output.

    No shuffle is needed if every worker can memory-map the whole model. Otherwise, lookups are
    routed to the tasks that map its shards, and the scores are joined back on ``doc_id`` and text.
    """
    tables = [model.vocabulary, *model.grams]
    if not fits_on_workers(
        model.folder, tables, FileSystemClient(docs.sparkSession).size
    ):
        return join_on_doc_key(docs, _score_with_shuffle(docs, model))
    table_loaders = [
        share_with_workers(docs.sparkSession, model.folder, table) for table in tables
    ]

    def create_scorer() -> Callable[[Texts], dict]:
        mapped_tables = [load_table() for load_table in table_loaders]
        return lambda texts: _score_tokens(model, mapped_tables, Tokens.of(texts))

    return annotate(docs, SCORE_COLUMNS, create_scorer, _CHUNK_BYTES)
