"""Deduplicate passages using relative Lempel-Ziv parsing (Kuruppu et al., 2010).

The reference is all earlier text, split into blocks. Documents are partitioned into batches, and
each batch is factorized against every block that can supply a long factor. An index of all word
windows identifies those blocks, so each task reads only the part of the reference it needs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seatwright.llm.support import exchange
from seatwright.llm.support.arrays import (
    common_prefix_length,
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    positions_in_segments,
    run_offsets,
    hash_to_bucket,
)
from seatwright.llm.support.documents import (
    doc_id_or_surrogate,
    text_bytes,
    total_bytes,
)
from seatwright.llm.support.exchange import BLOCK_SCHEMA, Records
from seatwright.llm.support.texts import Texts, Words
from seatwright.operators.joins import never_broadcast
from seatwright.session import get_shuffle_partitions
from seatwright.sources.scratch import materialize, scratch_scope

BATCH_BYTES = 4 << 20

# Number of consecutive word windows per reference block.
BLOCK_WINDOWS = 128

_FACTOR_FIELDS = ["start", "length", "source_doc_id", "source_start"]
_PARSE_COLUMNS = (
    "text binary, n_words long, n_removed long, "
    f"factors array<struct<{', '.join(f'{name}: long' for name in _FACTOR_FIELDS)}>>"
)


def _find_first_occurrences(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, return the index of its first occurrence and whether it is duplicated."""
    sort_indices = np.argsort(hashes)
    offsets = run_offsets(hashes[sort_indices])
    group_ids = np.empty(len(hashes), np.int64)
    group_ids[sort_indices] = offsets_to_segment_ids(offsets)
    return (
        np.minimum.reduceat(sort_indices, offsets[:-1])[group_ids],
        (np.diff(offsets) > 1)[group_ids],
    )


def _find_reference_blocks(
    batches: DataFrame, batch_count: int, min_words: int
) -> DataFrame:
    """For each ``batch``, find the blocks with the first occurrence of any window it duplicates.

    Each batch emits a distinct window only once, so even very frequent windows do not cause skew.
    """

    def emit_distinct_windows(docs: pa.Table) -> pa.Table:
        docs = docs.sort_by("order")
        windows = Texts.of(docs["text"]).words().windows(min_words)
        first_occurrences, is_repeated = _find_first_occurrences(windows.hashes)
        distinct_indices = np.flatnonzero(
            first_occurrences == np.arange(len(first_occurrences))
        )
        entries = {
            "hash": windows.hashes[distinct_indices],
            "batch": np.full(len(distinct_indices), docs["batch"][0].as_py(), np.int32),
            "order": docs["order"].to_numpy()[windows.owners()[distinct_indices]],
            "block": positions_in_segments(windows.offsets)[distinct_indices]
            // BLOCK_WINDOWS,
            "repeats": is_repeated[distinct_indices],
        }
        partitioned = exchange.scatter(
            entries, hash_to_bucket(entries["hash"], batch_count), batch_count
        )
        return pa.Table.from_batches([partitioned])

    def match_windows(_: int, entries: Records) -> Iterator[pa.RecordBatch]:
        entries = exchange.take(
            entries, entries["repeats"] | _find_first_occurrences(entries["hash"])[1]
        )
        entries = exchange.take(entries, np.argsort(entries["order"]))
        source_indices = _find_first_occurrences(entries["hash"])[0]
        needs_reference = entries["repeats"] | (
            source_indices != np.arange(len(source_indices))
        )
        source_entries = exchange.take(entries, source_indices[needs_reference])
        yield pa.record_batch(
            {
                "batch": entries["batch"][needs_reference],
                "source_batch": source_entries["batch"],
                "order": source_entries["order"],
                "block": source_entries["block"],
            }
        )

    window_index = batches.groupBy("batch").applyInArrow(
        emit_distinct_windows, BLOCK_SCHEMA
    )
    schema = "batch int, source_batch int, order long, block long"
    return exchange.gather(window_index, batch_count, match_windows, schema).distinct()


def _fetch_block_texts(
    batches: DataFrame, required_blocks: DataFrame, min_words: int
) -> DataFrame:
    """Return the ``text`` of each required block."""

    def extract_blocks(docs: pa.Table, requests: pa.Table) -> pa.Table:
        row_lookup = pa.table({"order": docs["order"], "row": np.arange(len(docs))})
        requests = requests.join(row_lookup, "order", join_type="inner")
        source_rows, text_indices = np.unique(
            requests["row"].to_numpy(), return_inverse=True
        )
        texts = Texts.of(docs["text"].take(source_rows))
        words = texts.words()
        starts = (
            words.offsets[text_indices] + requests["block"].to_numpy() * BLOCK_WINDOWS
        )
        ends = np.minimum(
            starts + BLOCK_WINDOWS + min_words - 1, words.offsets[text_indices + 1]
        )
        has_window = starts + min_words <= ends
        byte_ranges = zip(
            words.starts[starts[has_window]], words.ends[ends[has_window] - 1]
        )
        blocks = pa.array(
            [texts.data[start:end].tobytes() for start, end in byte_ranges], pa.binary()
        )
        return (
            requests.select(["order", "block"])
            .filter(has_window)
            .append_column("text", blocks)
        )

    requests = required_blocks.selectExpr(
        "source_batch AS batch", "order", "block"
    ).distinct()
    cogrouped = batches.groupBy("batch").cogroup(requests.groupBy("batch"))
    return cogrouped.applyInArrow(extract_blocks, "order long, block long, text binary")


@dataclass(frozen=True)
class _ReferenceBlocks:
    """Reference blocks followed by a batch's texts, tokenized together into ``words``.

    Attributes:
        doc_ids: Source document ID of each block or text.
        first_words: Word offset of each block or text within its document.
        blocks: Number of reference blocks.
    """

    words: Words
    doc_ids: np.ndarray
    first_words: np.ndarray
    blocks: int

    def owners(self, places: np.ndarray) -> np.ndarray:
        """Return the index of the block or text containing each position in ``words``."""
        return np.searchsorted(self.words.offsets, places, side="right") - 1

    def origins(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's document ID and word offset within that document."""
        segment_ids = self.owners(places)
        return (
            self.doc_ids[segment_ids],
            self.first_words[segment_ids] + places - self.words.offsets[segment_ids],
        )

    def seeds(self, min_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the target and source positions of text windows that occur earlier in a block."""
        windows = self.words.windows(min_words)
        num_indexed = windows.offsets[self.blocks]
        doc_ids, starts = self.origins(windows.starts[:num_indexed])
        sort_indices = np.lexsort([starts, doc_ids, windows.hashes[:num_indexed]])
        keys = windows.hashes[sort_indices]
        queries = windows.hashes[num_indexed:]
        slots = np.searchsorted(keys, queries)
        hits = np.flatnonzero(slots < len(keys))
        hits = hits[keys[slots[hits]] == queries[hits]]
        targets = windows.starts[num_indexed + hits]
        sources = sort_indices[slots[hits]]

        target_ids, target_starts = self.origins(targets)
        is_earlier = np.where(
            doc_ids[sources] == target_ids,
            starts[sources] < target_starts,
            doc_ids[sources] < target_ids,
        )
        return targets[is_earlier], windows.starts[sources[is_earlier]]

    def factorize(self, min_words: int) -> np.ndarray:
        """Return the position, length and source position of each long factor, as three rows.

        A factor extends as far as its words match the source. A repeated window may span the end
        of a factor, so the search resumes at the first window the factor does not fully cover.
        """
        codes, factors, seed = self.words.codes, [], 0
        targets, sources = self.seeds(min_words)
        target_ends = self.words.offsets[self.owners(targets) + 1]
        source_ends = self.words.offsets[self.owners(sources) + 1]
        while seed < len(targets):
            target, source = targets[seed], sources[seed]
            length = common_prefix_length(
                codes[target : target_ends[seed]], codes[source : source_ends[seed]]
            )
            if length >= min_words:
                factors.append((target, length, source))
            seed = max(seed + 1, targets.searchsorted(target + length - min_words + 1))
        return np.array(factors, np.int64).reshape(-1, 3).T


def _parse_batch(docs: pa.Table, blocks: pa.Table, min_words: int) -> pa.Table:
    texts = Texts.of(pa.chunked_array(blocks["text"].chunks + docs["text"].chunks))
    words, num_blocks = texts.words(), len(blocks)
    reference = _ReferenceBlocks(
        words,
        doc_ids=np.concatenate([blocks["order"].to_numpy(), docs["order"].to_numpy()]),
        first_words=np.pad(blocks["block"].to_numpy() * BLOCK_WINDOWS, (0, len(docs))),
        blocks=num_blocks,
    )
    positions, lengths, sources = reference.factorize(min_words)
    factor_columns = [
        reference.origins(positions)[1],
        lengths,
        *reference.origins(sources),
    ]
    doc_offsets = np.searchsorted(positions, words.offsets[num_blocks:])

    ends = positions + lengths
    starts = np.maximum(positions, np.pad(ends, (1, 0))[:-1])
    # Also remove whitespace after the last removed word, unless it belongs to the next text.
    next_word_starts = np.append(words.starts, len(texts.data))[ends]
    byte_ends = np.minimum(
        next_word_starts, texts.offsets[reference.owners(positions) + 1]
    )
    deduplicated = texts.without(words.starts[starts], byte_ends).to_arrow()[
        num_blocks:
    ]
    return pa.table(
        {
            "text": deduplicated.cast(pa.binary()),
            "n_words": words.counts()[num_blocks:],
            "n_removed": np.diff(lengths_to_offsets(ends - starts)[doc_offsets]),
            "factors": list_array(
                doc_offsets, pa.StructArray.from_arrays(factor_columns, _FACTOR_FIELDS)
            ),
            "others": docs["others"],
        }
    )


def deduplicate_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that also occurs earlier.

    An occurrence is earlier if it is in a document with a smaller ``doc_id`` or starts earlier in
    the same document, so first occurrences are kept. Words are split on ASCII whitespace and
    compared exactly, and matches are computed on the original input.

    ``text`` is replaced by the remaining text, with its whitespace preserved. Adds ``n_words``,
    ``n_removed`` and ``factors``, which lists each removed passage's ``start`` and ``length`` in
    words and the ``source_doc_id`` and ``source_start`` it was copied from. Factors may overlap.

    Null texts become empty. Rows sharing an ID count as one document, so neither of two duplicate
    rows is earlier than the other. Rows without an ID are ordered last. Empty input produces empty
    output.
    """
    if min_words < 1:
        raise ValueError("A passage must have at least one word.")
    spark = docs.sparkSession
    parse_schema = StructType.fromDDL(_PARSE_COLUMNS)
    batch_count = exchange.bucket_count(spark, total_bytes(docs), BATCH_BYTES)
    passthrough_columns = [
        docs[f"`{name}`"] for name in docs.drop(*parse_schema.names).columns
    ]
    batches = docs.select(
        F.pmod(F.hash(doc_id_or_surrogate()), F.lit(batch_count)).alias("batch"),
        doc_id_or_surrogate().alias("order"),
        text_bytes().alias("text"),
        F.struct(*passthrough_columns).alias("others"),
    ).repartitionById(get_shuffle_partitions(spark), "batch")

    with scratch_scope(spark) as scope:
        texts = batches.drop("others")
        required_blocks = materialize(
            _find_reference_blocks(texts, batch_count, min_words), "needed-blocks"
        )
        blocks = never_broadcast(_fetch_block_texts(texts, required_blocks, min_words))
        references = required_blocks.drop("source_batch").join(
            blocks, ["order", "block"]
        )
        references = scope.keep(references, "references")

    def parse(batch: pa.Table, blocks: pa.Table) -> pa.Table:
        return _parse_batch(batch, blocks, min_words)

    cogrouped = batches.groupBy("batch").cogroup(references.groupBy("batch"))
    result = cogrouped.applyInArrow(
        parse, StructType([*parse_schema, batches.schema["others"]])
    )
    text = F.col("text").cast("string")
    return result.select("others.*", text, "n_words", "n_removed", "factors")
