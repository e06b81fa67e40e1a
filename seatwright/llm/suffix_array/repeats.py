"""Find and remove every long byte string that occurs more than once in a corpus.

Texts are split into phrases (``phrases``), and their suffixes are sorted (``difference_cover``).
Common prefixes of adjacent suffixes identify the repeats (``neighbours``), which are then refined
to exact byte boundaries (``edges``).
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.llm.suffix_array.difference_cover import sort_suffixes
from seatwright.llm.suffix_array.edges import ANCHOR_COLUMNS, repeated_spans
from seatwright.llm.suffix_array.neighbours import common_prefixes, compare_neighbours
from seatwright.llm.suffix_array.phrases import PhraseSplitter
from seatwright.llm.support.arrays import chunk_by_size, run_offsets
from seatwright.llm.support.batches import annotate_column, iter_text_chunks
from seatwright.llm.support.documents import (
    DOC_KEY,
    select_keyed_texts,
    text_bytes,
    unique_column_name,
    join_on_doc_key,
)
from seatwright.llm.support.exchange import (
    Records,
    concatenate,
    count_records,
    pack,
    take,
    unpack,
)
from seatwright.llm.support.texts import chunk_bounds
from seatwright.operators.bloom import BloomFilter
from seatwright.operators.joins import never_broadcast
from seatwright.sources.scratch import materialize, scratch_scope

PHRASES_PER_BATCH = 30_000

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_RESULT_TYPES = {"text": "string", "kept_bytes": "binary", "spans": _SPANS_TYPE}
_MATCHES_SCHEMA = (
    "doc_id long, checksum long, start long, end long, length long, anchors binary"
)


def _build_phrase_batches(texts: DataFrame, splitter: PhraseSplitter) -> DataFrame:
    """Pack phrases into rows of ``symbols``, locations (``places``) and phrase count (``length``)."""

    def parse_phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
        for rows, chunk in iter_text_chunks(batches):
            phrases = splitter.parse(chunk)
            text_indices = phrases.pop("owner")
            yield phrases | {
                name: rows[name].to_numpy()[text_indices] for name in DOC_KEY
            }

    def pack_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in chunk_by_size(
            parse_phrases(batches), count_records, PHRASES_PER_BATCH
        ):
            locations = concatenate(group)
            symbols = {"values": locations.pop("values"), "sizes": locations["sizes"]}
            symbols["has_windows"] = locations["windows"] > 0
            packed = {"symbols": [pack(symbols)], "places": [pack(locations)]}
            yield pa.record_batch({"length": [count_records(locations)], **packed})

    phrase_batches = texts.mapInArrow(
        pack_phrases, "length long, symbols binary, places binary"
    )
    return materialize(
        phrase_batches.withColumn("strip", F.monotonically_increasing_id()), "phrases"
    )


def _find_batch_matches(
    anchors: Records, splitter: PhraseSplitter
) -> Iterator[pa.RecordBatch]:
    runs, needs_check = common_prefixes(anchors, splitter)
    first_anchors = take(anchors, runs["first"])
    num_runs = count_records(runs)
    columns = {name: first_anchors[name] for name in DOC_KEY} | {
        "start": first_anchors["anchor"],
        "end": runs["end"],
    }
    null_anchors = {
        "length": np.zeros(num_runs, np.int64),
        "anchors": pa.nulls(num_runs, pa.binary()),
    }
    yield pa.record_batch(columns | null_anchors)

    keys = {name: anchors[name][needs_check] for name in DOC_KEY}
    anchor_matrix = np.column_stack(
        [anchors[name][needs_check].astype(np.int64) for name in ANCHOR_COLUMNS]
    )
    doc_offsets = run_offsets(*keys.values())
    packed = pa.array(
        [anchor_matrix[start:end].tobytes() for start, end in pairwise(doc_offsets)],
        pa.binary(),
    )
    null_spans = dict.fromkeys(["start", "end"], pa.nulls(len(packed), pa.int64()))
    anchor_columns = {"length": np.diff(doc_offsets), "anchors": packed}
    yield pa.record_batch(take(keys, doc_offsets[:-1]) | null_spans | anchor_columns)


def _total_length(rows: DataFrame) -> int:
    return rows.agg(F.sum("length")).first()[0] or 0


def _matches(texts: DataFrame, splitter: PhraseSplitter) -> DataFrame:
    """Return the suffix array matches for each text.

    Each row holds either a common prefix from ``start`` to ``end``, or ``length`` packed
    ``anchors`` whose windows extend beyond those prefixes.
    """

    def extract_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for locations, results in (
            row for b in batches for row in zip(b["places"], b["answers"])
        ):
            yield from _find_batch_matches(
                unpack(locations.as_py()) | unpack(results.as_py()), splitter
            )

    with scratch_scope(texts.sparkSession) as scope:
        phrase_batches = _build_phrase_batches(texts, splitter)
        symbols = phrase_batches.select("strip", "symbols")
        depth = splitter.window_bytes
        neighbours = sort_suffixes(
            symbols,
            _total_length(phrase_batches),
            depth,
            splitter.heads,
            compare_neighbours,
        )
        neighbours = materialize(neighbours, "neighbours")
        joined = never_broadcast(phrase_batches.select("strip", "places")).join(
            neighbours, "strip"
        )
        return scope.keep(
            joined.mapInArrow(extract_matches, _MATCHES_SCHEMA), "matches"
        )


def find_repeats(docs: DataFrame, lengths: Sequence[int] = (400,)) -> DataFrame:
    """Find byte ranges covered by substrings of the given lengths that occur more than once.

    All ``lengths`` share one suffix array. Returns ``doc_id``, ``checksum`` and ``repeats`` for
    documents with at least one repeat. ``repeats`` is a sorted list of possibly overlapping byte
    ranges from ``start`` to ``end``, each tagged with its length threshold as ``min_bytes``.
    Substrings are compared by hash.
    """
    splitter = PhraseSplitter(tuple(sorted(set(lengths))))
    texts = select_keyed_texts(docs).filter(
        F.octet_length("text") >= splitter.window_bytes
    )
    with scratch_scope(docs.sparkSession) as scope:
        matches = _matches(texts, splitter)
        min_bytes = F.explode(F.lit(list(splitter.lengths))).alias("min_bytes")
        confirmed = matches.select(*DOC_KEY, min_bytes, "start", "end").filter(
            "end - start >= min_bytes"
        )
        unresolved = matches.filter("length > 0")
        filtered_texts = BloomFilter.of(
            unresolved, "doc_id", unresolved.count()
        ).thin_out(texts, "doc_id")
        candidates = never_broadcast(filtered_texts.dropDuplicates(DOC_KEY)).join(
            unresolved, DOC_KEY
        )
        spans = confirmed.union(
            repeated_spans(candidates, _total_length(matches), splitter)
        )
        sorted_spans = F.sort_array(
            F.collect_set(F.struct("min_bytes", "start", "end"))
        )
        return scope.keep(
            spans.groupBy(*DOC_KEY).agg(sorted_spans.alias("repeats")), "repeats"
        )


def _remove_spans(text: bytes, repeats: list[dict] | None, min_bytes: int) -> tuple:
    bounds = [0]
    for span in (span for span in repeats or () if span["min_bytes"] == min_bytes):
        if len(bounds) > 1 and span["start"] <= bounds[-1]:
            bounds[-1] = max(bounds[-1], span["end"])
        else:
            bounds += span["start"], span["end"]
    segments = [
        text[start:end] for start, end in zip(bounds[::2], [*bounds[1::2], len(text)])
    ]
    decoded_text = "".join(segment.decode(errors="ignore") for segment in segments)
    return decoded_text, b"".join(segments), list(zip(bounds[1::2], bounds[2::2]))


def with_repeats_removed(
    docs: DataFrame, columns: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Add ``remove_repeats`` results for multiple lengths, using a single suffix array.

    ``columns`` maps each output column to a ``(result name, min_bytes)`` pair.
    """
    lengths = [length for _, length in columns.values()]
    repeats_col = unique_column_name(docs, "repeats")

    def deduplicate(batches: Iterator[pa.StructArray]) -> Iterator[dict]:
        chunks = (
            batch[bounds]
            for batch in batches
            for bounds in chunk_bounds(batch.field("text"))
        )
        for rows in (chunk.to_pylist() for chunk in chunks):
            by_length = {
                n: zip(*(_remove_spans(**row, min_bytes=n) for row in rows))
                for n in set(lengths)
            }
            results = {
                (name, n): values
                for n in by_length
                for name, values in zip(_RESULT_TYPES, by_length[n])
            }
            yield {
                column: results[result_key] for column, result_key in columns.items()
            }

    with_repeats = join_on_doc_key(
        docs, find_repeats(docs, lengths).withColumnRenamed("repeats", repeats_col)
    )
    source = F.struct(text_bytes().alias("text"), F.col(repeats_col).alias("repeats"))
    schema = ", ".join(
        f"{column} {_RESULT_TYPES[name]}" for column, (name, _) in columns.items()
    )
    return annotate_column(with_repeats, source, schema, deduplicate)


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every occurrence of each repeated substring of at least ``min_bytes`` bytes.

    Repeats are detected on the original input. They never cross document boundaries, but may recur
    and overlap within a document. Adds ``spans``, the maximal removed byte ranges, and
    ``kept_bytes``, the exact remaining bytes. ``text`` is replaced by the remaining text, dropping
    any partial UTF-8 characters at span boundaries.

    Null text becomes an empty string, and texts shorter than ``min_bytes`` are unchanged. Duplicate
    rows count as repeats of each other. IDs may be null or non-unique, as they do not affect the
    result. Empty input returns no rows.
    """
    return with_repeats_removed(
        docs, {name: (name, min_bytes) for name in _RESULT_TYPES}
    )
