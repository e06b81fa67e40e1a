"""DC3 suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, 2003).

Positions that aren't multiples of three are sampled. Their triples are sorted and assigned
lexicographic names, and the algorithm recurses on the string of names to rank the sampled suffixes.
Any two suffixes reach sampled positions after a common shift of at most two, so all suffixes can be
merged using a small, fixed-size sort key.

A suffix is resolved once its name is unique or covers the full comparison depth. Resolved names are
discarded before recursing (Dementiev et al., 2008), and the recursion ends when no names remain.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.llm.suffix_array import sample_sort
from seatwright.llm.suffix_array.sample_sort import (
    FinalizeFn,
    sort_batches,
    unpack_values,
)
from seatwright.llm.support import exchange
from seatwright.llm.support.arrays import lengths_to_offsets, run_start_mask
from seatwright.llm.support.exchange import Records, count_records, pack, unpack
from seatwright.operators.joins import never_broadcast
from seatwright.session import get_shuffle_partitions, override_shuffle_partitions
from seatwright.sources.scratch import materialize, scratch_scope

# Minimum shift that moves two positions to sampled positions, indexed by their remainders mod 3.
_SHIFTS = np.array([[1, 1, 2], [1, 0, 0], [2, 0, 0]])


def _lookahead_columns(values: np.ndarray, name: str, num_shifts: int) -> Records:
    """Return columns of the current and following values, zero-padded past the end."""
    padded = np.pad(values, (0, num_shifts))
    return {
        f"{name}{shift}": padded[shift : shift + len(values)]
        for shift in range(num_shifts)
    }


def _sampled_positions(length: int) -> np.ndarray:
    """Return positions 1 mod 3, then the end position as a separator, then positions 2 mod 3."""
    return np.concatenate([np.arange(1, length, 3), [length], np.arange(2, length, 3)])


def _dense_ranks(columns: list[np.ndarray]) -> np.ndarray:
    """Return each row's dense rank. Only ties in the first column are sorted by the others."""
    order = np.argsort(columns[0])
    is_run_start = np.append(run_start_mask(columns[0][order]), True)
    is_tied = ~(is_run_start[:-1] & is_run_start[1:])
    tied = order[is_tied]
    order[is_tied] = tied = tied[
        np.lexsort([column[tied] for column in reversed(columns)])
    ]
    is_run_start[:-1][is_tied] = run_start_mask(*(column[tied] for column in columns))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(is_run_start[:-1]) - 1
    return ranks


def _count_smaller_and_equal(
    ranks: np.ndarray, counted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    rank_counts = np.bincount(ranks[counted], minlength=len(ranks))
    return lengths_to_offsets(rank_counts)[ranks], rank_counts[ranks]


def _sampled_triples(symbols: Records) -> Records:
    triples = _lookahead_columns(np.pad(symbols["values"], (0, 1)), "symbol", 3)
    return exchange.take(triples, _sampled_positions(count_records(symbols)))


def _compare_triples(
    triples: Records, counted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return _count_smaller_and_equal(
        _dense_ranks([triples[f"symbol{i}"] for i in range(3)]), counted
    )


def _name_triples(_bucket: int, triples: Records, ranks: np.ndarray) -> Records:
    _, inverse, counts = np.unique(ranks, return_inverse=True, return_counts=True)
    return {"values": ranks, "is_shared": triples["is_tied"] | (counts[inverse] > 1)}


class _Reduction:
    """A string's sampled triples and the reduced string of names (``rest``) to sort recursively.

    The reduced string contains each run of unresolved names, followed by the resolved name that
    terminates comparisons in that run.
    """

    def __init__(self, symbols: Records, names: Records, depth: int):
        self._symbols = symbols["values"]
        self._names = names["values"]
        self._positions = _sampled_positions(len(self._symbols))
        padded = np.pad(
            symbols["sizes"].astype(np.int64), (0, 3), constant_values=depth
        )
        sizes = sum(padded[self._positions + shift] for shift in range(3))
        self._is_open = names["is_shared"] & (sizes < depth)
        self._is_kept = self._is_open | np.append(False, self._is_open[:-1])
        self.rest = exchange.take(
            {"values": self._names, "sizes": sizes}, self._is_kept
        )

    def suffixes(self, reduced_ranks: np.ndarray | None) -> Records:
        """Build each suffix's sort key: two symbols and the sample names and ranks at shifts 0-2."""
        names, ranks = np.zeros((2, len(self._symbols) + 1), np.int64)
        names[self._positions] = self._names
        if reduced_ranks is not None:
            ranks[self._positions[self._is_open]] = reduced_ranks[
                self._is_open[self._is_kept]
            ]
        remainders = (np.arange(len(self._symbols)) % 3).astype(np.uint8)
        sample_keys = _lookahead_columns(names[:-1], "name", 3) | _lookahead_columns(
            ranks[:-1], "rank", 3
        )
        return (
            {"remainder": remainders}
            | _lookahead_columns(self._symbols, "symbol", 2)
            | sample_keys
        )


def _compare_suffixes(
    suffixes: Records, counted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    smaller, equal = np.zeros((2, len(counted)), np.int64)
    for shift in range(3):
        uses_shift = _SHIFTS == shift
        indices = np.flatnonzero(uses_shift.any(axis=1)[suffixes["remainder"]])
        remainders = suffixes["remainder"][indices]
        sort_keys = [
            *(f"symbol{i}" for i in range(shift)),
            f"name{shift}",
            f"rank{shift}",
        ]
        ranks = _dense_ranks([suffixes[name][indices] for name in sort_keys])
        for other_remainder in np.flatnonzero(uses_shift.any(axis=0)):
            counts = _count_smaller_and_equal(
                ranks, counted[indices] & (remainders == other_remainder)
            )
            for total, count in zip((smaller, equal), counts):
                total[indices] += count * uses_shift[remainders, other_remainder]
    return smaller, equal


def _rank_in_memory(symbols: Records, depth: int) -> np.ndarray:
    triples = _sampled_triples(symbols)
    smaller, equal = _compare_triples(triples, np.ones(count_records(triples), bool))
    reduction = _Reduction(
        symbols, {"values": smaller + 1, "is_shared": equal > 1}, depth
    )
    reduced_ranks = (
        _rank_in_memory(reduction.rest, depth)
        if count_records(reduction.rest)
        else None
    )
    suffixes = reduction.suffixes(reduced_ranks)
    return _compare_suffixes(suffixes, np.ones(count_records(suffixes), bool))[0] + 1


def _sort_reduced_string(reduced: DataFrame, length: int, depth: int) -> DataFrame:
    """Sort the reduced string recursively, finishing in memory once it fits in a single bucket."""
    if length > sample_sort.RECORDS_PER_BUCKET:
        return sort_suffixes(reduced, length, depth)

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = {
            row["strip"]: unpack(row["symbols"])
            for b in batches
            for row in b.to_pylist()
        }
        sentinel = {"values": np.array([0]), "sizes": np.array([depth])}
        combined = exchange.concatenate(
            [sentinel, *(part for s in strings.values() for part in (s, sentinel))]
        )
        ranks, start = _rank_in_memory(combined, depth), 1
        for batch_id, symbols in strings.items():
            packed_ranks = pack(
                {"values": ranks[start : start + count_records(symbols)]}
            )
            yield pa.record_batch({"strip": [batch_id], "answers": [packed_ranks]})
            start += count_records(symbols) + 1

    return reduced.coalesce(1).mapInArrow(sort_partition, "strip long, answers binary")


def _with_triple_names(symbol_batches: DataFrame, length: int, depth: int) -> DataFrame:
    """Add each batch's sampled triple ``names``, reduced string ``rest`` and reduced ``length``."""

    def extract_triples(row: dict) -> Records:
        return _sampled_triples(unpack(row["symbols"]))

    def add_reduced_strings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for [row] in (
            b.slice(i, 1).to_pylist() for b in batches for i in range(len(b))
        ):
            reduced = _Reduction(
                unpack(row["symbols"]), unpack(row["names"]), depth
            ).rest
            new_columns = {"rest": pack(reduced), "length": count_records(reduced)}
            yield pa.RecordBatch.from_pylist([row | new_columns])

    names = sort_batches(
        symbol_batches,
        extract_triples,
        _compare_triples,
        2 * length // 3,
        _name_triples,
    )
    names = materialize(names.withColumnRenamed("answers", "names"), "triples")
    with_names = never_broadcast(symbol_batches).join(names, "strip")
    schema = "strip long, symbols binary, names binary, rest binary, length long"
    return materialize(with_names.mapInArrow(add_reduced_strings, schema), "names")


def sort_suffixes(
    symbol_batches: DataFrame,
    length: int,
    depth: int,
    payload_fn: Callable[[Records], Records] = lambda _: {},
    finalize_fn: FinalizeFn | None = None,
) -> DataFrame:
    """Sort the suffixes of all batches globally, until they differ or match for ``depth`` bytes.

    Each row of ``symbol_batches`` has a batch ID (``strip``) and packed ``symbols`` with positive
    ``values`` and their ``sizes`` in bytes. ``length`` is the approximate total number of symbols.

    Returns ``strip`` and ``answers``, which holds each suffix's rank, or the result of applying
    ``finalize_fn`` to the ranks and the extra columns that ``payload_fn`` derives from each batch.
    """

    def build_suffixes(row: dict) -> Records:
        symbols = unpack(row["symbols"])
        ranks = row["answers"] and unpack_values(row["answers"])
        return _Reduction(symbols, unpack(row["names"]), depth).suffixes(
            ranks
        ) | payload_fn(symbols)

    with_names = _with_triple_names(symbol_batches, length, depth)
    spark = symbol_batches.sparkSession
    reduced_length = with_names.agg(F.sum("length")).first()[0] or 0
    # Scale the partition count down with the string length to keep the work per task constant.
    num_partitions = get_shuffle_partitions(spark) * reduced_length // (length + 1) + 1
    with scratch_scope(spark) as scope, override_shuffle_partitions(
        spark, num_partitions
    ):
        reduced = (
            with_names.filter("length > 0")
            .selectExpr("strip", "rest AS symbols")
            .coalesce(num_partitions)
        )
        ranks = scope.keep(
            _sort_reduced_string(reduced, reduced_length, depth), "ranks"
        )
    with_ranks = with_names.select("strip", "symbols", "names").join(
        never_broadcast(ranks), "strip", "left"
    )
    return sort_batches(
        with_ranks, build_suffixes, _compare_suffixes, length, finalize_fn
    )
