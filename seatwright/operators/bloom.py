"""A DataFrame-backed Bloom filter for pre-filtering a large table before a shuffle.

Each key sets a few bits of one 64-bit word (Putze et al., 2007). A row of the filter holds a block
of such words, so Spark builds it with an aggregation and applies it with a broadcast join.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.sources.scratch import materialize

WORDS_PER_BLOCK = 32

# Gives a false positive rate of about 1 in 200.
BITS_PER_KEY = 16

# Caps the filter at 128 MB, enough for 67 million keys. The false positive rate rises beyond that
# capacity, reaching about 1 in 6 at four times as many keys.
MAX_BLOCKS = 1 << 19

_MAX_PROBES = 5


@dataclass(frozen=True)
class BloomFilter:
    """Blocked Bloom filter stored as (``block``, ``words``) rows, with ``probes`` bits set per key."""

    blocks: int
    probes: int
    rows: DataFrame | None = None

    @classmethod
    def of(cls, rows: DataFrame, key: str, total: int) -> BloomFilter:
        """Build and materialize the filter for the SQL expression ``key`` over ``total`` rows.

        Bits are partially aggregated before the shuffle, so hot keys cause no skew.
        """
        bits_per_block = 64 * WORDS_PER_BLOCK
        num_blocks = min(total * BITS_PER_KEY // bits_per_block + 1, MAX_BLOCKS)
        empty_filter = cls(
            num_blocks,
            min(num_blocks * bits_per_block // (3 * total + 1) + 1, _MAX_PROBES),
        )
        word_aggs = (f"bit_or(if(word = {i}, mask, 0))" for i in range(WORDS_PER_BLOCK))
        key_masks = rows.selectExpr(*empty_filter._place(key)).toDF(
            "block", "word", "mask"
        )
        filter_rows = key_masks.groupBy("block").agg(
            F.expr(f"array({', '.join(word_aggs)}) AS words")
        )
        return replace(empty_filter, rows=materialize(filter_rows, "bloom-filter"))

    def _place(self, key: str) -> tuple[str, str, str]:
        """Return SQL expressions for a key's block index, word index in that block, and bit mask."""
        block_hash = f"xxhash64({key})"
        word_hash = f"xxhash64(0, {key})"
        bits = (
            f"(1L << int(({word_hash} >> {6 * probe}) & 63))"
            for probe in range(self.probes)
        )
        word = f"int(pmod({word_hash} >> 32, {WORDS_PER_BLOCK}))"
        return f"pmod({block_hash}, {self.blocks})", word, f"({' | '.join(bits)})"

    def thin_out(self, table: DataFrame, key: str) -> DataFrame:
        """Return all rows whose ``key`` is in the filter, plus any false positives."""
        return self._probe(table, key, "left_semi")

    def strangers(self, table: DataFrame, key: str) -> DataFrame:
        """Return the rows that ``thin_out`` drops, whose keys are definitely not in the filter."""
        return self._probe(table, key, "left_anti")

    def _probe(self, table: DataFrame, key: str, join_type: str) -> DataFrame:
        block, word, mask = self._place(key)
        might_contain = F.expr(
            f"{block} = filter_block AND (~filter_words[{word}] & {mask}) = 0"
        )
        broadcast_filter = F.broadcast(self.rows.toDF("filter_block", "filter_words"))
        return table.join(broadcast_filter, might_contain, join_type)
