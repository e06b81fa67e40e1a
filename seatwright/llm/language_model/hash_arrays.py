"""Lookup tables from 64-bit hashes to rows of counts, stored as memory-mapped sorted arrays.

The upper 32 bits of a hash select a shard and a slot of about eight entries within it. Only the
lower 32 bits are stored, giving a false positive rate of about 1 in 500 million lookups regardless
of table size. An ``exact`` table stores full hashes. Identical rows of counts are deduplicated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from seatwright.llm.support.arrays import (
    LOW_32_MASK,
    factorize_hashes,
    argsort_hashes,
    lengths_to_offsets,
    row_hashes,
    run_offsets,
    hash_to_bucket,
)

ENTRIES_PER_SLOT = 8

# Well below the Linux per-process limit on memory mappings.
MAX_MAPPED_SHARDS = 8192

# Maximum model size to copy to every executor.
MAX_COPIED_BYTES = 1 << 30


def _mounted_path(folder: str) -> str | None:
    """Return the local path of a directory, assumed mounted on all nodes, or None if not local."""
    path = folder.removeprefix("file://").removeprefix("file:")
    return path if path.startswith("/") else None


def _shard_path(table_dir: str, shard: int) -> str:
    return f"{table_dir}/{shard:06d}.arrow"


@dataclass(frozen=True)
class Shard:
    """One shard of a hash table.

    Slot ``s`` holds the sorted ``keys[directory[s]:directory[s + 1]]``. Values are
    dictionary-encoded as ``rows[codes]``.
    """

    directory: np.ndarray
    keys: np.ndarray
    codes: np.ndarray
    rows: np.ndarray

    def find(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return each key's position, or -1 if missing, using a vectorized binary search."""
        low = self.directory[slots].astype(np.int64)
        end = self.directory[slots + 1]
        for bit in reversed(range(int((end - low).max()).bit_length())):
            probe = low + (1 << bit)
            low = np.where(
                (probe < end) & (self.keys.take(probe, mode="clip") <= keys), probe, low
            )
        return np.where(
            (low < end) & (self.keys.take(low, mode="clip") == keys), low, -1
        )


@dataclass(frozen=True)
class HashTableLayout:
    """Layout of a sharded hash table with ``width`` counts per row."""

    name: str
    shards: int
    width: int
    exact: bool = False

    @classmethod
    def new(
        cls, kind: str, shards: int, width: int, exact: bool = False
    ) -> HashTableLayout:
        """Create a layout with a unique name so that its files never collide with another run's."""
        return cls(f"{kind}-{uuid.uuid4().hex}", shards, width, exact)

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard ID for each hash."""
        return hash_to_bucket(hashes, self.shards)

    def slots_and_keys(
        self, hashes: np.ndarray, num_slots: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the slot and stored key for each hash in a shard with ``num_slots`` slots."""
        within_shard = (hashes >> 32) * np.uint64(self.shards) << 32
        keys = hashes if self.exact else (hashes & LOW_32_MASK).astype(np.uint32)
        return hash_to_bucket(within_shard, num_slots), keys

    def rows_in(self, shard: Shard, hashes: np.ndarray) -> np.ndarray:
        """Look up the counts for hashes assigned to ``shard``, returning zeros for missing ones."""
        if not len(shard.keys):
            return np.zeros((len(hashes), self.width), shard.rows.dtype)
        positions = shard.find(*self.slots_and_keys(hashes, len(shard.directory) - 1))
        rows = shard.rows.take(shard.codes[positions], axis=0)
        rows[positions < 0] = 0
        return rows

    def _locate(self, folder: str) -> tuple[fs.FileSystem, str]:
        if path := _mounted_path(folder):
            return fs.LocalFileSystem(), f"{path}/{self.name}"
        return fs.FileSystem.from_uri(
            f"{folder}/{self.name}".replace("s3a://", "s3://", 1)
        )

    def write(
        self, folder: str, shard: int, hashes: np.ndarray, counts: list[np.ndarray]
    ) -> None:
        """Write a shard via a temporary file so that duplicate or failed task attempts are safe."""
        num_slots = len(hashes) // ENTRIES_PER_SLOT + 1
        slots, keys = self.slots_and_keys(hashes, num_slots)
        sort_order = argsort_hashes(
            hashes if self.exact else (slots << 32 | keys).view(np.uint64) << 8
        )
        unique_indices, codes = factorize_hashes(row_hashes(*counts))
        rows = np.column_stack([column[unique_indices] for column in counts]).ravel()
        arrays = {
            "directory": lengths_to_offsets(
                np.bincount(slots, minlength=num_slots)
            ).astype(np.uint32),
            "keys": keys[sort_order],
            "codes": codes[sort_order].astype(np.min_scalar_type(len(unique_indices))),
            "rows": rows.astype(np.min_scalar_type(rows.max(initial=0))),
        }
        list_arrays = {
            name: pa.ListArray.from_arrays([0, len(a)], a) for name, a in arrays.items()
        }
        batch = pa.record_batch(list_arrays)
        filesystem, path = self._locate(folder)
        filesystem.create_dir(path)
        tmp_path = f"{path}/.{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(tmp_path) as file, pa.ipc.new_file(
            file, batch.schema
        ) as writer:
            writer.write(batch)
        filesystem.move(tmp_path, _shard_path(path, shard))

    def parse(self, file: pa.NativeFile) -> Shard:
        """Parse a shard file. The arrays are zero-copy views if the file is memory-mapped."""
        batch = pa.ipc.open_file(file).get_batch(0)
        directory, keys, codes, rows = (
            column.values.to_numpy() for column in batch.columns
        )
        return Shard(directory, keys, codes, rows.reshape(-1, self.width))

    def read(self, folder: str, shard: int) -> Shard:
        """Memory-map a shard, or load it into memory if its directory isn't mounted."""
        filesystem, path = self._locate(folder)
        open_file = (
            pa.memory_map if _mounted_path(folder) else filesystem.open_input_file
        )
        with open_file(_shard_path(path, shard)) as file:
            return self.parse(file)

    def complete(self, folder: str, shard: int) -> None:
        """Write an empty shard if none exists, so that a missing file is always an error."""
        filesystem, path = self._locate(folder)
        if not filesystem.get_file_info(_shard_path(path, shard)).is_file:
            self.write(
                folder,
                shard,
                np.zeros(0, np.uint64),
                [np.zeros(0, np.int64)] * self.width,
            )


class MappedHashTable:
    """Memory-mapped table. Pages are shared between workers and evicted under memory pressure."""

    def __init__(self, table: HashTableLayout, local_dir: str):
        def map_shard(shard: int) -> Shard:
            with pa.memory_map(_shard_path(local_dir, shard)) as file:
                return table.parse(file)

        self._table = table
        self._shard = lru_cache(MAX_MAPPED_SHARDS)(map_shard)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row of counts for each hash, or zeros if it isn't in the table."""
        # Deduplicating and sorting the hashes also makes access to each shard sequential.
        table, (unique_indices, inverse) = self._table, factorize_hashes(hashes)
        unique_hashes = hashes[unique_indices]
        rows = np.zeros((len(unique_hashes), table.width), np.int64)
        shards = table.shard_of(unique_hashes)
        for start, end in pairwise(run_offsets(shards)):
            rows[start:end] = table.rows_in(
                self._shard(int(shards[start])), unique_hashes[start:end]
            )
        return rows.take(inverse, axis=0)


def fits_on_workers(
    folder: str, tables: Sequence[HashTableLayout], size: Callable
) -> bool:
    """Check whether each worker can memory-map all ``tables`` in full.

    ``size`` is a function that returns the size of ``folder`` in bytes.
    """
    if sum(table.shards for table in tables) > MAX_MAPPED_SHARDS:
        return False
    return bool(_mounted_path(folder)) or size(folder) <= MAX_COPIED_BYTES


def share_with_workers(
    spark: SparkSession, folder: str, table: HashTableLayout
) -> Callable[[], MappedHashTable]:
    """Return a function that tasks call to memory-map a table stored in ``folder``.

    The table must fit on every worker. Only mounted files can be memory-mapped, so Spark copies
    remote files to each executor once.
    """
    if path := _mounted_path(folder):
        return lambda: MappedHashTable(table, f"{path}/{table.name}")
    spark.sparkContext.addFile(f"{folder}/{table.name}", recursive=True)
    return lambda: MappedHashTable(table, SparkFiles.get(table.name))
