"""A Parquet table store with atomic multi-table transactions.

Casting a ballot must store two votes and spend a token atomically, and a job that fails midway
must leave the previous voter roll or publication readable. Plain Parquet guarantees neither, so
jobs never write in place. Each write goes to a new folder, and a small manifest, committed last,
maps each table to its folders::

    <root>/_manifests/0000000007.json
    <root>/<table>/<write id>/part-*.parquet

The store never deletes files. Tables that no job has written are read from the base folder of
``<table>.parquet`` files that the store was initialized from.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import Future
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seatwright.schemas import LEDGER_SCHEMAS, TABLE_SCHEMAS
from seatwright.session import using_setting
from seatwright.sources.background import Background
from seatwright.sources.bucketing import BucketSpec
from seatwright.sources.files import FileSystemClient, escape_glob_path
from seatwright.sources.scratch import new_scratch_path

MIN_ROWS_PER_FILE = 100_000

# Compact this many consecutive small appends into one folder to keep ledger file listing fast.
APPENDS_PER_FOLDER = 32

_CACHE_COMPRESSION_CONF = "spark.sql.inMemoryColumnarStorage.compressed"

# Streams in one application may update the same store from different threads.
_manifest_lock = threading.Lock()


class ConcurrentUpdateError(RuntimeError):
    """Another job committed a change to one of the same tables first. It is safe to retry."""


class TableVersion(NamedTuple):
    """A position in a table's history: the ``edition`` of its last rewrite and ``appends`` since."""

    edition: int
    appends: int


@dataclass(frozen=True)
class ManifestEntry:
    """The storage locations and metadata of one table.

    Attributes:
        schema: The table's schema as JSON, which avoids schema inference on read.
        folders: Maps each Parquet folder to the sequence number of its last append, or 0.
        replaced_elections: Maps an election ID to a folder that overrides its rows in ``folders``.
        extends_base: Whether the table also includes the base table of the same name.
        bucketing: The fields of the table's ``BucketSpec``, if it is bucketed.
        version: The manifest version that committed the last change.
        based_on: The manifest version from which the full table was last computed.
        edition: A number that increases with every change except an append.
    """

    schema: dict
    folders: dict[str, int] = field(default_factory=dict)
    replaced_elections: dict[str, str] = field(default_factory=dict)
    extends_base: bool = False
    bucketing: dict | None = None
    version: int = 0
    based_on: int = 0
    edition: int = 0


@dataclass(frozen=True)
class Manifest:
    """The metadata of one store version. Version 0 is a base folder that no job has written to."""

    version: int
    base: str | None
    tables: dict[str, ManifestEntry]


class Snapshot:
    """A view of the store's tables at one manifest version."""

    def __init__(self, spark: SparkSession, root: str, manifest: Manifest):
        self.spark = spark
        self.root = root
        self.manifest = manifest
        self._opened: dict[str, DataFrame] = {}

    def has(self, name: str) -> bool:
        """Return whether a job has written this table."""
        return name in self.manifest.tables

    def holds(self, name: str) -> bool:
        """Return whether the table exists in either the manifest or the base folder."""
        base = self.manifest.base
        return (
            self.has(name)
            or bool(base)
            and FileSystemClient(self.spark).exists(f"{base}/{name}.parquet")
        )

    def version(self, name: str) -> int:
        """Return the manifest version of the table's last write, or 0 if it was never written."""
        return self.manifest.tables[name].version if self.has(name) else 0

    def is_current(self, name: str, *source_tables: str) -> bool:
        """Return whether a table has been written and is up to date with ``source_tables``."""
        entry = self.manifest.tables.get(name)
        return entry is not None and all(
            version <= entry.based_on or version == entry.version
            for version in map(self.version, source_tables)
        )

    def table(self, name: str) -> DataFrame:
        """Return a table's DataFrame, memoized so that its files are listed only once."""
        if name not in self._opened:
            self._opened[name] = (
                self._open(name) if self.has(name) else self._base_table(name)
            )
        return self._opened[name]

    def tables(self, *names: str) -> list[DataFrame]:
        """Return the named tables in the given order."""
        return [self.table(name) for name in names]

    def position(self, name: str) -> TableVersion:
        """Return a table's current edition and append count."""
        if entry := self.manifest.tables.get(name):
            return TableVersion(entry.edition, max(entry.folders.values(), default=0))
        return TableVersion(
            0 if name in TABLE_SCHEMAS and self.manifest.base else -1, 0
        )

    def changes_since(self, name: str, since: TableVersion | None) -> DataFrame:
        """Return rows appended after ``since``, or all rows if it is None or from another edition.

        The result may include earlier appends that were compacted into a folder with later ones.
        """
        if since is None or since.edition != self.position(name).edition:
            return self.table(name)
        if entry := self.manifest.tables.get(name):
            return self._read(
                entry, [f for f, n in entry.folders.items() if n > since.appends]
            )
        return self.table(name).limit(0)

    def _open(self, name: str) -> DataFrame:
        entry = self.manifest.tables[name]
        df = self._read(entry, list(entry.folders))
        if entry.extends_base:
            df = df.unionByName(self._base_table(name), allowMissingColumns=True)
        for election_id, folder in entry.replaced_elections.items():
            is_replaced = F.col("election_id").eqNullSafe(int(election_id))
            replacement_df = self._read(entry, [folder]).filter(is_replaced)
            df = df.filter(~is_replaced).unionByName(replacement_df)
        return df

    def _read(self, entry: ManifestEntry, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(entry.schema)
        if not folders:
            return self._empty(schema)
        if entry.bucketing:
            return BucketSpec(**entry.bucketing).read(self.spark, schema, *folders)
        return self.spark.read.schema(schema).parquet(*folders).to(schema.toNullable())

    def _base_table(self, name: str) -> DataFrame:
        if name in LEDGER_SCHEMAS:
            return self._empty(LEDGER_SCHEMAS[name])
        if self.manifest.base is not None:
            reader = (
                self.spark.read.schema(TABLE_SCHEMAS[name])
                if name in TABLE_SCHEMAS
                else self.spark.read
            )
            return reader.parquet(f"{self.manifest.base}/{name}.parquet")
        if name not in TABLE_SCHEMAS:
            raise LookupError(f"The store in {self.root} has no table {name!r}.")
        return self._empty(TABLE_SCHEMAS[name])

    def _empty(self, schema: StructType | str) -> DataFrame:
        # LIMIT 0 lets the optimizer treat the result as an empty relation.
        ddl = schema if isinstance(schema, str) else schema.toDDL()
        row_expr = f"cast(NULL AS struct<{ddl.replace(' NOT NULL', '')}>) AS row"
        return self.spark.sql(f"SELECT row.* FROM (SELECT {row_expr}) LIMIT 0")


class Update(Snapshot):
    """Uncommitted table changes that are not yet visible to other readers.

    Writes run in the background so that independent tables are written concurrently. Reading a
    table waits for its pending writes and includes their rows.
    """

    def __init__(
        self, spark: SparkSession, root: str, start: Manifest, scope: ExitStack
    ):
        super().__init__(
            spark, root, Manifest(start.version + 1, start.base, dict(start.tables))
        )
        self._caches = scope.enter_context(ExitStack())
        self._background = scope.enter_context(Background(spark))
        self._writes: dict[str, list[Future]] = defaultdict(list)
        self.new_folders: dict[str, list[str]] = defaultdict(list)

    def published_together(self, *names: str) -> bool:
        """Return whether these tables were all last modified by the same earlier transaction."""
        versions = set(map(self.version, names))
        return len(versions) == 1 and 0 < versions.pop() < self.manifest.version

    def hold(self, rows: DataFrame) -> None:
        """Lazily persist ``rows`` until the transaction ends.

        The plan must be deterministic, because partitions are recomputed after an executor is lost.
        """
        self._caches.callback(rows.persist().unpersist)

    def cache(self, rows: DataFrame) -> DataFrame:
        """Eagerly cache ``rows`` for reuse across writes.

        The result is coalesced by row count so that a small batch doesn't write a file per task.
        """
        self.hold(rows)
        return rows.coalesce(1 + rows.count() // MIN_ROWS_PER_FILE)

    def cache_on_disk(self, rows: DataFrame) -> int:
        """Persist ``rows`` that may not fit in memory to executor disks, and return the row count.

        Columnar compression is disabled, as it would cost about as much as parsing the source text.
        """
        with using_setting(self.spark, _CACHE_COMPRESSION_CONF, "false"):
            self._caches.callback(rows.persist(StorageLevel.DISK_ONLY).unpersist)
            return rows.count()

    def replace(self, name: str, rows: DataFrame, by_election: bool = False) -> None:
        """Overwrite a table with ``rows``, optionally partitioned by election."""
        self._amend(
            name,
            ManifestEntry(
                rows.schema.jsonValue(), {self._write(name, rows, by_election): 0}
            ),
        )

    def replace_bucketed(
        self, name: str, rows: DataFrame, bucketing: BucketSpec
    ) -> None:
        """Overwrite a table with ``rows`` in sorted buckets. It then supports only full overwrites."""
        folder = self._new_folder(name)
        self._writes[name].append(self._background.start(bucketing.write, rows, folder))
        self._amend(
            name,
            ManifestEntry(
                rows.schema.jsonValue(), {folder: 0}, bucketing=asdict(bucketing)
            ),
        )

    def replace_election(self, name: str, rows: DataFrame, election_id: int) -> None:
        """Overwrite one election's rows in a previously written table."""
        self._supersede(name, self._write(name, rows), [election_id])

    def replace_several(
        self,
        schemas: Mapping[str, str],
        rows: DataFrame,
        by_election: bool = False,
        election_ids: Sequence[int] | None = None,
    ) -> None:
        """Overwrite multiple tables, or only their rows for ``election_ids``, in a single write.

        The ``table_name`` column routes each row to its table, and each table exposes only the
        columns in its schema.
        """
        folder = self._new_folder("+".join(schemas))
        partition_paths = {name: f"{folder}/table_name={name}" for name in schemas}

        def write_partitions() -> None:
            rows.write.partitionBy(
                ["table_name"] + ["election_id"] * by_election
            ).parquet(folder)
            for path in partition_paths.values():
                FileSystemClient(self.spark).make_folder(path)

        future = self._background.start(write_partitions)
        for name, path in partition_paths.items():
            self._writes[name].append(future)
            if election_ids is None:
                self._amend(
                    name,
                    ManifestEntry(
                        StructType.fromDDL(schemas[name]).jsonValue(), {path: 0}
                    ),
                )
            else:
                self._supersede(name, path, election_ids)

    def append(self, name: str, rows: DataFrame) -> None:
        """Append ``rows`` to a table that is neither partitioned by election nor bucketed."""
        edition, append_count = self.position(name)
        entry = self.manifest.tables.get(name)
        entry = entry or ManifestEntry(
            rows.schema.jsonValue(), extends_base=name in TABLE_SCHEMAS
        )
        folders = dict(entry.folders)
        if append_count and append_count % APPENDS_PER_FOLDER == 0:
            last_compacted = append_count - APPENDS_PER_FOLDER
            uncompacted_df = self.changes_since(
                name, TableVersion(edition, last_compacted)
            ).hint("rebalance")
            folders = {
                folder: seq for folder, seq in folders.items() if seq <= last_compacted
            }
            folders[self._write(name, uncompacted_df)] = append_count
        folders[self._write(name, rows)] = append_count + 1
        edition = self.manifest.version if edition < 0 else edition
        self._amend(name, entry, folders=folders, edition=edition)

    def drop(self, name: str) -> None:
        """Remove a table from the manifest without deleting its files."""
        self.manifest.tables.pop(name, None)
        self._opened.pop(name, None)

    def appended(self, name: str) -> DataFrame:
        """Read the rows of a table's most recent append back from storage."""
        edition, append_count = self.position(name)
        return self.changes_since(name, TableVersion(edition, append_count - 1))

    def changes_since(self, name: str, since: TableVersion | None) -> DataFrame:
        """Return changes as in ``Snapshot.changes_since``, including this transaction's appends."""
        self._wait_for(name)
        return super().changes_since(name, since)

    def _wait_for(self, name: str) -> None:
        for future in self._writes[name]:
            future.result()

    def _open(self, name: str) -> DataFrame:
        self._wait_for(name)
        return super()._open(name)

    def _amend(self, name: str, entry: ManifestEntry, **overrides) -> None:
        staged = self.manifest
        version_fields = {
            "version": staged.version,
            "based_on": staged.version - 1,
            "edition": staged.version,
        }
        staged.tables[name] = replace(entry, **version_fields | overrides)
        self._opened.pop(name, None)

    def _supersede(self, name: str, folder: str, election_ids: Sequence[int]) -> None:
        """Point these elections at ``folder``. Others are unchanged, so a stale table stays stale."""
        entry = self.manifest.tables[name]
        replaced = entry.replaced_elections | dict.fromkeys(
            map(str, election_ids), folder
        )
        # If no other job committed in between, the last write is also current as of its own version.
        based_on = (
            entry.version if entry.based_on == entry.version - 1 else entry.based_on
        )
        self._amend(name, entry, replaced_elections=replaced, based_on=based_on)

    def _new_folder(self, name: str) -> str:
        self.new_folders[name].append(f"{self.root}/{name}/{uuid.uuid4().hex}")
        return self.new_folders[name][-1]

    def _write(self, name: str, rows: DataFrame, by_election: bool = False) -> str:
        folder = self._new_folder(name)
        writer = rows.write.partitionBy("election_id") if by_election else rows.write
        self._writes[name].append(self._background.start(writer.parquet, folder))
        return folder


class Store(Snapshot):
    """A writable table store, as of when this instance was last opened, refreshed or updated."""

    def __init__(self, spark: SparkSession, root: str, origin: Manifest | None = None):
        self._files = FileSystemClient(spark)
        root = self._files.qualified(str(root))
        super().__init__(spark, root, origin or Manifest(0, root, {}))
        self.refresh()

    def branch(self, root: str | None) -> Store:
        """Open the store at ``root``, initializing it with this store's tables if it is new.

        If ``root`` is None, create a new store in the shared scratch folder.
        """
        return Store(
            self.spark, root or new_scratch_path(self.spark, "store"), self.manifest
        )

    def refresh(self) -> Store:
        """Load the latest manifest to pick up commits from other jobs."""
        self._opened = {}
        if (latest_path := self._latest_manifest()) is not None:
            payload = json.loads(self._files.first_line(latest_path))
            tables = {
                name: ManifestEntry(**entry)
                for name, entry in payload["tables"].items()
            }
            self.manifest = Manifest(payload["version"], payload["base"], tables)
        return self

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current version that is unaffected by later updates."""
        return Snapshot(self.spark, self.root, self.manifest)

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:010d}.json"

    def _latest_manifest(self) -> str | None:
        """Return the latest manifest path, listing only once and then probing for newer versions."""
        version = self.manifest.version
        if not self._files.exists(self._manifest_path(version)):
            return self._files.last_match(
                f"{escape_glob_path(self.root)}/_manifests/*.json"
            )
        while self._files.exists(self._manifest_path(version + 1)):
            version += 1
        return self._manifest_path(version)

    def superseded_paths(self) -> list[str]:
        """Return the paths of old manifests, oldest first, and of unreferenced data folders."""
        active_write_ids = {
            folder.partition("/table_name=")[0].rpartition("/")[2]
            for entry in self.refresh().manifest.tables.values()
            for folder in (*entry.folders, *entry.replaced_elections.values())
        }
        root = escape_glob_path(self.root)
        data_folders = self._files.matches(f"{root}/[^_]*/{'[0-9a-f]' * 32}")
        unreferenced = [
            folder
            for folder in data_folders
            if folder.rpartition("/")[2] not in active_write_ids
        ]
        return self._files.matches(f"{root}/_manifests/*.json")[:-1] + unreferenced

    @contextmanager
    def update(self, reset: bool = False) -> Iterator[Update]:
        """Open a transaction that commits atomically if the block exits without an error.

        With ``reset``, the transaction starts from an empty store.
        """
        with _manifest_lock:
            start = self.refresh().manifest
        initial_manifest = Manifest(start.version, None, {}) if reset else start
        with ExitStack() as scope:
            txn = Update(self.spark, self.root, initial_manifest, scope)
            yield txn
        with _manifest_lock:
            self._publish(start, txn.manifest)

    def _publish(self, start: Manifest, staged: Manifest) -> None:
        latest = self.refresh().manifest
        changed = _find_changed_tables(start, staged)
        if not changed and staged.base == start.base:
            return
        if conflicts := changed & _find_changed_tables(start, latest):
            raise ConcurrentUpdateError(
                f"Changed by another job: {', '.join(sorted(conflicts))}"
            )
        version = latest.version + 1
        tables = {
            name: entry for name, entry in latest.tables.items() if name not in changed
        }
        for name in changed & staged.tables.keys():
            tables[name] = replace(staged.tables[name], version=version)
        manifest = Manifest(version, staged.base, dict(sorted(tables.items())))
        self._files.publish(self._manifest_path(version), json.dumps(asdict(manifest)))
        self.manifest = manifest


def _find_changed_tables(before: Manifest, after: Manifest) -> set[str]:
    names = before.tables.keys() | after.tables.keys()
    return {name for name in names if before.tables.get(name) != after.tables.get(name)}


StoreSource = str | Snapshot


def open_snapshot(spark: SparkSession, source: StoreSource) -> Snapshot:
    """Open the store at a path, or return an already open snapshot without refreshing it."""
    return source if isinstance(source, Snapshot) else Store(spark, source)
