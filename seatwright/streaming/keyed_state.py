"""RocksDB-backed keyed state for looking up stored tokens and voters from a stream.

The state is a streaming aggregation by lookup key over two inputs:

- the *feed*, a folder to which the stream copies its lookup tables: first a full snapshot as the
  initial state, then the rows appended by any job;
- the request keys, which leave the values unchanged but make Spark fetch and emit those keys' rows.

A micro-batch therefore costs one state read and write per key, regardless of electorate size. The
store remains the source of truth for batch jobs and audits. Along with the rows, the feed records
the version of each table up to which they are complete. Each batch reads the few appends after
that version from the store, so its lookups exactly match the tables it is about to update, even
after a restart, during a replay, or with concurrent jobs.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seatwright.session import using_setting
from seatwright.sources.files import FileSystemClient, escape_glob_path
from seatwright.sources.lookup import RequestBatch, LookupSpec
from seatwright.sources.store import (
    MIN_ROWS_PER_FILE,
    TableVersion,
    Snapshot,
    Store,
    Update,
)
from seatwright.streaming import runner

# Sync the feed once a table has had this many appends since the last sync.
MAX_UNFED_APPENDS = 8

# Sentinel version for a table that no job has written yet.
_UNWRITTEN_VERSION = TableVersion(-1, 0)

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE_STORE_CONF_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only each batch's changes, and skip the extra read per key needed to track row counts.
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


class _StateFeed:
    """A file-based change feed that loads lookup tables into streaming state.

    Each state entry has a lookup index (``number``), a ``key``, and a ``known`` struct with the
    table's negated edition, the row's rank and its values. Taking the minimum of ``known`` selects
    the first-ranked row of the latest edition. Table versions are also stored as entries, under
    the bitwise complement of the lookup index.
    """

    def __init__(self, store: Snapshot, folder: str, lookups: Sequence[LookupSpec]):
        self._spark, self._lookups = store.spark, lookups
        self._rows_folder = f"{folder}/rows"
        self._positions_folder = f"{folder}/positions"
        self._key_types, self._value_types = {}, {}
        for lookup in lookups:
            types = dict(store.table(lookup.table).dtypes)
            self._key_types |= {name: types[name] for name in lookup.key}
            self._value_types |= {name: types[name] for name in lookup.values}
        self._schema = self._position_entry(0, TableVersion(0, 0)).schema.toNullable()
        for path in (self._rows_folder, self._positions_folder):
            FileSystemClient(self._spark).make_folder(path)
        versions_df = self._spark.read.schema(self._schema).parquet(
            escape_glob_path(self._positions_folder)
        )
        self._fed = self._positions(
            versions_df.groupBy("number").agg(F.min("known")).collect()
        )

    @staticmethod
    def _fields(types: Mapping[str, str], given: Mapping[str, str]) -> list[str]:
        return [
            f"cast({given.get(n, 'NULL')} AS {dtype}) AS {n}"
            for n, dtype in types.items()
        ]

    def _entry(
        self, number: int, key: Mapping[str, str], value_exprs: Mapping[str, str] | None
    ) -> str:
        types = {"age": "bigint", "rank": "bigint"} | self._value_types
        value_struct = f"struct({', '.join(self._fields(types, value_exprs or {}))})"
        return f"""struct({number} AS number,
                          struct({", ".join(self._fields(self._key_types, key))}) AS key,
                          if({value_exprs is not None}, {value_struct}, NULL) AS known)"""

    def _position_entry(self, number: int, position: TableVersion) -> DataFrame:
        entry_expr = self._entry(
            ~number, {}, {"age": -position.edition, "rank": -position.appends}
        )
        return self._spark.sql(f"SELECT inline(array({entry_expr}))")

    def _positions(self, entries: Sequence[tuple]) -> dict[LookupSpec, TableVersion]:
        """Decode ``(number, known)`` pairs into a table version per lookup."""
        return {
            self._lookups[~number]: TableVersion(-value.age, -value.rank)
            for number, value in entries
        }

    def _is_due(
        self, lookup: LookupSpec, current: TableVersion, min_appends: int
    ) -> bool:
        synced = self._fed.get(lookup)
        return (
            synced is None
            or synced.edition != current.edition
            or current.appends - synced.appends >= min_appends
        )

    def top_up(self, store: Snapshot, min_appends: int) -> None:
        """Sync all changes to the feed once any table is replaced or has ``min_appends`` new appends.

        Versions are written after their rows, so a failure in between only causes duplicate rows.
        """
        versions = {lookup: store.position(lookup.table) for lookup in self._lookups}
        if not any(
            self._is_due(lookup, versions[lookup], min_appends) for lookup in versions
        ):
            return
        change_dfs, version_dfs = [], []
        for index, lookup in enumerate(self._lookups):
            if (synced := self._fed.get(lookup)) != versions[lookup]:
                sort_fields = {"age": -versions[lookup].edition, "rank": lookup.rank}
                entry_expr = self._entry(
                    index, lookup.key_sql, sort_fields | {v: v for v in lookup.values}
                )
                changes = store.changes_since(lookup.table, synced)
                change_dfs.append(changes.selectExpr(f"inline(array({entry_expr}))"))
                version_dfs.append(self._position_entry(index, versions[lookup]))
        reduce(DataFrame.union, change_dfs).write.parquet(self._rows_folder, "append")
        coalesced_df = reduce(DataFrame.union, version_dfs).coalesce(1)
        coalesced_df.write.parquet(self._positions_folder, "append")
        self._fed = versions

    def fed_lookups(self) -> list[LookupSpec]:
        """Return the lookups whose tables existed when the feed was last synced."""
        return [
            lookup
            for lookup in self._lookups
            if self._fed[lookup] != _UNWRITTEN_VERSION
        ]

    def answers(self, requests: DataFrame, lookups: Sequence[LookupSpec]) -> DataFrame:
        """Stream the table versions of ``lookups`` and the state entries matching each batch's keys.

        Duplicate keys are partially aggregated before the shuffle, so a hot key costs only one row
        per task.
        """
        indices = [self._lookups.index(lookup) for lookup in lookups]
        probe_exprs = [
            self._entry(index, self._lookups[index].key_sql, None) for index in indices
        ]
        probe_exprs += [self._entry(~index, {}, None) for index in indices]
        events = requests.selectExpr(f"inline(array({', '.join(probe_exprs)}))")
        # In a streaming query, current_timestamp() is the start time of the micro-batch.
        events = events.withColumn("asked_at", F.current_timestamp())
        for folder in (self._rows_folder, self._positions_folder):
            feed_stream = runner.read_parquet_stream(
                self._spark, escape_glob_path(folder), self._schema
            )
            events = events.unionByName(feed_stream, allowMissingColumns=True)
        return (
            events.groupBy("number", "key")
            .agg(F.min("known").alias("known"), F.max("asked_at").alias("asked_at"))
            .filter("asked_at >= current_timestamp() AND known IS NOT NULL")
            .drop("asked_at")
        )

    def batch(self, txn: Update, output: DataFrame) -> RequestBatch:
        """Split a micro-batch into its ``request`` rows and the lookup results from ``answers``."""
        txn.hold(output)
        summary = output.groupBy("number").agg(F.count("*"), F.first("known")).collect()
        request_count = sum(count for number, count, _ in summary if number is None)
        state_versions = self._positions(
            [(n, value) for n, _, value in summary if n and n < 0]
        )
        output = output.coalesce(1 + request_count // MIN_ROWS_PER_FILE)
        requests = output.filter("number IS NULL").select("request.*")

        def find_matches(lookup: LookupSpec) -> DataFrame:
            current = txn.position(lookup.table)
            index = self._lookups.index(lookup)
            columns = [f"key.{n}" for n in lookup.key] + [
                f"known.{n}" for n in lookup.values
            ]
            state_df = output.filter(
                f"number = {index} AND known.age = {-current.edition}"
            ).select(columns)
            if (synced := state_versions.get(lookup, _UNWRITTEN_VERSION)) == current:
                return state_df
            changes = lookup.columns_of(txn.changes_since(lookup.table, synced))
            changes = lookup.narrow(changes, requests, request_count)
            # If the edition changed, the changes cover the full table and the state is not needed.
            return (
                state_df.union(changes)
                if synced.edition == current.edition
                else changes
            ).distinct()

        return RequestBatch(requests, request_count, find_matches)


def start(
    name: str,
    requests: DataFrame,
    store: Store,
    lookups: Sequence[LookupSpec],
    apply_batch: Callable[[Update, RequestBatch], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that applies each batch in one transaction, serving ``lookups`` from state.

    The first batch on a store also loads the state, as does the second batch after a job replaces
    a table. A run without an ``interval`` reads only the feed data available at startup, so it
    skips state lookups for tables that did not exist at that point.
    """
    feed = _StateFeed(store.refresh(), f"{store.root}/_feeds/{name}", lookups)
    feed.top_up(store.snapshot(), min_appends=1)

    def process_batch(output: DataFrame) -> None:
        with store.update() as txn:
            if (batch := feed.batch(txn, output)).total:
                apply_batch(txn, batch)
        if interval:
            feed.top_up(store.snapshot(), MAX_UNFED_APPENDS)

    passthrough_df = requests.select(F.struct("*").alias("request"))
    active_lookups = lookups if interval else feed.fed_lookups() or lookups
    combined_df = feed.answers(requests, active_lookups).unionByName(
        passthrough_df, allowMissingColumns=True
    )
    with ExitStack() as stack:
        for key, value in STATE_SETTINGS.items():
            stack.enter_context(using_setting(store.spark, key, value))
        return runner.for_each_batch(
            name, combined_df, store, process_batch, interval, "update"
        )
