"""Look up rows in a store's large tables for a batch of requests.

Intake depends on a function that maps a ``LookupSpec`` to rows. Batch jobs implement it with table
scans, and streaming jobs implement it with keyed state.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from seatwright.operators.joins import prefilter_by_keys
from seatwright.sources.store import Snapshot


@dataclass(frozen=True)
class LookupSpec:
    """Specification of a table lookup, where ``key`` is the join key shared with the requests.

    Attributes:
        values: Non-key columns to return.
        rank: SQL expression that orders the rows for a key, with ties broken by their values.
            Callers can rely only on the first row being returned.
    """

    table: str
    key: tuple[str, ...]
    values: tuple[str, ...] = ()
    rank: str = "0"

    @property
    def key_sql(self) -> dict[str, str]:
        """SQL expression used to match each key column. Tokens may be padded in any table."""
        return {name: "rtrim(token)" if name == "token" else name for name in self.key}

    def columns_of(self, df: DataFrame) -> DataFrame:
        """Select the normalized key columns and the value columns."""
        return df.selectExpr(
            *(f"{sql} AS {name}" for name, sql in self.key_sql.items()), *self.values
        )

    def narrow(
        self, df: DataFrame, requests_df: DataFrame, request_count: int
    ) -> DataFrame:
        """Prefilter ``df`` to the requested keys. A few false positives may remain."""
        return prefilter_by_keys(
            df, requests_df, ", ".join(self.key_sql.values()), request_count
        )


LookupFn = Callable[[LookupSpec], DataFrame]
"""Function returning at least the first row for each requested key, and possibly other rows."""


@dataclass(frozen=True)
class RequestBatch:
    """A batch of ``requests`` with its row count (``total``) and lookup function (``find``)."""

    requests: DataFrame
    total: int
    find: LookupFn


def build_scan_batch(snapshot: Snapshot, requests_df: DataFrame) -> RequestBatch:
    """Build a batch whose lookups scan each table and prefilter it before any shuffle."""
    request_count = requests_df.count()

    def scan_table(spec: LookupSpec) -> DataFrame:
        return spec.narrow(
            spec.columns_of(snapshot.table(spec.table)), requests_df, request_count
        )

    return RequestBatch(requests_df, request_count, scan_table)
