"""Helpers for comparing DataFrames with other DataFrames, tuples and DuckDB query results."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file in ``data_dir`` as a view named after the file."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return list(map(_normalize_value, value))
    return value


def _sort_key(value):
    if isinstance(value, tuple | list):
        return True, [_sort_key(item) for item in value]
    return value is not None, round(value, 6) if isinstance(value, float) else value


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, selecting only ``columns`` if given."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    table = table.select(columns) if columns else table
    return sorted(map(_normalize_value, table.to_pylist()), key=_sort_key)


def _normalize_type(data_type: pa.DataType):
    """Strip nullability and time zone from a type, since these can differ between engines."""
    if pa.types.is_struct(data_type):
        return [(field.name, _normalize_type(field.type)) for field in data_type]
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    schemas = [_normalize_type(pa.struct(table.schema)) for table in (actual, expected)]
    assert schemas[0] == schemas[1], schemas
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame matches a DuckDB query over the tables in ``data_dir``."""
    assert_tables_equal(actual, run_duckdb_query(data_dir, sql))
