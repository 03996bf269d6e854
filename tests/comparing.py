"""Helpers for comparing Spark results with DuckDB results or with expected rows defined in a test."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ticklake.plans import statements
from ticklake.sources.tables import EXPORT_SCHEMAS


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the export."""
    connection = duckdb.connect()
    for name in EXPORT_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(name)
    return connection


def run_reference_sql(query_name: str, data_dir: str | Path) -> pa.Table:
    """Run the named query's reference SQL in DuckDB and return the result."""
    return connect_duckdb(data_dir).sql(statements.sql(query_name)).to_arrow_table()


def query_with_shared_sql(select_sql: str, data_dir: str | Path) -> list[tuple]:
    """Run a statement with the shared SQL definitions prepended and return its rows."""
    return (
        connect_duckdb(data_dir)
        .sql(statements.prepend_shared_sql(select_sql))
        .fetchall()
    )


def to_sorted_rows(
    table: DataFrame | pa.Table, column_names: Sequence[str] | None = None
) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps converted to naive UTC datetimes."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        _strip_timezone(table[name]).to_pylist()
        for name in column_names or table.column_names
    ]
    return sort_rows(zip(*columns))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values first, so that rounding errors cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is None, str(value))
            for value in row
            if value is not None and not isinstance(value, float)
        ]
        return exact_values, [
            f"{value:.8e}" if isinstance(value, float) else str(value) for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    _assert_equal(to_sorted_rows(actual), sort_rows(expected), actual.columns)


def assert_matches_table(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, order and types match, and that rows match within floating-point tolerance."""
    actual_table = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [
        (name, _strip_timezone(actual_table[name]).type)
        for name in actual_table.column_names
    ] == [
        (name, _strip_timezone(expected[name]).type) for name in expected.column_names
    ]
    _assert_equal(
        to_sorted_rows(actual_table),
        to_sorted_rows(expected),
        actual_table.column_names,
    )


def _assert_equal(
    actual: list[tuple], expected: list[tuple], column_names: Sequence[str]
) -> None:
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not all(map(_is_close, left, right))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows of {column_names} differ, first {mismatches[0][0]} from {mismatches[0][1]}"
    assert len(actual) == len(expected)


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-13) or (
            math.isnan(one) and math.isnan(other)
        )
    if isinstance(other, datetime):
        other = other.replace(tzinfo=None)
    return one == other


def _strip_timezone(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    )
