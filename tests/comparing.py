"""Helpers for comparing DataFrames with DuckDB query results over the same tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

Rows = DataFrame | Iterable[Sequence]

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "INTEGER[]": "array<int>",
    "DOUBLE[]": "array<double>",
}


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Execute SQL over the Parquet tables in ``data_dir``, using an isolated in-memory database."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection.execute(sql)


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with exact values first, so that floating-point error rarely affects the order."""
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float | list)
    ]
    return (
        exact_values,
        [float(f"{value:.7g}") for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _is_close(actual: object, expected: object, rel: float, abs_: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, e, rel, abs_) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=abs_)
    return actual == expected


def assert_rows_equal(
    actual: Rows, expected: Rows, rel: float = 1e-9, abs_: float = 1e-9
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    mismatches = [
        (a, e)
        for a, e in zip(actual_rows, expected_rows)
        if a != e and not _is_close(a, e, rel, abs_)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} rows differ, such as\n{mismatches[0][0]} instead of\n{mismatches[0][1]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the SQL result."""
    result = run_sql(sql, data_dir)
    expected_dtypes = [
        (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in result.description
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
    assert_rows_equal(df, result.fetchall())


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory, to detect whether a job modified it."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
