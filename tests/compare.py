"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import csv
import io
import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from roadledger.schemas import INPUT_TABLES


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection and load each input table found in `data_dir`."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return (value - value.utcoffset()).replace(tzinfo=None)
    return value


def _row_sort_key(row: tuple) -> tuple[str, str]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), repr(
        [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    )


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def collect_sorted_rows(result: DataFrame | Iterable) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    rows = result.toArrow().to_pylist() if isinstance(result, DataFrame) else result
    return sorted(map(_normalize_value, rows), key=_row_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        result = connection.execute(sql)
        expected_columns = [column[0] for column in result.description]
        expected_rows = result.fetchall()
    assert (
        actual_df.columns == expected_columns
    ), f"got columns {actual_df.columns}, expected {expected_columns}"
    assert_same_rows(actual_df, expected_rows)


def read_csv_text(folder: Path) -> str:
    """Return the contents of a folder's CSV files, concatenated in filename order."""
    return "".join(file.read_bytes().decode() for file in sorted(folder.glob("*.csv")))


def read_csv_rows(folder: Path) -> list[dict[str, str]]:
    """Return the rows of a folder's CSV files, parsed with Python's `csv.DictReader`."""
    buffers = (
        io.StringIO(file.read_bytes().decode(), newline="")
        for file in sorted(folder.glob("*.csv"))
    )
    return [row for buffer in buffers for row in csv.DictReader(buffer)]
