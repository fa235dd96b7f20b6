"""Helpers for comparing a DataFrame with expected rows, given directly or as DuckDB SQL."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq


def collect_rows(frame):
    """Collect the rows as dictionaries with timezone-aware timestamps."""
    return frame.toArrow().to_pylist()


def tuples(frame, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    row_tuples = (
        tuple(row.values()) for row in collect_rows(frame.select(*columns or "*"))
    )
    return sorted(row_tuples, key=_null_safe_sort_key)


def rows_written(folder):
    """Count the rows in all Parquet part files under a folder, including unreferenced files."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("part-*.parquet")
    )


def connect(folder):
    """Open an isolated in-memory DuckDB database with a view for each table in the folder."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def run_sql(folder, statement):
    with connect(folder) as connection:
        return connection.sql(statement).to_arrow_table().to_pylist()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match, ignoring row order. Column names and order must match."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        for column, value in expected_row.items():
            if isinstance(value, float) and actual_row[column] is not None:
                is_equal = math.isclose(
                    actual_row[column], value, rel_tol=tolerance, abs_tol=tolerance
                )
            else:
                is_equal = actual_row[column] == value
            assert is_equal, f"{column} differs: {actual_row} is not {expected_row}"


def _null_safe_sort_key(values):
    return [(value is None, value) for value in values]


def _row_sort_key(row):
    non_float_values = [
        None if isinstance(value, float) else value for value in row.values()
    ]
    return _null_safe_sort_key([*non_float_values, *row.values()])
