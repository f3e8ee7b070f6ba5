"""Helpers for comparing Spark results with DuckDB results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from arrears.definitions import with_shared_relations
from arrears.sources.extracts import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each extract in the directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def query(data_dir: str, statement: str) -> pa.Table:
    return connect(data_dir).sql(statement).to_arrow_table()


def _sort_key(value):
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, float(f"{value:.6e}"))
    return (0, 0) if value is None else (2, value)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles use a relative tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    columns, expected_columns = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert columns == expected_columns, f"{columns} instead of {expected_columns}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_values_equal, row, expected_row)
        ), f"{row} instead of {expected_row}"


def fetch(data_dir: str, statement: str) -> list[tuple]:
    """Run a statement and return its rows. It may reference the shared subqueries of the SQL definitions."""
    return connect(data_dir).sql(with_shared_relations(statement)).fetchall()
