"""Compare a DataFrame with the result of a report's SQL statement."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyward.sources.schemas import SCHEMAS
from tallyward.statements import load_sql

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_named_sql(name: str, data_dir: str) -> pa.Table:
    """Load the SQL statement ``name`` and run it in DuckDB."""
    return run_sql(load_sql(name), data_dir)


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so floating-point error doesn't affect row order."""
    exact_key = [
        (0, 0) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return exact_key, [
        value if isinstance(value, float) else -math.inf for value in row
    ]


def rows_of(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first, with timestamps as naive UTC datetimes."""
    table = _to_arrow(table)
    column_values = [
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in table[name].to_pylist()
        ]
        for name in columns or table.column_names
    ]
    return sorted(zip(*column_values), key=_row_sort_key)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_").split("[")[0])
        for field in table.schema
    ]


def _cells_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return left == right


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    for actual_row, expected_row in zip(rows_of(actual), rows_of(expected)):
        mismatches = {
            name: pair
            for name, *pair in zip(actual.column_names, actual_row, expected_row)
            if not _cells_equal(*pair)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"
    assert actual.num_rows == expected.num_rows
