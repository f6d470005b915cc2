"""Helpers for comparing a job's output with the result of a DuckDB reference query."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from tillhouse.sources.tables import SCHEMAS, table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in (*exact_cols, *float_cols)]
    actual, expected = actual.cast(expected.schema).sort_by(
        sort_keys
    ), expected.sort_by(sort_keys)
    if not actual.select(exact_cols).equals(expected.select(exact_cols)):
        for actual_row, expected_row in zip(
            *(table.select(exact_cols).to_pylist() for table in (actual, expected))
        ):
            assert actual_row == expected_row
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-8, 1e-10, err_msg=name
        )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return (name, type) pairs, treating all timezone-aware timestamps as the same type."""
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else str(field.type))
        for field in table.schema
    ]
