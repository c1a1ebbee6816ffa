"""Helpers for running DuckDB SQL on a data directory and comparing result tables."""

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

from hectagrid.queries.sql import prepend_ctes
from hectagrid.sources.schemas import INPUT_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the input tables in ``data_dir`` and return the result."""
    # Disable spilling so a query that exceeds memory fails rather than writing to the working directory.
    with duckdb.connect(config={"temp_directory": "", "memory_limit": "12GB"}) as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(sql))


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Return the rows of a ``SELECT``, which may reference the library's SQL files as CTEs."""
    return [
        tuple(row.values())
        for row in run_sql(data_dir, prepend_ctes(query)).to_pylist()
    ]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    exact_columns = [
        field.name for field in expected.schema if not pa.types.is_floating(field.type)
    ]
    actual_pdf, expected_pdf = (
        table.to_pandas().sort_values(exact_columns, ignore_index=True)
        for table in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual_pdf[exact_columns], expected_pdf[exact_columns], check_exact=True
    )
    pd.testing.assert_frame_equal(
        actual_pdf, expected_pdf, check_exact=False, rtol=1e-9, atol=1e-6
    )


def assert_close(actual: dict, expected: dict, tolerance: float = 1e-7) -> None:
    """Assert that keys match and values (scalars or tuples) are equal within ``tolerance``."""
    assert actual.keys() == expected.keys()
    for key, value in expected.items():
        assert actual[key] == _approx(value, tolerance), key


def _approx(value, tolerance: float):
    if isinstance(value, tuple):
        return tuple(_approx(item, tolerance) for item in value)
    if isinstance(value, int | float):
        return pytest.approx(value, rel=1e-9, abs=tolerance)
    return value
