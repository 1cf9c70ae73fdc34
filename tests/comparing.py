"""Helpers for comparing tables regardless of row order, within a floating-point tolerance."""

import math
from collections.abc import Sequence
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from doorpulse.sources.tables import TABLE_SCHEMAS, table_path

Rows = list[dict[str, Any]]


def collect_rows(table: DataFrame | Rows) -> Rows:
    return table.toArrow().to_pylist() if isinstance(table, DataFrame) else table


def index_by_key(table: DataFrame | Rows, *key_cols: str) -> dict[Any, dict[str, Any]]:
    rows = collect_rows(table)
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def run_sql(data_dir: str, sql: str) -> Rows:
    """Run a DuckDB query against the standard tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def is_close(actual: Any, expected: Any, tolerance: float = 1e-9) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            is_close(actual[k], expected[k], tolerance) for k in actual
        )
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | Rows,
    expected: DataFrame | Rows,
    key_cols: Sequence[str],
    tolerance: float = 1e-9,
) -> None:
    actual, expected = index_by_key(actual, *key_cols), index_by_key(
        expected, *key_cols
    )
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        assert row.keys() == expected[key].keys()
        mismatches = {
            c: (v, expected[key][c])
            for c, v in row.items()
            if not is_close(v, expected[key][c], tolerance)
        }
        assert not mismatches, f"row {key} has (actual, expected) {mismatches}"
