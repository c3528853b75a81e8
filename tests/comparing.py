"""Helpers for comparing Spark results against reference SQL queries run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from playerworth.queries.plain_sql import load_plain_sql


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(load_plain_sql(query_name)).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing for floating-point error."""
    assert _describe_schema(actual) == _describe_schema(expected)
    assert actual.num_rows == expected.num_rows
    exact_cols = [
        field.name for field in actual.schema if not _is_float_or_list_type(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_cols]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        pairs = {name: (actual_row[name], expected_row[name]) for name in actual_row}
        mismatches = {
            name: pair
            for name, pair in pairs.items()
            if not _is_close(*pair, tolerance)
        }
        assert (
            not mismatches
        ), f"in row {[actual_row[name] for name in exact_cols[:3]]}: {mismatches}"


def _describe_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list of {field.type.value_type}"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def _is_float_or_list_type(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(data_type) or pa.types.is_list(data_type)


def _is_close(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    return False
