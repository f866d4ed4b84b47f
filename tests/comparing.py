"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "shard_readings",
    "sensor_messages",
    "export_lines",
    "run_records",
    "result_files",
    "experiment_configs",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point rounding."""
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema):
        assert pa.types.is_nested(left.type) or left.type == right.type, (left, right)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for field in actual.schema:
        mismatches = np.flatnonzero(
            ~_match_mask(actual[field.name], expected[field.name])
        )[:3]
        assert (
            actual.take(mismatches).to_pylist() == expected.take(mismatches).to_pylist()
        )


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-nested columns, with floats last so that rounding cannot reorder rows."""
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _match_mask(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_floating(actual.type):
        tolerance = 2e-7 if actual.type == pa.float32() else 1e-9
        x, y = actual.to_numpy(), expected.to_numpy()
        is_close = np.abs(x - y) <= np.maximum(tolerance * np.abs(y), 1e-9)
        return is_close | (actual.is_null().to_numpy() & expected.is_null().to_numpy())
    if actual.equals(expected):
        return np.ones(len(actual), bool)
    return np.array(
        [x == y for x, y in zip(actual.to_pylist(), expected.to_pylist())], bool
    )
