"""Helpers for comparing tables as multisets of rows, ignoring row order."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wirewatch.plans.catalog import TableJob, expected_sql, expand_subqueries

Table = DataFrame | pa.Table | Iterable[dict]


def to_dicts(table: Table) -> list[dict]:
    """Return a table's rows as dicts, with timestamps normalized to UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    rows = table.to_pylist() if isinstance(table, pa.Table) else table
    return [{name: _to_utc(value) for name, value in row.items()} for row in rows]


def to_sorted_tuples(table: Table, *columns: str) -> list[tuple]:
    """Return rows as a sorted list of tuples of the given columns (all columns by default)."""
    tuples = (tuple(row[name] for name in columns or row) for row in to_dicts(table))
    return sorted(tuples, key=_sort_key)


def assert_same_rows(actual: Table, expected: Table, tolerance: float = 1e-9) -> None:
    """Assert that two tables contain the same rows, including duplicates, in any order."""
    actual, expected = to_dicts(actual), to_dicts(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    assert set(actual[0]) == set(expected[0])
    # Sort by floating-point columns last so rounding errors cannot misalign rows.
    columns = sorted(
        actual[0], key=lambda name: any(type(r[name]) is float for r in actual)
    )
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual, *columns), to_sorted_tuples(expected, *columns)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{columns}:\n{actual_row} is not\n{expected_row}"


def assert_same_types(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and types match, ignoring timestamp units and time zones."""
    assert _column_types(actual) == _column_types(expected)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path if path.is_file() else path / "*.parquet"
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(expand_subqueries(sql)).to_arrow_table()


def assert_matches_sql(result: DataFrame, job: TableJob, data_dir: str) -> None:
    """Assert that a job's result matches the schema and rows of its reference SQL query."""
    actual = result.toArrow()
    expected = run_sql(expected_sql(job), data_dir)
    assert_same_types(actual, expected)
    assert_same_rows(actual, expected)


def _column_types(table: pa.Table) -> dict[str, str]:
    def format_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list of {format_type(dtype.value_type)}"
        return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)

    return {field.name: format_type(field.type) for field in table.schema}


def _to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 7))
    return (1, value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
