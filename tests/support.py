"""Helpers for building input rows, injecting job failures and comparing results."""

import itertools
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import create_local_df
from tallyhouse.sources.schemas import (
    INPUT_SCHEMAS,
    LINE_KEY,
    LOAD_ID,
    RAW_COLUMNS,
    ROW_ID,
    SALES_RAW_SCHEMA,
)
from tallyhouse.storage.table import Table


def data_folder(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def make_raw_row(
    key: str, day: str = "2024-03-11", load: int = 1, **fields: str | None
) -> dict:
    """Build a raw sales row for the given load. Unspecified fields are null."""
    row = {
        LINE_KEY: key,
        "date": day,
        LOAD_ID: f"{1_700_000_000 + load}.000000",
        ROW_ID: f"{key}/{load}",
        **fields,
    }
    return {column: row.get(column) for column in RAW_COLUMNS}


def make_raw_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from the rows using the raw sales schema."""
    return create_local_df(spark, [row.values() for row in rows], SALES_RAW_SCHEMA)


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def stopped_at_commit(table_name: str, number: int = 1) -> Iterator[None]:
    """Fail just before the n-th commit to a table, after its files are written, and expect the block to raise."""
    original_commit = Table.commit
    commit_counter = itertools.count(1)

    def commit_or_fail(table: Table, *args):
        if table.path.endswith(f"/{table_name}") and next(commit_counter) == number:
            raise InterruptedError("stopped by the test")
        return original_commit(table, *args)

    expected_failure = pytest.raises(
        (InterruptedError, StreamingQueryException), match="stopped by the test"
    )
    with patch.object(Table, "commit", commit_or_fail), expected_failure:
        yield


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return pa.table(connection.sql(statement))


def collect_sorted(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by their non-float values. Timestamps are returned as naive UTC datetimes."""
    table = _as_arrow(data)
    values = (
        map(_normalize_value, table[name].to_pylist())
        for name in columns or table.column_names
    )
    return sorted(
        zip(*values),
        key=lambda row: [
            _sort_key(value) for value in row if not isinstance(value, float)
        ],
    )


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert _column_types(actual) == _column_types(expected), set(
        _column_types(actual)
    ) ^ set(_column_types(expected))
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for left, right in zip(collect_sorted(actual), collect_sorted(expected)):
        assert left == right or all(
            map(_values_equal, left, right)
        ), f"{left} is not {right}"


def _as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _normalize_value(value: object) -> object:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(value: object) -> tuple:
    return (value is None, type(value).__name__, 0 if value is None else value)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
    return left == right


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_").partition("[")[0])
        for field in table.schema
    ]
