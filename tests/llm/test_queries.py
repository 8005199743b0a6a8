"""Test queries that have a SQL equivalent against DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from tallyhouse.expected import build_expected_sql
from tallyhouse.llm.queries import benchmark_leaks, near_duplicates
from tests.support import assert_same_table, data_folder


@pytest.mark.parametrize("query", [benchmark_leaks, near_duplicates])
def test_query_matches_reference_sql(spark, query):
    input_dir = data_folder("sf0.01")
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{input_dir}/{table_name}.parquet").create_view(
                table_name
            )
        assert_same_table(
            query(spark, input_dir), pa.table(conn.sql(build_expected_sql(query)))
        )
