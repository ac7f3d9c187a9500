"""Helpers for comparing Spark results with DuckDB results."""

from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from hushgate.sources.schemas import TABLE_SCHEMAS
from hushgate.specification import expand_sql_template


def run_sql(query: str, data_dir: str, tables=tuple(TABLE_SCHEMAS)) -> pa.Table:
    """Run a fully expanded SQL query in DuckDB against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for table in tables:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def query_rows(query: str, data_dir: str) -> list[tuple]:
    """Run a query that may reference the specification's shared tables and return its rows."""
    return to_tuples(run_sql(expand_sql_template(query), data_dir))


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect all rows as a list of tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(table: pa.Table | DataFrame) -> Counter:
    """Collect all rows as a multiset, ignoring order but preserving duplicates."""
    return Counter(to_tuples(table))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing doubles with a relative tolerance of 1e-9."""

    def normalize_schema(table: pa.Table) -> list[tuple]:
        return [
            (field.name, str(field.type).partition("[")[0].removeprefix("large_"))
            for field in table.schema
        ]

    assert normalize_schema(actual) == normalize_schema(expected)
    float_columns = [
        name for name, dtype in normalize_schema(actual) if dtype == "double"
    ]
    actual_values, expected_values = to_multiset(
        actual.drop_columns(float_columns)
    ), to_multiset(expected.drop_columns(float_columns))
    assert (
        actual_values == expected_values
    ), f"unexpected {list(actual_values - expected_values)[:3]}, missing {list(expected_values - actual_values)[:3]}"
    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in float_columns
    ]
    for name in float_columns:
        actual_values, expected_values = (
            table.sort_by(sort_keys)[name].to_pylist() for table in (actual, expected)
        )
        assert actual_values == [
            None if value is None else pytest.approx(value, 1e-9)
            for value in expected_values
        ]
