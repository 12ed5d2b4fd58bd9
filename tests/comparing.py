"""Helpers for building small test inputs and comparing Spark results with expected results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def create_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema, using Arrow so that reading it starts no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for every table in the ``source`` directory."""
    connection = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values, nulls first, using floats only to break ties."""

    def sort_key(row: tuple) -> list:
        exact_key = [
            (
                value is not None,
                0 if value is None or isinstance(value, float) else value,
            )
            for value in row
        ]
        return exact_key + [(True, value) for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    for left, right in zip(sort_rows(actual), sort_rows(expected)):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, source: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of ``sql`` in DuckDB, ignoring row order."""
    expected = connect_duckdb(source).sql(sql)
    types = [
        DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert actual_df.dtypes == list(
        zip(expected.columns, types)
    ), f"got {actual_df.dtypes}, expected {types}"
    assert_same_rows(rows_of(actual_df), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan. Unlike ``explain``, this is thread-safe."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def execute_and_get_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df)
