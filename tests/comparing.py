"""Helpers for comparing Spark results with DuckDB reference results."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

_SPARK_TYPES = {"VARCHAR": "string"}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with one view per Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, with timestamps converted to naive UTC."""

    def normalize_timestamp(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return sort_rows([tuple(map(normalize_timestamp, row)) for row in df.collect()])


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort by the non-float columns first, so that floating-point error cannot change the order."""

    def sort_key(row: tuple):
        exact_values = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return exact_values, [
            float(f"{value:.9g}") for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:3]} against {expected_rows[:3]}"
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True)
        if len(actual_row) != len(expected_row)
        or not all(map(_values_match, actual_row, expected_row))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, as (found, expected): {mismatches[:3]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB result of `sql`."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_rows(df, expected.fetchall())


def compare_queries_concurrently(
    spark: SparkSession,
    data_dir: str,
    queries_with_sql: Mapping[
        str, tuple[Callable[[SparkSession, str], DataFrame], str]
    ],
) -> dict[str, Future]:
    """Compare each query with its reference SQL in a thread pool, since one small query leaves most cores idle."""

    def compare(name: str) -> None:
        query, sql = queries_with_sql[name]
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(compare, name) for name in queries_with_sql}


def get_selected_query_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the `name` parameter of each selected test in the module that uses the requesting fixture."""
    dependent_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    return [
        test.callspec.params["name"]
        for test in dependent_tests
        if test.module is request.module
    ]
