"""Tests that every query expressible in SQL matches its DuckDB reference SQL on edge-case data."""

from importlib import import_module

import pytest

from goalmart.streaming.queries import stream_ingest_events
from goalmart.streaming.queries_sql import EVENTS_IN_VALID_FILES
from tests.comparing import (
    assert_matches_sql,
    compare_queries_concurrently,
    get_selected_query_names,
)


def _iter_queries_with_sql():
    for package in ("plans", "quality", "analytics", "monitoring", "streaming"):
        sql_by_name = vars(import_module(f"goalmart.{package}.queries_sql"))
        for name, query in vars(import_module(f"goalmart.{package}.queries")).items():
            if name.islower() and callable(query) and name.upper() in sql_by_name:
                yield name, (query, sql_by_name[name.upper()])


QUERIES_WITH_SQL = dict(_iter_queries_with_sql())


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_tables):
    return compare_queries_concurrently(
        spark,
        awkward_tables,
        {name: QUERIES_WITH_SQL[name] for name in get_selected_query_names(request)},
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_stream_ingests_only_events_from_valid_files(spark, awkward_tables):
    events_df = stream_ingest_events(spark, awkward_tables)
    assert_matches_sql(
        events_df.drop("_ingestion_timestamp"), EVENTS_IN_VALID_FILES, awkward_tables
    )
    recent_utc_filter = "timestamp(_ingestion_timestamp) > now() - INTERVAL 1 HOUR AND endswith(_ingestion_timestamp, '+00:00')"
    assert events_df.where(recent_utc_filter).count() == events_df.count()
