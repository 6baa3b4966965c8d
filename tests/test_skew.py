"""Tests for salted and range-partitioned queries on tables skewed by a hot municipality key and duplicate rows."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from goalmart.literacy import MEASUREMENT, TARGET_UPDATE
from tests.comparing import compare_queries_concurrently, get_selected_query_names
from tests.samples import session_settings
from tests.test_statements import QUERIES_WITH_SQL

SKEW_SENSITIVE_QUERIES = (
    "silver_consolidated_municipal",
    "quarantined_rows",
    "results_upsert",
    "check_derived_column",
    "target_history",
    "measurement_vs_target_asof",
    "event_lateness",
    "municipal_ranking",
    "stream_target_alerts",
)
SKEW_ROW_COUNT = 2500


def _add_skewed_rows(
    rows: list[dict], unique_column: str, hot_values: dict, duplicate_values: dict
) -> list[dict]:
    """Return `rows` plus many distinct rows with `hot_values` and many exact duplicates with `duplicate_values`."""
    distinct_rows = [
        rows[i % len(rows)] | hot_values | {unique_column: str(i)}
        for i in range(SKEW_ROW_COUNT)
    ]
    return [*rows, *distinct_rows, *[rows[0] | duplicate_values] * SKEW_ROW_COUNT]


@pytest.fixture(scope="module")
def skewed_tables(small_tables, tmp_path_factory) -> str:
    # Synthetic skew: each of the two hot keys has distinct rows on one side of the join and duplicates on the other.
    first_key, second_key = (
        {"id_municipio": name, "ano": "2025", "rede": "3"}
        for name in ("FIRST", "SECOND")
    )
    skew_specs = {
        "indicador_municipio": ("media_portugues", first_key, second_key),
        "meta_municipio": ("percentual_participacao", second_key, first_key),
        "streaming_eventos": (
            "event_id",
            {
                "id_municipio": "FIRST",
                "event_timestamp": "2025-12-01T00:00:00Z",
                "event_type": MEASUREMENT,
            },
            {"id_municipio": "FIRST", "event_type": TARGET_UPDATE},
        ),
    }
    folder = tmp_path_factory.mktemp("skewed")
    for path in Path(small_tables).glob("*.parquet"):
        table = pq.read_table(path)
        if path.stem in skew_specs:
            table = pa.Table.from_pylist(
                _add_skewed_rows(table.to_pylist(), *skew_specs[path.stem]),
                table.schema,
            )
        pq.write_table(table, folder / path.name)
    return str(folder)


@pytest.fixture(scope="module")
def comparisons(request, spark, skewed_tables):
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, large_input_conf):
        return compare_queries_concurrently(
            spark,
            skewed_tables,
            {
                name: QUERIES_WITH_SQL[name]
                for name in get_selected_query_names(request)
            },
        )


@pytest.mark.parametrize("name", SKEW_SENSITIVE_QUERIES)
def test_query_matches_reference_sql_on_skewed_data(comparisons, name):
    comparisons[name].result()
