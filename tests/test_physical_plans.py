"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from goalmart.analytics import queries as analytics
from goalmart.catalog import MUNICIPAL_SCORECARD, SILVER
from goalmart.literacy import MUNICIPAL_RESULTS
from goalmart.monitoring import queries as monitoring
from goalmart.operators.cleaning import typed_rows
from goalmart.plans import queries as plans
from goalmart.plans.revisions import RESULT_COLUMNS
from goalmart.quality import queries as quality
from goalmart.sources.dataset import Dataset
from goalmart.sources.deliveries import delivered_records
from tests.samples import get_parquet_mtimes, session_settings

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_LIMIT = 8000


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield explain


@pytest.mark.parametrize(
    "query",
    [
        plans.silver_indicators,
        analytics.results_extract,
        analytics.goal_2030_projection,
        quality.quality_suite,
        quality.check_consistency,
        quality.table_scorecard,
        quality.cast_loss_report,
    ],
)
def test_generated_code_stays_below_jit_limit(spark, small_tables, plan_of, query):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(query(spark, small_tables), "codegen")
    )
    assert max(map(int, method_sizes)) < JIT_LIMIT


def test_generated_code_for_delivery_casts_stays_below_jit_limit(
    spark, small_tables, plan_of
):
    records_df = delivered_records(
        Dataset(spark, small_tables).deliveries(), RESULT_COLUMNS
    ).drop("_extra")
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        plan_of(typed_rows(records_df, MUNICIPAL_RESULTS), "codegen"),
    )
    assert max(map(int, method_sizes)) < JIT_LIMIT


def test_asof_join_plan_has_no_join_or_single_partition_exchange(
    spark, small_tables, plan_of
):
    plan = plan_of(analytics.measurement_vs_target_asof(spark, small_tables), "simple")
    assert "Join" not in plan and "SinglePartition" not in plan


def test_event_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_tables, plan_of
):
    plan = plan_of(analytics.approx_rate_quartiles(spark, small_tables))
    assert re.search(
        r"PushedFilters: .*EqualTo\(event_type,nova_medicao_desempenho\)", plan
    )
    assert "_source_file" not in plan and "renda_per_capita" not in plan


def test_key_checks_read_only_key_columns(spark, small_tables, plan_of):
    read_schemas = set(
        re.findall(
            r"ReadSchema: (.*)", plan_of(quality.key_overlap(spark, small_tables))
        )
    )
    assert read_schemas == {"struct<id_municipio:string>", "struct<sigla_uf:string>"}


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (quality.table_scorecard, 5),
        (quality.source_profile, 6),
        (monitoring.layer_health, 1),
    ],
)
def test_reports_scan_each_table_once_without_joins(
    spark, small_tables, plan_of, query, tables
):
    plan = plan_of(query(spark, small_tables))
    assert plan.count("ReadSchema") == tables
    assert "Join" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, small_tables, plan_of):
    plan = plan_of(analytics.largest_shortfalls(spark, small_tables), "simple")
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_year_filter_prunes_partitions(spark, lake, plan_of):
    lake.replace(
        MUNICIPAL_SCORECARD,
        spark.range(2023, 2026).selectExpr("string(id) AS id_municipio", "id AS ano"),
    )
    assert re.search(
        r"PartitionFilters: .*= 2024",
        plan_of(lake.read(MUNICIPAL_SCORECARD).where("ano = 2024")),
    )


@pytest.mark.parametrize(
    "table", [SILVER[MUNICIPAL_RESULTS.name], MUNICIPAL_SCORECARD], ids=str
)
def test_large_tables_write_one_file_per_task_in_each_year_partition(
    spark, lake, table
):
    df = spark.range(0, 60, 1, 3).selectExpr(
        "string(id) AS id_municipio", "2023 + id % 2 AS ano"
    )
    assert sorted(lake.replace(table, df).collect()) == sorted(df.collect())
    assert [len(get_parquet_mtimes(folder)) for folder in lake.folders(table)] == [3, 3]
