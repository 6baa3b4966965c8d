"""Tests for the Bronze, Silver and Gold layers and the daily pipeline, with a focus on failure handling."""

from pathlib import Path

import pytest

from goalmart import catalog
from goalmart.errors import JobError, MissingTableError, QualityGateError
from goalmart.literacy import (
    MUNICIPAL_RESULTS,
    MUNICIPAL_TARGETS,
    MUNICIPALITIES,
    RATE,
    STATE_RESULTS,
    STATE_TARGETS,
    STATES,
)
from goalmart.operators.lineage import LINEAGE_COLUMNS
from goalmart.plans import marts, silver
from goalmart.plans.bronze import run_bronze
from goalmart.plans.daily import run_daily, run_summary
from goalmart.plans.gold import rebuild_year, run_gold
from goalmart.plans.queries_sql import GOLD_ENTITY_SCORECARD
from goalmart.quality import acceptance, rules
from goalmart.sources.dataset import Dataset
from tests.comparing import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.samples import (
    make_bronze_dfs,
    make_clean_df,
    get_parquet_mtimes,
    result,
    target,
    make_valid_sources,
    write_csv_sources,
)


@pytest.fixture
def states(spark):
    """Five states whose hand-calculated 2024 target gaps cover all five performance classes."""
    rates = {
        ("CE", 2024): (78.36, 85.35, 85.31),
        ("GO", 2024): (83.66, 72.73, 72.74),
        ("SC", 2024): (59.29, 62.87, 62.02),
        ("AC", 2024): (55.5, 48.16, 51.38),
        ("RS", 2024): (45.63, 44.23, 44.67),
        ("RS", 2023): (63.18, 63.55, 63.43),
    }
    results = [
        result(*key, rate, network)
        for key in rates
        for rate, network in zip(rates[key], (2, 3, 5), strict=True)
    ]
    targets = [
        target(state, 2024, value)
        for state, value in {"CE": 80, "GO": 68.9, "SC": 64.5, "RS": 66.2}.items()
    ]
    return silver.consolidate(
        make_clean_df(spark, STATE_RESULTS, results),
        make_clean_df(spark, STATE_TARGETS, targets),
        STATES,
    )


def test_target_vs_actual_matches_expected_values(states):
    columns = (
        "sigla_uf",
        "ano",
        "diferenca_meta",
        "pct_atingimento_meta",
        "classificacao",
    )
    assert_rows(
        marts.target_vs_actual(states).select(*columns),
        [
            ("CE", 2024, 3.01, 103.8, "Na meta"),
            ("GO", 2024, 7.48, 110.9, "Acima da meta"),
            ("SC", 2024, -3.11, 95.2, "Abaixo da meta"),
            ("AC", 2024, None, None, "Sem meta definida"),
            ("RS", 2024, -21.36, 67.7, "Muito abaixo da meta"),
            ("RS", 2023, None, None, "Sem meta definida"),
        ],
    )


def test_state_ranking_matches_expected_values(states):
    columns = (
        "posicao_ranking",
        "sigla_uf",
        "distancia_meta_2030",
        "bateu_meta_2030",
        "bateu_meta_2024",
    )
    assert_rows(
        marts.state_ranking(states).select(*columns),
        [
            (1, "CE", -3.01, True, True),
            (2, "GO", 3.62, False, True),
            (3, "SC", 18.61, False, False),
            (4, "AC", 28.32, False, False),
            (5, "RS", 35.16, False, False),
        ],
    )
    assert marts.state_ranking(states, year=2023).columns[-1] == "ano_referencia"


def test_evolution_is_stored_by_descending_change_with_a_column_per_year(states, lake):
    stored_rows = lake.replace(
        catalog.STATE_EVOLUTION, marts.state_evolution(states)
    ).collect()
    assert [name for name in stored_rows[0].asDict() if name.startswith("taxa_")] == [
        "taxa_2023",
        "taxa_2024",
    ]
    changes = [(row.sigla_uf, *row[-3:]) for row in stored_rows]
    assert changes[:2] == [
        ("RS", -18.54, -29.3, "Piorou"),
        ("AC", None, None, "Estável"),
    ]


def test_scorecard_from_consolidated_table_matches_reference_sql(spark, awkward_tables):
    dataset = Dataset(spark, awkward_tables)
    joined_df = silver.consolidate(
        dataset.clean(MUNICIPAL_RESULTS),
        dataset.clean(MUNICIPAL_TARGETS),
        MUNICIPALITIES,
    )
    assert_matches_sql(
        marts.municipal_scorecard(joined_df), GOLD_ENTITY_SCORECARD, awkward_tables
    )


def test_daily_run_reconciles_row_counts_and_is_idempotent(lake, tmp_path):
    sources = make_valid_sources()
    sources["indicador_municipio"] += [
        result("001", "2024.0", 60),
        result("NA", 2024, 1),
    ]
    source_dir = write_csv_sources(tmp_path / "csv", sources)
    summary = collect_sorted_rows(run_summary(run_daily(lake, source_dir)))
    assert len(summary) == 17
    assert {
        ("bronze", "indicador_municipio", 5, None, 1),
        ("silver", "indicador_municipio", 3, 2, None),
    } < set(summary)
    assert collect_sorted_rows(run_summary(run_daily(lake, source_dir))) == summary

    bronze_df = lake.read(catalog.BRONZE["indicador_municipio"])
    assert {dtype for _, dtype in bronze_df.dtypes} == {"string"}
    lineage_rows = bronze_df.select(*LINEAGE_COLUMNS).distinct().collect()
    assert [row[1:] for row in lineage_rows] == [("indicador_municipio.csv", "1.0.0")]
    assert {Path(path).name for path in lake.folders(catalog.MUNICIPAL_SCORECARD)} == {
        "ano=2023",
        "ano=2024",
    }
    checks_df = rules.check_gold_invariants(
        {table: lake.read(table) for table in catalog.GOLD.values()}
    )
    assert [check.check_name for check in checks_df.collect() if not check.passed] == [
        "ranking_size"
    ]

    silver_mtimes = get_parquet_mtimes(f"{lake.root}/silver")
    assert list(run_daily(lake, first="gold")) == ["gold", "quality"]
    assert get_parquet_mtimes(f"{lake.root}/silver") == silver_mtimes


def test_invalid_sources_preserve_previous_load_and_fail_the_run(lake, tmp_path):
    run_bronze(lake, write_csv_sources(tmp_path / "good", make_valid_sources()))
    source_dir = write_csv_sources(
        tmp_path / "bad", {"meta_brasil": [], "indicador_uf": [result("CC", 2024, 1)]}
    )
    # Synthetic sources: one with a record that has more fields than the header, and one empty file.
    Path(source_dir, STATE_TARGETS.csv_name).write_text(
        "ano,sigla_uf\n2024,AA,surplus\n"
    )
    Path(source_dir, MUNICIPAL_TARGETS.csv_name).touch()
    expected_failures = [
        (name, None, "erro")
        for name in ("indicador_municipio", "meta_municipio", "meta_uf")
    ]
    manifest_df = run_bronze(lake, source_dir).select("fonte", "registros", "status")
    assert_rows(
        manifest_df,
        [("indicador_uf", 1, "ok"), ("meta_brasil", 0, "ok"), *expected_failures],
    )
    assert lake.read(catalog.BRONZE["meta_uf"]).count() == 2

    with pytest.raises(JobError, match="meta_uf"):
        run_daily(lake, source_dir)
    assert not any(map(lake.exists, catalog.SILVER.values()))


def test_unclosed_quote_in_last_column_preserves_previous_load(lake, tmp_path):
    source_dir = write_csv_sources(tmp_path / "csv", make_valid_sources())
    run_bronze(lake, source_dir, [STATE_TARGETS])
    Path(source_dir, STATE_TARGETS.csv_name).write_text(
        'ano,sigla_uf\n2024,"made up\n' + "2024,AA\n" * 1000
    )
    assert_rows(
        run_bronze(lake, source_dir, [STATE_TARGETS]).select("registros", "status"),
        [(None, "erro")],
    )
    assert lake.read(catalog.BRONZE["meta_uf"]).count() == 2


def test_silver_reads_each_bronze_row_at_most_twice(spark, lake):
    sources = make_valid_sources()
    rows_read = spark.sparkContext.accumulator(0)
    sources["indicador_municipio"] += [
        result("001", "2024.0", 60),
        result(None, 2024, 1),
    ]
    bronze_dfs = make_bronze_dfs(spark, sources)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = bronze_dfs["indicador_municipio"]
    silver.publish_with_quarantine(
        lake, bronze_dfs | {"indicador_municipio": df.mapInArrow(count_rows, df.schema)}
    )
    assert 0 < rows_read.value <= 2 * len(sources["indicador_municipio"])
    assert_rows(
        lake.read(catalog.QUARANTINE["indicador_municipio"]).select("reason"),
        [("duplicate",), ("null_key",)],
    )


def test_each_acceptance_check_detects_its_defect(lake, tmp_path):
    def get_failed_checks() -> set[tuple]:
        return {
            check[:4]
            for check in acceptance.layer_acceptance(lake).collect()
            if not check.passed
        }

    run_daily(
        lake, write_csv_sources(tmp_path / "csv", make_valid_sources()), last="gold"
    )
    baseline_failures = get_failed_checks()
    assert {check for _, _, check, _ in baseline_failures} == {"volume"}
    defects = {
        catalog.BRONZE["meta_brasil"]: lambda df: df.limit(0),
        catalog.BRONZE["meta_uf"]: lambda df: df.withColumn(
            "_source_file", df.sigla_uf
        ),
        catalog.SILVER["meta_uf"]: lambda df: df.withColumn(
            "_source_file", df.sigla_uf
        ),
        catalog.SILVER["uf_consolidado"]: lambda df: df.withColumn("ano", df.ano * 0),
        catalog.SILVER["indicador_uf"]: lambda df: df.drop(RATE),
        catalog.MUNICIPAL_SCORECARD: lambda df: df.withColumns(
            {RATE: -df[RATE], "classificacao": df[0]}
        ),
    }
    for table, inject_defect in defects.items():
        lake.replace(table, inject_defect(lake.read(table)))
    mtimes_before = get_parquet_mtimes(lake.root)
    assert get_failed_checks() - baseline_failures == {
        ("bronze", "meta_brasil", "volume", 1),
        ("bronze", "meta_uf", "lineage", 2),
        ("silver", "meta_uf", "columns", 1),
        ("silver", "uf_consolidado", "years", 3),
        ("silver", "uf_consolidado", "key", 1),
        ("silver", "indicador_uf", "columns", 1),
        ("silver", "indicador_uf", "rate", 1),
        ("gold", "indicador_municipio", "rate", 3),
        ("gold", "indicador_municipio", "classes", 3),
    }
    assert get_parquet_mtimes(lake.root) == mtimes_before


def test_failed_quality_gate_leaves_existing_silver_unchanged(spark, lake):
    sources = make_valid_sources()
    sources["meta_uf"].append(target("AA", 2024, 61))
    gate_results = silver.publish_gated(lake, make_bronze_dfs(spark, sources)).collect()
    assert all(gate.passed and gate.published for gate in gate_results)
    assert lake.read(catalog.SILVER["uf_consolidado"]).count() == 4
    silver_mtimes = get_parquet_mtimes(f"{lake.root}/silver")

    sources["indicador_uf"].append(result("AA", 2024, 1, network="2.5"))
    for name, df in make_bronze_dfs(spark, sources).items():
        lake.replace(catalog.BRONZE[name], df)
    with pytest.raises(QualityGateError, match="indicador_uf"):
        run_daily(lake, first="silver", strict=True)
    assert get_parquet_mtimes(f"{lake.root}/silver") == silver_mtimes
    assert not any(map(lake.exists, catalog.GOLD.values()))


def test_gold_requires_all_inputs_and_isolates_table_failures(spark, lake):
    with pytest.raises(MissingTableError):
        run_gold(lake)
    assert not get_parquet_mtimes(lake.root)

    silver.publish_clean(lake, make_bronze_dfs(spark, make_valid_sources()))
    consolidated_table = catalog.SILVER[MUNICIPALITIES.consolidated]
    lake.replace(consolidated_table, lake.read(consolidated_table).drop(RATE))
    statuses = {row.dataset: row.status for row in run_gold(lake).collect()}
    assert statuses == dict.fromkeys(catalog.GOLD, "ok") | {
        "indicador_municipio": "erro"
    }


def test_backfill_rebuilds_one_year_only(spark, lake):
    results_df = make_clean_df(
        spark, MUNICIPAL_RESULTS, [result("1", 2023, 10), result("1", 2024, 20)]
    )
    targets_df = make_clean_df(spark, MUNICIPAL_TARGETS, [target("1", 2024, 25)])
    lake.replace(catalog.SILVER["meta_municipio"], targets_df)
    lake.replace(
        catalog.MUNICIPAL_SCORECARD,
        marts.municipal_scorecard_from_sources(results_df, targets_df),
    )
    other_year_dir = min(lake.folders(catalog.MUNICIPAL_SCORECARD))
    mtimes = get_parquet_mtimes(other_year_dir)

    lake.replace(
        catalog.SILVER["indicador_municipio"],
        results_df.withColumn(RATE, results_df[RATE] + 1),
    )
    for _ in range(2):
        rebuild_year(lake, 2024)
        scorecard_df = lake.read(catalog.MUNICIPAL_SCORECARD).select(
            "ano", RATE, "diferenca_meta"
        )
        assert_rows(scorecard_df, [(2023, 10.0, None), (2024, 21.0, -4.0)])
    assert (
        other_year_dir in lake.folders(catalog.MUNICIPAL_SCORECARD)
        and get_parquet_mtimes(other_year_dir) == mtimes
    )
