"""Tests for data quality checks on boundary values and missing tables, columns or values."""

import pytest
from pyspark.sql.types import StructType

from goalmart.catalog import BRONZE
from goalmart.errors import QualityGateError
from goalmart.literacy import NATIONAL_TARGETS
from goalmart.operators.frames import create_small_df
from goalmart.quality import checks, gates, queries, rules, suite
from tests.comparing import assert_rows
from tests.samples import make_bronze_dfs, make_valid_sources


def test_duplicate_report_matches_nulls_and_ignores_lineage_columns(spark):
    df = create_small_df(
        spark,
        [("a", None, name) for name in "xyz"],
        "a string, b string, _source_file string",
    )
    assert_rows(checks.duplicate_report(df), [(3, 2, 1, 3, "alerta")])
    assert_rows(checks.duplicate_report(df.limit(0)), [(0, 0, 0, 0, "ok")])


def test_null_threshold_is_exclusive_and_ignores_lineage_columns(spark):
    df = spark.range(100).selectExpr(
        "if(id < 20, NULL, 1) AS a",
        "if(id < 21, NULL, 1) AS `b.c`",
        "NULL AS _job_version",
    )
    assert_rows(checks.null_report(df), [("b.c", 21, 100, 21.0)])
    assert checks.null_report(df, limit_pct=19.9).count() == 2
    assert_rows(checks.null_report(df.limit(0)), [])


def test_upper_bound_of_100_applies_only_to_percentage_columns(spark):
    rows = [("100", 750.0), ("100.01", -1.0), ("-1", 0.0), ("-0", None)]
    df = create_small_df(spark, rows, "TAXA string, score double")
    assert_rows(
        checks.consistency_report(df),
        [
            ("TAXA", checks.ABOVE_100, 1),
            ("TAXA", checks.NEGATIVE, 1),
            ("score", checks.NEGATIVE, 1),
        ],
    )


def test_foreign_key_check_counts_distinct_orphans_and_skips_missing_tables_or_columns(
    spark,
):
    tables = {
        "child": create_small_df(
            spark, [("a",), ("b",), ("b",), (None,)], "ref string"
        ),
        "parent": create_small_df(spark, [("a",), (None,)], "code string"),
    }

    def build_report(*foreign_key_args):
        return checks.relationship_report(
            spark, tables, checks.ForeignKey(*foreign_key_args)
        ).drop("de", "para")

    assert_rows(build_report("child", "ref", "parent", "code"), [(1, 2, "b", "alerta")])
    assert_rows(build_report("parent", "code", "child", "ref"), [(0, 0, None, "ok")])
    assert_rows(
        build_report("child", "ref", "parent", "other"),
        [(None, None, None, "ignorado")],
    )
    assert_rows(
        build_report("child", "ref", "gone", "code"), [(None, None, None, "ignorado")]
    )


def test_lineage_check_requires_expected_source_file_and_job_version(spark):
    lineage = [("a.csv", "1.0.0"), ("a.csv", "0.9"), ("b.csv", "1.0.0"), (None, None)]
    df = create_small_df(spark, lineage, "_source_file string, _job_version string")
    assert_rows(
        checks.lineage_report(df, df["_source_file"] == "a.csv"),
        [(4, 2, 2, 1, 1, False)],
    )
    assert (
        checks.lineage_report(df.limit(2), df["_source_file"] == "a.csv").first().passed
    )


def test_key_check_raises_on_missing_key_column(spark):
    with pytest.raises(QualityGateError, match="rede"):
        checks.key_counts(spark.range(1), ["id", "rede"])


@pytest.mark.parametrize(
    ("positions", "holds"),
    [
        ([2, 1, 3], True),
        ([], True),
        ([1, 3], False),
        ([1, 1, 3], False),
        ([1, None], False),
    ],
)
def test_rank_sequence(spark, positions, holds):
    df = create_small_df(spark, [(rank,) for rank in positions], "place int")
    assert (
        checks.invariant_report(df, ranks=checks.is_rank_sequence("place"))
        .first()
        .passed
        is holds
    )


def test_validation_allows_hash_collisions_but_rejects_duplicates_and_null_keys(spark):
    def make_df(*rows):
        return create_small_df(spark, rows, "ano bigint, a double, b double")

    gates.validate_typed_table(
        make_df((2024, 1.0, None), (2024, None, 1.0)), NATIONAL_TARGETS
    )
    with pytest.raises(QualityGateError, match="1 repeated rows and 0 without"):
        gates.validate_typed_table(
            make_df((2024, 1.0, None), (2024, 1.0, None)), NATIONAL_TARGETS
        )
    with pytest.raises(QualityGateError, match="0 repeated rows and 1 without"):
        gates.validate_typed_table(make_df((None, 1.0, 1.0)), NATIONAL_TARGETS)


def test_quality_run_passes_with_warnings_and_fails_on_missing_table(spark, lake):
    tables = make_bronze_dfs(spark, make_valid_sources())
    for name in tables.keys() - {"meta_uf"}:
        lake.replace(BRONZE[name], tables[name])
    # Each of the four tables has an unpopulated column, which produces one warning per table.
    assert_rows(suite.summarize_report(suite.bronze_report(lake)), [(9, 4, 1, 1, True)])
    with pytest.raises(QualityGateError, match="meta_uf"):
        suite.run_quality_checks(lake)

    # An empty table does not count as missing. It passes its own checks but leaves the state results orphaned.
    lake.replace(BRONZE["meta_uf"], tables["meta_uf"].limit(0))
    assert_rows(
        suite.summarize_report(suite.run_quality_checks(lake)), [(12, 5, 0, 0, False)]
    )
    with pytest.raises(QualityGateError, match="relacionamento"):
        suite.run_quality_checks(lake, fail_on=["erro", "alerta"])


def test_bronze_findings_report_columns_values_and_orphan_keys(spark, lake):
    tables = {
        "indicador_uf": create_small_df(
            spark,
            [("AA", "101"), ("BB", None), ("BB", None)],
            "sigla_uf string, taxa string",
        ),
        "meta_uf": create_small_df(spark, [("CC",)], "sigla_uf string"),
    }
    for name, df in tables.items():
        lake.replace(BRONZE[name], df)
    findings_df = (
        suite.bronze_findings(lake).where("fonte LIKE 'indicador%'").drop("fonte")
    )
    assert_rows(
        findings_df,
        [
            ("duplicatas", None, None, 1, None, None, "alerta"),
            ("nulos", "taxa", None, 2, 66.7, None, "alerta"),
            ("consistencia", "taxa", checks.ABOVE_100, 1, None, None, "alerta"),
            ("relacionamento", "sigla_uf", None, 2, None, "AA|BB", "alerta"),
            ("existencia", None, None, None, None, None, "erro"),
            ("relacionamento", None, None, None, None, None, "ignorado"),
        ],
    )


def test_schema_rules_on_stored_tables(spark, small_tables):
    report = queries.check_schema(spark, small_tables).collect()
    assert len(report) == 65
    for layer, table, check, passed in report:
        expected = {
            "lineage_present": table == "streaming_eventos",
            "lineage_absent": table != "streaming_eventos",
            "rate_is_double": layer == "silver",
            "has_targets": table.startswith("meta_") or table.endswith("_consolidado"),
            "names_unique": True,
        }
        assert passed is expected[check], (layer, table, check)
    assert not rules.SCHEMA_RULES["names_unique"].holds(
        StructType().add("ano", "long").add("ANO", "long")
    )
