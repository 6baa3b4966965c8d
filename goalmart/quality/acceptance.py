"""Acceptance checks that validate the stored Bronze, Silver and Gold tables against their data contracts."""

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalmart import catalog
from goalmart.errors import TABLE_FAILURES, QualityGateError, summarize_error
from goalmart.functions.columns import total
from goalmart.functions.scoring import CLASSES, is_percentage
from goalmart.literacy import (
    AREA_LEVELS,
    FIRST_YEAR,
    GOAL_YEAR,
    MUNICIPAL_TARGETS,
    MUNICIPAL_YEAR,
    RATE,
    REPORT_YEAR,
    RESULT_MEASURES,
    SCORE,
    SOURCES,
    TARGET_COLUMNS,
    PARTICIPATION_RATE,
    Source,
)
from goalmart.operators.frames import create_small_df
from goalmart.operators.lineage import LINEAGE_COLUMNS, non_lineage_columns
from goalmart.plans.silver import BASE_RATE, TARGET_TURNOUT
from goalmart.quality.checks import SchemaRule, invariant_report, key_counts
from goalmart.quality.rules import gold_invariants
from goalmart.session import run_concurrently
from goalmart.sources.lake import Lake, Table

log = logging.getLogger(__name__)

type Check = Callable[[DataFrame], int]

_REPORT_SCHEMA = (
    "camada string, tabela string, check_name string, violations bigint, passed boolean"
)


def _column_types(**names_by_type: Iterable[str]) -> dict[str, str]:
    return {name: dtype for dtype, names in names_by_type.items() for name in names}


_YEARLY_TARGET_COLUMNS = [f"meta_{year}" for year in TARGET_COLUMNS]

# The columns that dashboards read from each Gold table.
_GOLD_SCHEMAS = {
    catalog.MUNICIPAL_SCORECARD: _column_types(
        string=["id_municipio", "nivel_alfabetizacao", "classificacao"],
        bigint=["ano"],
        double=[
            RATE,
            SCORE,
            "taxa_meta_base",
            *_YEARLY_TARGET_COLUMNS,
            PARTICIPATION_RATE,
            "meta_ano_vigente",
            "diferenca_meta",
        ],
        boolean=["bateu_meta_2030"],
    ),
    catalog.STATE_RANKING: _column_types(
        string=["sigla_uf"],
        bigint=["posicao_ranking", "ano_referencia"],
        double=[
            RATE,
            SCORE,
            PARTICIPATION_RATE,
            "distancia_meta_2030",
            TARGET_COLUMNS[REPORT_YEAR],
        ],
        boolean=["bateu_meta_2030", f"bateu_meta_{REPORT_YEAR}"],
    ),
    catalog.TARGET_VS_ACTUAL: _column_types(
        string=["sigla_uf", "classificacao"],
        bigint=["ano"],
        double=[
            "taxa_realizada",
            *_YEARLY_TARGET_COLUMNS,
            PARTICIPATION_RATE,
            "meta_ano_vigente",
            "diferenca_meta",
            "pct_atingimento_meta",
        ],
    ),
    catalog.STATE_EVOLUTION: _column_types(
        string=["sigla_uf", "tendencia"],
        double=["variacao_absoluta", "variacao_percentual"],
    ),
    catalog.NATIONAL_PANEL: _column_types(
        bigint=["ano", "total_ufs"],
        double=[
            "taxa_media_nacional",
            "media_portugues_nacional",
            *TARGET_COLUMNS.values(),
        ],
    ),
}


def _source_schema(source: Source) -> dict[str, str]:
    string_cols = [
        source.entity,
        "nivel_alfabetizacao" if source == MUNICIPAL_TARGETS else None,
    ]
    integer_cols = [
        "ano",
        "rede",
        "serie" if source.numbers == RESULT_MEASURES else None,
    ]
    return _column_types(
        string=filter(None, string_cols),
        bigint=filter(None, integer_cols),
        double=source.numbers,
    )


def _expected_schemas() -> dict[Table, dict[str, str]]:
    schemas = {}
    for source in SOURCES:
        schemas[catalog.BRONZE[source.name]] = _column_types(
            string=[*_source_schema(source), *LINEAGE_COLUMNS]
        )
        schemas[catalog.SILVER[source.name]] = _source_schema(source)
    renames = {RATE: BASE_RATE, PARTICIPATION_RATE: TARGET_TURNOUT}
    for level in AREA_LEVELS:
        targets_schema = {
            renames.get(name, name): dtype
            for name, dtype in _source_schema(level.targets).items()
        }
        schemas[catalog.SILVER[level.consolidated]] = (
            _source_schema(level.results) | targets_schema
        )
    return schemas | _GOLD_SCHEMAS


def _row_condition_check(condition: Column) -> Check:
    return lambda df: df.where(condition).count()


def _unique_key_check(*key_cols: str) -> Check:
    return (
        lambda df: key_counts(df, key_cols, "rows")
        .agg(total(F.col("rows") - 1))
        .first()[0]
    )


def _volume_and_schema_checks(
    table: Table, expected_types: dict[str, str]
) -> dict[str, Check]:
    def check_schema(df: DataFrame) -> int:
        has_unexpected_lineage = (
            table.layer != "bronze" and non_lineage_columns(df) != df.columns
        )
        return int(
            has_unexpected_lineage
            or not SchemaRule(types=expected_types, unique_names=True).holds(df.schema)
        )

    return {
        "volume": lambda df: int(df.count() < max(table.minimum_rows, 1)),
        "columns": check_schema,
    }


def _build_checks() -> dict[Table, dict[str, Check]]:
    checks = {
        table: _volume_and_schema_checks(table, schema)
        for table, schema in _expected_schemas().items()
    }
    year_check = _row_condition_check(~F.col("ano").between(FIRST_YEAR, GOAL_YEAR))
    rate_check = _row_condition_check(~is_percentage(F.col(RATE)))
    for source in SOURCES:
        has_invalid_lineage = ~F.col("_source_file").eqNullSafe(
            source.csv_name
        ) | F.isnull("_job_version")
        checks[catalog.BRONZE[source.name]]["lineage"] = _row_condition_check(
            has_invalid_lineage
        )
    for level in AREA_LEVELS:
        checks[catalog.SILVER[level.consolidated]] |= {
            "key": _unique_key_check(*level.key, "rede"),
            "years": year_check,
        }
        checks[catalog.SILVER[level.results.name]]["rate"] = rate_check
    class_check = _row_condition_check(
        ~F.col("classificacao").isin(*CLASSES).eqNullSafe(True)
    )
    key_check = _unique_key_check(*MUNICIPAL_YEAR)
    checks[catalog.MUNICIPAL_SCORECARD] |= {
        "key": key_check,
        "years": year_check,
        "rate": rate_check,
        "classes": class_check,
    }
    return checks


def _run_checks(lake: Lake, checks: dict[Table, dict[str, Check]]) -> DataFrame:
    def count_violations(entry: tuple[Table, str]) -> int:
        table, name = entry
        try:
            return checks[table][name](lake.read(table))
        except TABLE_FAILURES as error:
            log.error("cannot check %s of %s: %s", name, table, summarize_error(error))
            return 1

    violations = run_concurrently(
        lake.spark,
        count_violations,
        [(table, name) for table in checks for name in checks[table]],
    )
    report_rows = [
        (table.layer, table.name, name, count, count == 0)
        for (table, name), count in violations.items()
    ]
    return create_small_df(lake.spark, report_rows, _REPORT_SCHEMA)


def layer_acceptance(lake: Lake) -> DataFrame:
    """Report `violations` per table and check. A missing table or column counts as one violation."""
    return _run_checks(lake, _build_checks())


def state_acceptance(lake: Lake) -> DataFrame:
    """Check the invariants of the state-level Gold tables. Each failed invariant counts as one violation."""

    def build_check(invariant: Column) -> Check:
        return lambda df: int(not invariant_report(df, holds=invariant).first().passed)

    evolution_cols = (
        lake.read(catalog.STATE_EVOLUTION).columns
        if lake.exists(catalog.STATE_EVOLUTION)
        else []
    )
    invariants = gold_invariants(evolution_cols).items()
    return _run_checks(
        lake,
        {
            table: {name: build_check(rule) for name, rule in rules.items()}
            for table, rules in invariants
        },
    )


def run_acceptance(lake: Lake) -> DataFrame:
    """Run all checks and return the report, or raise `QualityGateError` listing the failed checks."""
    report = layer_acceptance(lake).union(state_acceptance(lake))
    failed = [
        f"{layer}/{table} {name} ({count})"
        for layer, table, name, count, _ in report.collect()
        if count
    ]
    if failed:
        raise QualityGateError(f"the lake fails these checks: {', '.join(failed)}")
    return report
