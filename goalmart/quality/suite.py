"""Data quality checks run at the end of the daily job: three per Bronze table, plus result-to-target foreign keys."""

import logging
from collections import Counter
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmart.catalog import BRONZE
from goalmart.errors import QualityGateError
from goalmart.functions.columns import quoted, record, total
from goalmart.functions.decimals import percent
from goalmart.literacy import AREA_LEVELS
from goalmart.operators.frames import create_small_df, snapshot, union_all
from goalmart.operators.lineage import non_lineage_columns
from goalmart.quality import checks
from goalmart.session import run_concurrently
from goalmart.sources.lake import Lake
from goalmart.status import ERROR, SKIPPED, STATUSES, warn_if

log = logging.getLogger(__name__)

RESULT_TARGET_FOREIGN_KEYS = tuple(
    checks.ForeignKey(
        level.results.name, level.entity, level.targets.name, level.entity
    )
    for level in AREA_LEVELS
)

_FINDINGS_SCHEMA = """
    verificacao string, fonte string, coluna string, problema string, quantidade bigint, pct double, exemplos string"""


def _table_findings(df: DataFrame, null_limit_pct: float) -> DataFrame:
    """Count the findings of the duplicate, null-rate and range checks in a single table scan."""
    columns = non_lineage_columns(df)
    row_count = F.col("_copies")
    null_counts = F.array(
        *(F.sum(F.when(F.isnull(quoted(name)), row_count)) for name in columns)
    )
    conditions = (
        cond
        for by_column in checks.out_of_range_conditions(columns).values()
        for cond in by_column.values()
    )
    counts_df = checks.distinct_row_counts(df).agg(
        total(row_count).alias("rows"),
        total(row_count - 1).alias("duplicatas"),
        null_counts.alias("nulls"),
        F.array(*map(F.bool_or, conditions)).alias("impossible"),
    )
    null_violations = F.filter(
        "nulls",
        lambda count: checks.exceeds_null_limit(count, F.col("rows"), null_limit_pct),
    )
    findings_df = counts_df.select(
        "duplicatas",
        F.size(null_violations).alias("nulos"),
        F.size(F.filter("impossible", lambda violated: violated)).alias("consistencia"),
    )
    return findings_df.unpivot([], None, "verificacao", "findings")


def quality_report(
    spark: SparkSession,
    bronze: Mapping[str, DataFrame | None],
    null_limit_pct: float = checks.NULL_LIMIT_PCT,
) -> DataFrame:
    """Return one row per check and table, with its `findings` count and `status`.

    A table passed as None is missing: it reports one error, and foreign key checks that depend on it are skipped.
    """
    evaluated, unevaluated = [], []
    for name, table_df in bronze.items():
        if table_df is None:
            unevaluated.append(("existencia", name, None, ERROR))
        else:
            evaluated.append((name, _table_findings(table_df, null_limit_pct)))
    for fk in RESULT_TARGET_FOREIGN_KEYS:
        orphans_df = fk.orphans(bronze)
        if orphans_df is None:
            unevaluated.append(("relacionamento", fk.child, None, SKIPPED))
        else:
            findings_df = orphans_df.agg(
                F.lit("relacionamento").alias("verificacao"),
                F.count("*").alias("findings"),
            )
            evaluated.append((fk.child, findings_df))
    status = warn_if(F.col("findings") > 0).alias("status")
    report_dfs = (
        df.select("verificacao", F.lit(name).alias("fonte"), "findings", status)
        for name, df in evaluated
    )
    schema = "verificacao string, fonte string, findings bigint, status string"
    return union_all([*report_dfs, create_small_df(spark, unevaluated, schema)])


def _read_bronze_tables(lake: Lake) -> dict[str, DataFrame | None]:
    return run_concurrently(lake.spark, lambda name: lake.find(BRONZE[name]), BRONZE)


def bronze_report(
    lake: Lake, null_limit_pct: float = checks.NULL_LIMIT_PCT
) -> DataFrame:
    """Build the quality report for the lake's Bronze tables."""
    return quality_report(lake.spark, _read_bronze_tables(lake), null_limit_pct)


def _findings_by_check(df: DataFrame, null_limit_pct: float) -> DataFrame:
    """Return the findings of a table's three checks in a single scan, with a zero-count row for each passing check."""
    columns = non_lineage_columns(df)
    row_count = F.col("_copies")

    def build_finding(
        check: str, count: Column, name: str | None = None, problem: str | None = None
    ) -> Column:
        labels = {"verificacao": check, "coluna": name, "problema": problem}
        return record(
            **{field: F.lit(label).cast("string") for field, label in labels.items()},
            quantidade=count,
        )

    check_metrics = {
        "duplicatas": [build_finding("duplicatas", total(row_count - 1))],
        "nulos": [
            build_finding(
                "nulos", total(F.when(F.isnull(quoted(name)), row_count)), name
            )
            for name in columns
        ],
        "consistencia": [
            build_finding(
                "consistencia", total(F.when(is_out_of_range, row_count)), name, problem
            )
            for problem, by_column in checks.out_of_range_conditions(columns).items()
            for name, is_out_of_range in by_column.items()
        ],
    }

    def get_findings(check: str) -> Column:
        limit = null_limit_pct if check == "nulos" else 0
        violations = F.filter(
            check,
            lambda metric: checks.exceeds_null_limit(
                metric.quantidade, F.col("rows"), limit
            ),
        )
        return F.when(F.size(violations) > 0, violations).otherwise(
            F.array(build_finding(check, F.lit(0).cast("bigint")))
        )

    agg_exprs = (
        F.array(*findings).alias(check) for check, findings in check_metrics.items()
    )
    counts_df = checks.distinct_row_counts(df).agg(
        total(row_count).alias("rows"), *agg_exprs
    )
    is_null_violation = (F.col("verificacao") == "nulos") & F.isnotnull("coluna")
    null_pct = F.when(is_null_violation, percent(F.col("quantidade"), F.col("rows")))
    return (
        counts_df.select("rows", F.inline(F.concat(*map(get_findings, check_metrics))))
        .withColumn("pct", null_pct)
        .drop("rows")
    )


def bronze_findings(
    lake: Lake, null_limit_pct: float = checks.NULL_LIMIT_PCT
) -> DataFrame:
    """Return the details behind `bronze_report`: one row per null-rate, range or foreign key finding."""
    bronze = _read_bronze_tables(lake)
    evaluated = []
    unevaluated = []
    for name, table_df in bronze.items():
        if table_df is None:
            unevaluated.append(("existencia", name, ERROR))
        else:
            evaluated.append(
                _findings_by_check(table_df, null_limit_pct).withColumn(
                    "fonte", F.lit(name)
                )
            )
    for fk in RESULT_TARGET_FOREIGN_KEYS:
        labels = {
            "verificacao": F.lit("relacionamento"),
            "fonte": F.lit(fk.child),
            "quantidade": F.col("orfaos"),
        }
        report_df = checks.relationship_report(lake.spark, bronze, fk).withColumns(
            labels
        )
        evaluated.append(
            report_df.withColumn("coluna", F.when(F.col("orfaos") > 0, fk.child_column))
        )
    empty_df = create_small_df(lake.spark, [], _FINDINGS_SCHEMA)
    missing_df = create_small_df(
        lake.spark, unevaluated, "verificacao string, fonte string, status string"
    )
    status = F.coalesce("status", warn_if(F.col("quantidade") > 0)).alias("status")
    return union_all([empty_df, missing_df, *evaluated]).select(
        *empty_df.columns, status
    )


def summarize_report(
    report_df: DataFrame, fail_on: Collection[str] = (ERROR,)
) -> DataFrame:
    """Return a single row with the number of checks per status and whether the run fails."""
    status = F.col("status")
    status_counts = (F.count_if(status == name).alias(name) for name in STATUSES)
    return report_df.agg(
        *status_counts, (F.count_if(status.isin(list(fail_on))) > 0).alias("run_fails")
    )


def run_quality_checks(
    lake: Lake,
    fail_on: Collection[str] = (ERROR,),
    null_limit_pct: float = checks.NULL_LIMIT_PCT,
) -> DataFrame:
    """Validate the Bronze tables and return the report. Raises `QualityGateError` if any status is in `fail_on`."""
    report_df = snapshot(bronze_report(lake, null_limit_pct))
    results = report_df.collect()
    status_counts = Counter(result.status for result in results)
    log.info(
        "quality checks: %s",
        ", ".join(f"{status_counts[status]} {status}" for status in STATUSES),
    )
    failed = [
        f"{result.fonte} ({result.verificacao})"
        for result in results
        if result.status in fail_on
    ]
    if failed:
        raise QualityGateError(f"quality checks failed: {', '.join(failed)}")
    return report_df
