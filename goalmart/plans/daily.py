"""Daily batch pipeline: load CSV sources through Bronze, Silver and Gold, then run data quality checks.

Stages communicate only through persisted tables, so the pipeline can start at any stage and is safe to rerun.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmart.catalog import QUARANTINE
from goalmart.errors import JobError
from goalmart.operators.frames import union_labelled
from goalmart.plans.bronze import run_bronze
from goalmart.plans.gold import run_gold
from goalmart.plans.silver import run_silver
from goalmart.quality.suite import run_quality_checks
from goalmart.sources.lake import Lake
from goalmart.status import ERROR, WARNING

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold", "quality")


def _raise_on_errors(manifest: DataFrame) -> DataFrame:
    failures = [
        f"{row[0]}: {row.detalhe}" for row in manifest.collect() if row.status == ERROR
    ]
    if failures:
        raise JobError("; ".join(failures))
    return manifest


def run_daily(
    lake: Lake,
    source_folder: str | None = None,
    *,
    first: str = STAGES[0],
    last: str = STAGES[-1],
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Run the stages from `first` to `last`, inclusive, and return their reports by stage name.

    A failed stage raises `JobError`, and downstream stages do not run. Quality warnings do not
    fail the run. `strict` makes Silver fail on invalid rows instead of quarantining them.
    """
    selected_stages = STAGES[STAGES.index(first) : STAGES.index(last) + 1]
    if not selected_stages:
        raise JobError(f"stage {first} comes after {last}")
    if "bronze" in selected_stages and source_folder is None:
        raise JobError("the bronze stage needs a source folder")
    jobs = {
        "bronze": lambda: _raise_on_errors(run_bronze(lake, source_folder)),
        "silver": lambda: run_silver(lake, strict),
        "gold": lambda: _raise_on_errors(run_gold(lake)),
        "quality": lambda: run_quality_checks(lake),
    }
    reports = {}
    for stage in selected_stages:
        log.info("starting the %s stage", stage)
        reports[stage] = jobs[stage]()
    return reports


def run_summary(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize a full run with per-table counts of rows, quarantined rows and quality warnings."""
    warnings = (
        reports["quality"]
        .groupBy("fonte")
        .agg(F.count_if(F.col("status") == WARNING).alias("alertas"))
    )
    quarantined_count = F.when(
        F.col("tabela").isin(*QUARANTINE), F.col("null_key_rows") + F.col("duplicatas")
    )
    layers = {
        "bronze": reports["bronze"]
        .join(warnings, "fonte")
        .withColumnRenamed("fonte", "tabela"),
        "silver": reports["silver"].withColumn("quarantined", quarantined_count),
        "gold": reports["gold"].withColumnRenamed("dataset", "tabela"),
    }
    return union_labelled("camada", layers).select(
        "camada", "tabela", "registros", "quarantined", "alertas"
    )
