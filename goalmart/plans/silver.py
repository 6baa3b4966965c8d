"""Silver layer: cast the five sources to their schemas and join results to targets.

There are two policies for invalid Bronze data. The gated policy publishes only if every row is
valid; the quarantine policy publishes valid rows and quarantines the rest. Both apply the
delivered revisions and publish all seven tables atomically.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmart.catalog import BRONZE, QUARANTINE, REVISIONS, SILVER
from goalmart.errors import QualityGateError
from goalmart.functions.columns import any_null, total
from goalmart.literacy import (
    AREA_LEVELS,
    MUNICIPAL_RESULTS,
    RATE,
    RESULT_KEY,
    SOURCES,
    PARTICIPATION_RATE,
    AreaLevel,
    Source,
)
from goalmart.operators.cleaning import (
    clean_rows_from_counts,
    clean_rows,
    count_row_copies,
    rejected_rows,
    typed_rows,
)
from goalmart.operators.frames import (
    create_small_df,
    snapshot,
    union_all,
    union_labelled,
)
from goalmart.operators.joins import (
    NO_HOT_KEYS,
    HotKeys,
    salted_join,
    find_hot_keys,
    null_safe_anti_join,
)
from goalmart.quality.gates import gate_report, validate_typed_table
from goalmart.session import run_concurrently
from goalmart.sources.lake import Lake, StagedWrite

BASE_RATE = "taxa_alfabetizacao_meta_base"
TARGET_TURNOUT = "percentual_participacao_meta"


def prepare_targets(targets: DataFrame) -> DataFrame:
    """Rename target columns for the join with results, and drop `rede` since targets apply to every network."""
    return targets.drop("rede").withColumnsRenamed(
        {RATE: BASE_RATE, PARTICIPATION_RATE: TARGET_TURNOUT}
    )


def find_join_hot_keys(
    results: DataFrame, targets: DataFrame, level: AreaLevel
) -> tuple[HotKeys, HotKeys]:
    """Find the skewed (entity, year) keys on each side of a level's join."""
    hot_keys = run_concurrently(
        results.sparkSession, partial(find_hot_keys, keys=level.key), (results, targets)
    )
    return hot_keys[results], hot_keys[targets]


def consolidate(
    results: DataFrame,
    targets: DataFrame,
    level: AreaLevel,
    hot_keys: tuple[HotKeys, HotKeys] = (NO_HOT_KEYS, NO_HOT_KEYS),
) -> DataFrame:
    """Left join results to targets on entity and year, repeating a result for each matching target row.

    The `hot_keys` of the results and targets are salted to spread their rows across tasks.
    """
    return salted_join(
        results,
        prepare_targets(targets),
        level.key,
        left_hot=hot_keys[0],
        right_hot=hot_keys[1],
    )


def with_revisions(results: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert revisions into the municipal results, replacing all existing rows for each revised key."""
    unchanged = null_safe_anti_join(
        results, revisions, RESULT_KEY, find_hot_keys(results, RESULT_KEY)
    )
    return union_all([unchanged, revisions]).drop(
        *set(revisions.columns) - set(results.columns)
    )


def _stage(lake: Lake, df: DataFrame, source: Source) -> StagedWrite:
    if source == MUNICIPAL_RESULTS and lake.exists(REVISIONS):
        df = with_revisions(df, lake.read(REVISIONS))
    return lake.stage(SILVER[source.name], df)


def _join_and_publish(lake: Lake, staged_writes: Iterable[StagedWrite]) -> None:
    """Build the joined tables from staged data to avoid reparsing raw strings, then publish all tables."""
    staged = {write.table: write for write in staged_writes}

    def stage_joined(level: AreaLevel) -> StagedWrite:
        results, targets = (
            lake.read_staged(staged[SILVER[source.name]])
            for source in (level.results, level.targets)
        )
        joined = consolidate(
            results, targets, level, find_join_hot_keys(results, targets, level)
        )
        return lake.stage(SILVER[level.consolidated], joined)

    joined = run_concurrently(lake.spark, stage_joined, AREA_LEVELS)
    lake.publish(*staged.values(), *joined.values())


def publish_sources(lake: Lake, get_typed_df: Callable[[Source], DataFrame]) -> None:
    """Publish the output of `get_typed_df` for each source, along with the two joined tables."""

    def stage(source: Source) -> StagedWrite:
        return _stage(lake, get_typed_df(source), source)

    _join_and_publish(lake, run_concurrently(lake.spark, stage, SOURCES).values())


def publish_clean(lake: Lake, bronze: Mapping[str, DataFrame]) -> None:
    """Publish the clean rows without tracking rejected rows."""
    publish_sources(lake, lambda source: clean_rows(bronze[source.name], source))


def publish_gated(lake: Lake, bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Publish all rows if all seven quality gates pass, otherwise nothing. Return one row per gate."""
    report = snapshot(gate_report(bronze))
    all_passed = all(gate.passed for gate in report.collect())
    if all_passed:
        publish_sources(lake, lambda source: typed_rows(bronze[source.name], source))
    return report.withColumn("published", F.lit(all_passed))


def publish_with_quarantine(lake: Lake, bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Publish the clean rows, quarantine the rest and return a row count reconciliation per table.

    Each Bronze table is scanned twice: to cast and count its rows, and to fetch the raw values of rejected rows.
    """
    row_counts = run_concurrently(
        lake.spark,
        lambda source: count_row_copies(bronze[source.name], source),
        SOURCES,
    )

    def stage_clean(source: Source) -> StagedWrite:
        staged = _stage(
            lake, clean_rows_from_counts(row_counts[source], source), source
        )
        validate_typed_table(lake.read_staged(staged), source)
        return staged

    def stage_rejected(source: Source) -> StagedWrite:
        rejected = rejected_rows(bronze[source.name], source, row_counts[source])
        return lake.stage(
            QUARANTINE[source.name],
            rejected.select(F.lit(source.name).alias("fonte"), "*"),
        )

    writes = [
        partial(write, source)
        for source in SOURCES
        for write in (stage_clean, stage_rejected)
    ]
    _join_and_publish(lake, run_concurrently(lake.spark, call, writes).values())
    return snapshot(_reconcile_row_counts(lake, row_counts))


def _reconcile_row_counts(
    lake: Lake, row_counts: Mapping[Source, DataFrame]
) -> DataFrame:
    """Count input, quarantined (by reason) and published rows for each table, including empty tables."""
    copies, one = F.col("_copies"), F.lit(1)
    input_counts = {
        source.name: df.select(
            copies.alias("rows_in"),
            F.when(any_null(source.key), copies).alias("null_key_rows"),
            F.when(~any_null(source.key), copies - 1).alias("duplicatas"),
        )
        for source, df in row_counts.items()
    }
    output_counts = {
        name: lake.read(table).select(
            one.alias("registros"),
            F.lit(int(name not in input_counts)).alias("rows_in"),
        )
        for name, table in SILVER.items()
    }
    table_names = create_small_df(lake.spark, zip(SILVER), "tabela string")
    counts = union_all(
        [
            table_names,
            union_labelled("tabela", input_counts),
            union_labelled("tabela", output_counts),
        ]
    )
    return counts.groupBy("tabela").agg(
        *(total(name).alias(name) for name in counts.columns[1:])
    )


def run_silver(lake: Lake, strict: bool = False) -> DataFrame:
    """Build Silver from the Bronze tables. If `strict`, any invalid row raises `QualityGateError`."""
    bronze = run_concurrently(lake.spark, lambda name: lake.read(BRONZE[name]), BRONZE)
    if not strict:
        return publish_with_quarantine(lake, bronze)
    report = publish_gated(lake, bronze)
    failed = [gate.tabela for gate in report.collect() if not gate.passed]
    if failed:
        raise QualityGateError(
            f"Silver was not published; these tables failed their gate: {', '.join(failed)}"
        )
    return report
