"""Quality metrics and gates for the Silver tables, evaluated before the tables are written.

A joined table has one row per result-target pair sharing a join key, so its metrics can be derived
from per-key counts on each side. Reports never run the row-level join.
"""

from collections.abc import Mapping
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from goalmart.errors import QualityGateError
from goalmart.functions.columns import (
    any_null,
    column,
    null_count,
    quoted,
    record,
    total,
)
from goalmart.literacy import (
    AREA_LEVELS,
    GOAL_YEAR,
    NATIONAL_TARGETS,
    TARGET_COLUMNS,
    AreaLevel,
    Source,
)
from goalmart.operators.cleaning import cast_expressions, fraction_count
from goalmart.operators.frames import aggregate_to_rows, union_all
from goalmart.operators.lineage import non_lineage_columns
from goalmart.quality.checks import key_counts, distinct_row_counts


class _QualityCounts(NamedTuple):
    """Partial quality counts for a group of rows. `kinds` counts distinct rows and `nulls` counts null values."""

    rows: Column
    kinds: Column
    fractions: Column
    nulls: Column

    @classmethod
    def stored_as(cls, prefix: str) -> Self:
        return cls(*(F.col(f"{prefix}_{name}") for name in cls._fields))

    def store_as(self, prefix: str) -> list[Column]:
        return [
            count.alias(f"{prefix}_{name}") for name, count in self._asdict().items()
        ]

    def summed(self) -> Self:
        return self._make(map(F.sum, self))

    def line(
        self, table_name: str, key_columns: list[str], column_count: int
    ) -> Column:
        """Return an aggregate expression that builds the table's metrics as a struct."""
        return record(
            tabela=F.lit(table_name),
            registros=total(self.rows),
            duplicatas=total(self.rows - self.kinds),
            null_key_rows=total(F.when(any_null(key_columns), self.rows)),
            fractions=total(self.fractions),
            null_pct=F.try_divide(
                F.sum(self.nulls) * 100.0, F.sum(self.rows) * float(column_count)
            ),
        )


def _count_typed_rows(bronze_df: DataFrame, source: Source, prefix: str) -> DataFrame:
    """Return the distinct rows after casting, with their quality counts in columns prefixed by `prefix`."""
    columns = non_lineage_columns(bronze_df)
    typed = bronze_df.withColumns(
        {
            "_fractions": fraction_count(columns, source),
            **cast_expressions(columns, source),
        }
    )
    counts = _QualityCounts(
        F.count("*"), F.lit(1), F.sum("_fractions"), F.count("*") * null_count(columns)
    )
    return typed.groupBy(*map(quoted, columns)).agg(*counts.store_as(prefix))


def _compute_level_metrics(
    results: DataFrame, targets: DataFrame, level: AreaLevel
) -> DataFrame:
    """Compute metrics for an area level's results, targets and joined table, scanning each input once."""
    result = _QualityCounts.stored_as("result")
    target = _QualityCounts.stored_as("target")
    added_columns = [
        name
        for name in non_lineage_columns(targets)
        if name not in (*level.key, "rede")
    ]
    distinct_results = _count_typed_rows(results, level.results, "result").select(
        *level.key, *result
    )
    # The join drops the targets' `rede`, so target rows that differ only in that column become duplicates.
    distinct_targets = (
        _count_typed_rows(targets, level.targets, "target")
        .groupBy(*level.key, *map(quoted, added_columns))
        .agg(*target.summed().store_as("target"))
        .select(
            *level.key,
            *target,
            (target.rows * null_count(added_columns)).alias("attached_nulls"),
        )
    )
    counts_by_key = (
        union_all([distinct_results, distinct_targets])
        .groupBy(level.key)
        .agg(
            *result.summed().store_as("result"),
            *target.summed().store_as("target"),
            F.count("attached_nulls").alias("attached_kinds"),
            F.sum("attached_nulls").alias("attached_nulls"),
        )
    )

    # As in a left join, an unmatched result produces one row with null target columns.
    is_matched = target.rows.isNotNull() & ~any_null(level.key)
    fanout = F.when(is_matched, target.rows).otherwise(1)
    joined = _QualityCounts(
        rows=result.rows * fanout,
        kinds=result.kinds * F.when(is_matched, F.col("attached_kinds")).otherwise(1),
        fractions=F.lit(0),
        nulls=result.nulls * fanout
        + result.rows
        * F.when(is_matched, F.col("attached_nulls")).otherwise(len(added_columns)),
    )
    metrics = [
        result.line(level.results.name, level.key, len(non_lineage_columns(results))),
        target.line(level.targets.name, level.key, len(non_lineage_columns(targets))),
        joined.line(
            level.consolidated,
            level.key,
            len(non_lineage_columns(results)) + len(added_columns),
        ),
    ]
    return aggregate_to_rows(counts_by_key, metrics)


def compute_candidate_metrics(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Measure rows, duplicates, null keys, fractional codes and nulls in the seven tables before rows are dropped."""
    national_df = bronze[NATIONAL_TARGETS.name]
    metrics = _QualityCounts.stored_as("target").line(
        NATIONAL_TARGETS.name,
        NATIONAL_TARGETS.key,
        len(non_lineage_columns(national_df)),
    )
    level_dfs = (
        _compute_level_metrics(
            bronze[level.results.name], bronze[level.targets.name], level
        )
        for level in AREA_LEVELS
    )
    return union_all(
        [
            *level_dfs,
            aggregate_to_rows(
                _count_typed_rows(national_df, NATIONAL_TARGETS, "target"), [metrics]
            ),
        ]
    )


def gate_report(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Report whether each table is free of duplicate rows, null keys and fractional codes. Keys need not be unique."""
    violation_count = F.col("duplicatas") + F.col("null_key_rows") + F.col("fractions")
    return (
        compute_candidate_metrics(bronze)
        .drop("null_pct")
        .withColumn("passed", violation_count == 0)
    )


def grade_candidate_tables(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Report duplicates and null percentage per table. Some nulls are expected, so only duplicates cause a warning."""
    status = F.when(F.col("duplicatas") == 0, "OK").otherwise("WARN")
    return compute_candidate_metrics(bronze).select(
        "tabela", "registros", "duplicatas", "null_pct", status.alias("status")
    )


def validate_typed_table(df: DataFrame, source: Source) -> None:
    """Raise `QualityGateError` if a typed table has duplicate rows or a null in any key column."""
    columns = [column(name) for name in df.columns]
    has_null_key = any_null(source.key).alias("_is_keyless")

    def count_violations(*group_columns: Column) -> Row:
        occurrences = F.col("_copies")
        return (
            distinct_row_counts(df.select(has_null_key, *group_columns))
            .agg(
                total(occurrences - 1).alias("copies"),
                total(F.when(F.col("_is_keyless"), occurrences)).alias("keyless"),
            )
            .first()
        )

    # Rows with different hashes cannot be duplicates, so a clean table only needs its hashes shuffled.
    if any(
        count_violations(
            F.xxhash64(*columns).alias("_long_hash"),
            F.hash(*columns).alias("_short_hash"),
        )
    ):
        counts = count_violations(*columns)
        if any(counts):
            raise QualityGateError(
                f"{source.name} has {counts.copies} repeated rows and {counts.keyless} without a key"
            )


def find_duplicate_join_keys(
    results: DataFrame, targets: DataFrame, level: AreaLevel
) -> DataFrame:
    """Find duplicate (entity, year, network) keys in the joined table, with row counts from each side of the join."""
    return (
        key_counts(results, [*level.key, "rede"], "result_rows")
        .join(key_counts(targets, level.key, "target_rows"), level.key, "left")
        .withColumnRenamed(level.entity, "entity")
        .withColumn(
            "joined_rows", F.col("result_rows") * F.ifnull("target_rows", F.lit(1))
        )
        .fillna({"target_rows": 0})
        .where("joined_rows > 1")
    )


def compute_match_rates(
    results: DataFrame, targets: DataFrame, level: AreaLevel
) -> DataFrame:
    """Report how many joined rows match a target row and have a goal-year target, per year and overall (null year)."""
    result_rows = F.col("result_rows")
    target_rows = F.col("partners")
    target_counts = targets.groupBy(level.key).agg(
        F.count("*").alias("partners"),
        F.count(TARGET_COLUMNS[GOAL_YEAR]).alias("with_goal"),
    )
    return (
        key_counts(results, level.key, "result_rows")
        .join(target_counts, level.key, "left")
        .rollup("ano")
        .agg(
            F.sum(result_rows * F.ifnull(target_rows, F.lit(1))).alias("registros"),
            total(result_rows * target_rows).alias("matched"),
            total(result_rows * F.col("with_goal")).alias("with_target"),
        )
        .withColumn("match_rate", F.col("with_target") / F.col("registros"))
    )
