"""Per-entity, per-year aggregations of cleaned results and targets.

Jobs use these to pre-aggregate their inputs before joining. Skewed keys then benefit from
map-side partial aggregation, and every join is one-to-one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmart.functions.decimals import exact_mean
from goalmart.functions.scoring import (
    gap,
    percent_change,
    performance_class,
    target_for_year,
    trend,
    valid_percentage,
)
from goalmart.literacy import MUNICIPAL_YEAR, RATE


def reported_rates(
    results: DataFrame, key: Sequence[str] = MUNICIPAL_YEAR
) -> DataFrame:
    """Return the mean reported `rate` per key, including out-of-range values. The mean may be null."""
    return results.groupBy(*key).agg(exact_mean(F.col(RATE)).alias("rate"))


def plausible_rates(
    results: DataFrame, key: Sequence[str] = MUNICIPAL_YEAR
) -> DataFrame:
    """Return the mean `rate` per key over values within 0-100, dropping keys with no valid values."""
    means = results.groupBy(*key).agg(
        exact_mean(valid_percentage(F.col(RATE))).alias("rate")
    )
    return means.where("rate IS NOT NULL")


def yearly_targets(
    targets: DataFrame, key: Sequence[str] = MUNICIPAL_YEAR
) -> DataFrame:
    """Return the mean `target` per key, using each row's target for its own year. The mean may be null."""
    return targets.groupBy(*key).agg(exact_mean(target_for_year()).alias("target"))


def with_target_gap(
    df: DataFrame, actual_col: str = "rate", target_col: str = "target"
) -> DataFrame:
    """Add the gap between actual and target (`diferenca_meta`) and its performance class (`classificacao`)."""
    gap_df = df.withColumn("diferenca_meta", gap(F.col(actual_col), F.col(target_col)))
    return gap_df.withColumn(
        "classificacao", performance_class(F.col("diferenca_meta"))
    )


def with_change(df: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Add the absolute change, percent change and trend from `old_col` to `new_col`."""
    before, after = F.col(old_col), F.col(new_col)
    changes = {
        "variacao_absoluta": gap(after, before),
        "variacao_percentual": percent_change(before, after),
    }
    return df.withColumns(changes).withColumn(
        "tendencia", trend(F.col("variacao_absoluta"))
    )
