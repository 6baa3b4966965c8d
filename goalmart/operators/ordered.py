"""Ranks, running totals and lag/lead values over groups of any size.

A window function sends a whole group to one task, which fails when one municipality sends a third
of all events or when the group is the whole country. Here the rows are instead range-partitioned into
sorted *slices* of similar size, so that a large group spans many. Windows run within a slice, where
one extra *carry* row summarizes the group's rows in other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from goalmart.functions.columns import any_of
from goalmart.operators.frames import union_all
from goalmart.scratch import materialize
from goalmart.session import get_parallelism


def range_partition(df: DataFrame, sort_cols: Sequence[str | Column]) -> DataFrame:
    """Range-partition and sort by `sort_cols`, adding the partition ID `_slice` and the row order `_place`.

    Tied rows share a slice. Spark resamples the range boundaries on each evaluation, so the result is
    materialized: all downstream readers and retried tasks must see the same boundaries.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed_df = sorted_df.withColumns(
        {"_slice": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
    )
    return materialize(indexed_df, "slices")


@dataclass(frozen=True)
class Scan:
    """A distributed window function over `value`, evaluated in three phases.

    `summary` aggregates a group's values in one slice. `carry` runs over those summaries and gives the
    value of each slice's carry row. `finish` runs over the values in one slice, carry row first.
    """

    value: Column
    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def _before(
    window: WindowSpec, sort_col: Column | str, frame_end: int = -1
) -> WindowSpec:
    return window.orderBy(sort_col).rowsBetween(Window.unboundedPreceding, frame_end)


def running_total(value: Column) -> Scan:
    """Return a scan that sums `value` over the current and all preceding rows."""
    return Scan(
        value,
        summary=F.sum(value),
        carry=lambda sums, group: F.sum(sums).over(_before(group, "_slice")),
        finish=lambda values, slice_window: F.sum(values).over(
            _before(slice_window, "_place", Window.currentRow)
        ),
    )


def position() -> Scan:
    """Return a scan for the 1-based row number within the group, without gaps or ties."""
    return running_total(F.lit(1))


def group_total(value: Column) -> Scan:
    """Return a scan that sums a non-null `value` over the whole group."""
    return Scan(
        value,
        summary=F.sum(value),
        carry=lambda sums, group: F.sum(sums).over(group) - sums,
        finish=lambda values, slice_window: F.sum(values).over(
            _before(slice_window, "_place", Window.unboundedFollowing)
        ),
    )


def _nearest_non_null(
    col_name: str,
    boundary_agg: Callable[[str, Column], Column],
    sort_order: Callable[[str], Column],
) -> Scan:
    return Scan(
        F.col(col_name),
        summary=boundary_agg(col_name, F.when(F.isnotnull(col_name), F.col("_place"))),
        carry=lambda summaries, group: F.last(summaries, ignorenulls=True).over(
            _before(group, sort_order("_slice"))
        ),
        finish=lambda values, slice_window: F.last(values, ignorenulls=True).over(
            _before(slice_window, sort_order("_place"))
        ),
    )


def previous_value(col_name: str) -> Scan:
    """Return a scan for the column's nearest non-null value in the preceding rows."""
    return _nearest_non_null(col_name, F.max_by, F.asc_nulls_first)


def next_value(col_name: str) -> Scan:
    """Return a scan for the column's nearest non-null value in the following rows."""
    return _nearest_non_null(col_name, F.min_by, F.desc_nulls_first)


def scan(
    partitioned_df: DataFrame, group: Sequence[str] = (), /, **scans: Scan
) -> DataFrame:
    """Add one column per scan to the output of `range_partition`, each computed within the row's `group`.

    Null group keys are treated like any other value. Rows may be filtered between two scans.
    """
    group_window = Window.partitionBy(*group)
    slice_window = Window.partitionBy(*group, "_slice")
    carry_rows = (
        partitioned_df.groupBy(*group, "_slice")
        .agg(*(spec.summary.alias(name) for name, spec in scans.items()))
        # This window holds only one row per slice.
        .withColumns(
            {
                name: spec.carry(F.col(name), group_window)
                for name, spec in scans.items()
            }
        )
        .where(any_of(map(F.isnotnull, scans)))
    )
    return (
        union_all(
            [
                partitioned_df.withColumns(
                    {name: spec.value for name, spec in scans.items()}
                ),
                carry_rows,
            ]
        )
        # Hash partitioning would give some tasks several slices and others none.
        .repartitionById(get_parallelism(partitioned_df.sparkSession), "_slice")
        .withColumns(
            {
                name: spec.finish(F.col(name), slice_window)
                for name, spec in scans.items()
            }
        )
        .where("_place IS NOT NULL")
    )
