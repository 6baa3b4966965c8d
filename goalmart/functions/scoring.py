"""Column expressions for scoring results against their targets."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from goalmart.functions.columns import first_match, quoted
from goalmart.functions.decimals import difference, percent
from goalmart.literacy import TARGET_COLUMNS

# The published performance classes, and the class width in percentage points on either side of the target.
NO_TARGET = "Sem meta definida"
ABOVE_TARGET = "Acima da meta"
ON_TARGET = "Na meta"
BELOW_TARGET = "Abaixo da meta"
FAR_BELOW_TARGET = "Muito abaixo da meta"
CLASSES = (NO_TARGET, ABOVE_TARGET, ON_TARGET, BELOW_TARGET, FAR_BELOW_TARGET)
CLASS_WIDTH = 5

# The published trend labels.
IMPROVED = "Melhorou"
WORSENED = "Piorou"
STABLE = "Estável"


def is_percentage(value: Column) -> Column:
    return value.between(0, 100)


def valid_percentage(value: Column) -> Column:
    """Return the value if it is within 0-100, otherwise null."""
    return F.when(is_percentage(value), value)


def clamp_percentage(estimate: Column) -> Column:
    """Clamp an estimated percentage to 0-100, preserving nulls."""
    return F.when(estimate < 0, 0.0).when(estimate > 100, 100.0).otherwise(estimate)


def target_for_year(
    year_column: str = "ano", columns: Mapping[int, str] = TARGET_COLUMNS
) -> Column:
    """Return the target for each row's year, or null if that year has no target column."""
    branches = " ".join(
        f"WHEN {target_year:d} THEN {quoted(name)}"
        for target_year, name in columns.items()
    )
    return F.expr(f"CASE {quoted(year_column)} {branches} END")


def gap(actual: Column, target: Column) -> Column:
    """Return `actual - target`, rounded to two decimal places."""
    return F.bround(difference(actual, target), 2)


def attainment(actual: Column, target: Column) -> Column:
    """Return `actual` as a percentage of `target` to one decimal place, or null if `target` is zero."""
    return percent(actual, target)


def percent_change(old: Column, new: Column) -> Column:
    """Return the percentage change from `old` to `new` to one decimal place, or null if `old` is zero."""
    return percent(new - old, old)


def meets_target(actual: Column, target: Column | float) -> Column:
    """Check whether the target is met. The result is false if either value is null."""
    return F.ifnull(actual >= target, F.lit(False))


def performance_class(rounded_gap: Column, width: float = CLASS_WIDTH) -> Column:
    """Map a gap to its performance class. Takes the rounded gap so that the label matches the reported value."""
    return first_match(
        {
            FAR_BELOW_TARGET: rounded_gap < -width,
            BELOW_TARGET: rounded_gap < 0,
            ON_TARGET: rounded_gap < width,
            ABOVE_TARGET: rounded_gap.isNotNull(),
        },
        otherwise=NO_TARGET,
    )


def trend(rounded_change: Column, null_label: str | None = STABLE) -> Column:
    """Map a change to its trend label. Null changes get `null_label`, which defaults to stable."""
    return first_match(
        {
            IMPROVED: rounded_change > 0,
            WORSENED: rounded_change < 0,
            STABLE: rounded_change == 0,
        },
        otherwise=null_label,
    )
