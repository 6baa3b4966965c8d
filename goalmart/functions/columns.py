"""Helpers for referencing columns and combining column expressions."""

from collections.abc import Callable, Hashable, Iterable, Mapping
from functools import lru_cache, reduce
from operator import add, and_, or_

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain spaces, dots or backticks, such as one from a CSV header."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return F.col(quoted(name))


@lru_cache(maxsize=512)
def _cached_column_expr(
    context: SparkContext,
    function: Callable[..., Column],
    name: str,
    *options: Hashable
) -> Column:
    value = function(column(name), *options)
    # Repeating the expression triggers subexpression elimination, so Spark evaluates it once in its own generated
    # method. If inlined, the parsing code for a wide table would exceed the JVM's 8 KB JIT compilation limit.
    return F.least(value, value)


def cached_column_expr(
    function: Callable[..., Column], name: str, *options: Hashable
) -> Column:
    """Apply `function` to the named column and cache the expression per Spark context.

    Intended for functions applied to every column of a wide table. Each step of building an expression
    is a JVM call, and the sources share most column names, so caching avoids repeating those calls.
    """
    return _cached_column_expr(SparkContext.getOrCreate(), function, name, *options)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def sum_of(values: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(add, values, F.lit(0))


def any_null(column_names: Iterable[str]) -> Column:
    return any_of(F.isnull(quoted(name)) for name in column_names)


def null_count(column_names: Iterable[str]) -> Column:
    """Count the nulls in each row across the named columns."""
    zero, one = F.lit(0), F.lit(1)
    return sum_of(F.nvl2(quoted(name), zero, one) for name in column_names)


def total(value: Column | str) -> Column:
    """Return the aggregate sum, or 0 if the group has no non-null values."""
    return F.zeroifnull(F.sum(value))


def first_match(
    conditions_by_label: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Build a CASE WHEN expression that returns the first label whose condition is true."""
    (label, condition), *remaining = conditions_by_label.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def record(**fields: Column) -> Column:
    """Build a struct with the given named fields."""
    return F.named_struct(
        *(arg for name, value in fields.items() for arg in (F.lit(name), value))
    )


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode each input row into one row per struct."""
    return F.inline(F.array(*structs))
