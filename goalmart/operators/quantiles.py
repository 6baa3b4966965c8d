"""Exact order statistics without collecting a group's values in a single task.

Spark's `percentile` holds every distinct value of a group in one task's memory. `value_ranks`
instead sorts the distinct values across the cluster; the other functions aggregate its output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalmart.operators.ordered import group_total, running_total, scan, range_partition


def value_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct non-null `value` of the double column `value_col`.

    `copies` is the value's frequency and `at_or_below` its cumulative frequency. `n` and
    `value_sum` are the group's row count and sum.
    """
    counts_df = df.groupBy(*group_cols, F.col(value_col).alias("value")).agg(
        F.count(value_col).alias("copies")
    )
    frequency = F.col("copies")
    return scan(
        range_partition(counts_df.where(frequency > 0), [*group_cols, "value"]),
        group_cols,
        at_or_below=running_total(frequency),
        n=group_total(frequency),
        value_sum=group_total(F.col("value") * frequency),
    )


def quantile(fraction: float) -> Column:
    """Return an aggregate for the value at zero-based position `fraction * (n - 1)`, interpolating linearly."""
    value = F.col("value")
    at_or_below = F.col("at_or_below")
    position = (F.col("n") - 1) * fraction
    lower = F.min(F.when(at_or_below > F.floor(position), value))
    upper = F.min(F.when(at_or_below > F.ceil(position), value))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def _is_constant() -> Column:
    return F.min("value") == F.max("value")


def mean() -> Column:
    """Return an aggregate for the mean."""
    return F.when(_is_constant(), F.min("value")).otherwise(
        F.max("value_sum") / F.max("n")
    )


def sample_stddev() -> Column:
    """Return an aggregate for the sample standard deviation, which is null for fewer than two values."""
    sum_of_squares = F.sum(
        F.col("copies") * F.pow(F.col("value") - F.col("value_sum") / F.col("n"), 2)
    )
    return F.sqrt(
        F.try_divide(
            F.when(_is_constant(), 0.0).otherwise(sum_of_squares), F.max("n") - 1
        )
    )


def gini() -> Column:
    """Return an aggregate for the Gini coefficient, which is null if the values sum to zero.

    In the sum of pairwise differences, a value is added once for each smaller value and
    subtracted once for each greater one, so using its rank avoids generating the pairs.
    """
    frequency = F.col("copies")
    at_or_below = F.col("at_or_below")
    n = F.col("n")
    num_smaller = at_or_below - frequency
    num_greater = n - at_or_below
    return F.try_divide(
        F.sum(F.col("value") * frequency * (num_smaller - num_greater)),
        F.max(n * F.col("value_sum")),
    )
