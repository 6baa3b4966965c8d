"""Shared model input in wide format: one row per municipality and one column per year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalmart.functions.columns import sum_of
from goalmart.operators.reshape import filter_by_years, pivot_years
from goalmart.operators.yearly import plausible_rates


def rate_in(year: int) -> Column:
    return F.col(f"rate_{year}")


def rate_history(results: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot each municipality's plausible rates into one column per year, with null for missing years."""
    return pivot_years(
        plausible_rates(filter_by_years(results, years)),
        "id_municipio",
        "rate",
        years,
        prefix="rate_",
    )


def count_non_null(columns: Sequence[Column]) -> Column:
    """Return the row-wise count of non-null values across `columns`."""
    return sum_of(F.isnotnull(column).cast("int") for column in columns)


def mean_non_null(columns: Sequence[Column]) -> Column:
    """Return the row-wise mean of `columns`, ignoring nulls."""
    return F.try_divide(sum_of(map(F.zeroifnull, columns)), count_non_null(columns))
