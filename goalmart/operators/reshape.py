"""Helpers for filtering rows, selecting columns and pivoting by year."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmart.errors import JobError
from goalmart.functions.columns import any_null
from goalmart.operators.frames import filter_after


def filter_by_year(
    df: DataFrame, year: int, networks: Iterable[int] | None = None
) -> DataFrame:
    """Filter to one year and, optionally, to the given networks."""
    year_df = df.where(F.col("ano") == year)
    return year_df if networks is None else filter_by_networks(year_df, networks)


def filter_by_years(df: DataFrame, years: Iterable[int]) -> DataFrame:
    return df.where(F.col("ano").isin(list(years)))


def filter_by_networks(df: DataFrame, networks: Iterable[int]) -> DataFrame:
    return df.where(F.col("rede").isin(list(networks)))


def columns_containing(df: DataFrame, substring: str) -> list[str]:
    return [name for name in df.columns if substring in name]


def drop_incomplete_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return filter_after(df, ~any_null(columns))


def distinct_years(df: DataFrame) -> list[int]:
    """Return the distinct years in ascending order. Raise `JobError` if they exceed Spark's pivot value limit."""
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    year_rows = (
        df.select("ano")
        .where("ano IS NOT NULL")
        .distinct()
        .orderBy("ano")
        .take(max_values + 1)
    )
    if len(year_rows) > max_values:
        raise JobError(
            f"more than {max_values} different years cannot be laid side by side"
        )
    return [row.ano for row in year_rows]


def pivot_years(
    df: DataFrame, entity_col: str, value_col: str, years: Sequence[int], prefix: str
) -> DataFrame:
    """Pivot one row per entity and year into one row per entity, with a `<prefix><year>` column for each year."""
    pivoted_df = df.groupBy(entity_col).pivot("ano", list(years)).agg(F.max(value_col))
    return pivoted_df.toDF(entity_col, *(f"{prefix}{year}" for year in years))
