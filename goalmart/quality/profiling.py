"""Data profiling. All statistics are exact, and each table is scanned once."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from goalmart.functions.columns import (
    column,
    first_match,
    explode_structs,
    record,
    total,
)
from goalmart.functions.decimals import percent
from goalmart.functions.parsing import number, plain_integer
from goalmart.literacy import Source
from goalmart.operators import quantiles
from goalmart.operators.cleaning import cast_expressions
from goalmart.operators.frames import create_small_df, union_all
from goalmart.operators.joins import key_presence
from goalmart.quality.checks import null_counts

_COLUMN_METADATA_SCHEMA = "place int, fonte string, coluna string, column_no bigint, data_type string, colunas bigint"


def _unpivot_tables(
    tables: Mapping[str, DataFrame], value_fn: Callable[[StructField], Column]
) -> tuple[DataFrame, DataFrame]:
    """Return the tables' column metadata and their values unpivoted into `valor`, linked by the compact id `place`."""
    metadata, long_dfs = [], []
    for table_name, df in tables.items():
        exploded = df.select(
            F.posexplode(F.array(*map(value_fn, df.schema))).alias("place", "valor")
        )
        long_dfs.append(exploded.withColumn("place", F.col("place") + len(metadata)))
        for position, (column_name, data_type) in enumerate(df.dtypes, 1):
            metadata.append(
                (
                    len(metadata),
                    table_name,
                    column_name,
                    position,
                    data_type,
                    len(df.columns),
                )
            )
    return create_small_df(
        long_dfs[0].sparkSession, metadata, _COLUMN_METADATA_SCHEMA
    ), union_all(long_dfs)


def _to_normalized_string(stored: StructField) -> Column:
    value = column(stored.name)
    # Adding zero normalizes -0.0 to 0.0. The two are equal but cast to different strings.
    return (
        value + 0 if isinstance(stored.dataType, DoubleType | FloatType) else value
    ).cast("string")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column with its position, type, distinct count and maximum string length."""
    metadata_df, long_df = _unpivot_tables(tables, _to_normalized_string)
    stats_df = (
        long_df.groupBy("place", "valor")
        .count()
        .groupBy("place")
        .agg(
            F.sum("count").alias("rows"),
            F.count("valor").alias("values"),
            F.max(F.length("valor")).alias("longest"),
        )
    )
    return (
        union_all([metadata_df, stats_df])
        .groupBy("place")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("fonte", "coluna", "column_no", "data_type")
            ),
            total("rows").alias("registros"),
            F.max("colunas").alias("colunas"),
            total("values").alias("distinct_values"),
            F.when(F.max("data_type") == "string", F.max("longest"))
            .cast("bigint")
            .alias("longest"),
        )
        .drop("place")
    )


def numeric_summary(
    tables: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of `columns` in each table."""
    measures = {name: df.select(*map(column, columns)) for name, df in tables.items()}
    metadata_df, long_df = _unpivot_tables(
        measures, lambda stored: column(stored.name).cast("double")
    )
    statistics = {
        "n": F.max("n"),
        "mean": quantiles.mean(),
        "std": quantiles.sample_stddev(),
        "minimum": F.min("value"),
        "q1": quantiles.quantile(0.25),
        "median": quantiles.quantile(0.5),
        "q3": quantiles.quantile(0.75),
        "maximum": F.max("value"),
    }
    ranks = quantiles.value_ranks(
        long_df.where("valor IS NOT NULL"), ["place"], "valor"
    )
    summary = ranks.groupBy("place").agg(
        *(statistic.alias(name) for name, statistic in statistics.items())
    )
    return (
        metadata_df.join(summary, "place", "left")
        .select("fonte", "coluna", *statistics)
        .fillna({"n": 0})
    )


def profile_nulls_by_year(df: DataFrame) -> DataFrame:
    """Return the columns with nulls in each year, with their yearly and overall null percentages."""
    nulls = F.col("nulos")
    row_count = F.col("registros")
    column_window = Window.partitionBy("coluna")
    table_pct = percent(
        F.sum(nulls).over(column_window), F.sum(row_count).over(column_window)
    )
    return (
        null_counts(df, ["ano"])
        .withColumns({"pct": percent(nulls, row_count), "table_pct": table_pct})
        .where(nulls > 0)
    )


def _unpivot_as_strings(
    df: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot `columns` into `coluna` (the column name) and `valor` (its value as a string)."""
    structs = (
        record(coluna=F.lit(name), valor=column(name).cast("string"))
        for name in columns
    )
    return df.select(*id_columns, explode_structs(structs))


def count_column_values(
    df: DataFrame, columns: Sequence[str], entity_key: str
) -> DataFrame:
    """Count rows and distinct entities for each non-empty value in `columns`, skipping missing columns."""
    return (
        _unpivot_as_strings(
            df, [name for name in columns if name in df.columns], entity_key
        )
        .where("valor <> ''")
        .groupBy("coluna", "valor")
        .agg(
            F.count("*").alias("registros"),
            F.count_distinct(entity_key).alias("entities"),
        )
    )


def infer_column_types(
    long_df: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Infer the narrowest type that fits every `valor` of each `coluna`, with the maximum for numeric columns."""
    non_null_count = F.count("valor")
    value = number(F.col("valor"))
    is_integer = F.count(plain_integer(F.col("valor"))) == non_null_count
    is_numeric = F.count(value) == non_null_count
    type_conditions = {
        "empty": non_null_count == 0,
        "bigint": is_integer,
        "double": is_numeric,
    }
    return long_df.groupBy(*group_columns, "coluna").agg(
        non_null_count.alias("filled"),
        first_match(type_conditions, otherwise="string").alias("inferred_type"),
        F.when(is_numeric, F.max(value)).alias("maximum"),
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast the columns of an all-string DataFrame that contain only numbers. Intended for exploring a new source."""
    parsers = {"bigint": plain_integer, "double": number}
    types = dict(
        infer_column_types(_unpivot_as_strings(df, df.columns))
        .select("coluna", "inferred_type")
        .collect()
    )
    return df.withColumns(
        {
            name: parsers[dtype](column(name))
            for name, dtype in types.items()
            if dtype in parsers
        }
    )


def profile_cast_failures(bronze_df: DataFrame, source: Source) -> DataFrame:
    """Report non-null inputs, values cast to null and the most frequent failing value for each cast column.

    Rows are first grouped by their array of failing values. Most rows have none, so few groups need unpivoting.
    """
    casts = cast_expressions(bronze_df.columns, source)
    failed_values = F.array(
        *(
            F.when(F.isnull(cast_expr), column(name))
            for name, cast_expr in casts.items()
        )
    )
    non_null_counts = F.array(*(F.count(column(name)) for name in casts))
    observed_df = (
        bronze_df.groupBy(failed_values.alias("lost_text"))
        .agg(F.lit(list(casts)).alias("coluna"), non_null_counts.alias("cells"))
        .select(F.inline(F.arrays_zip("coluna", "lost_text", "cells")))
    )
    defaults_df = create_small_df(
        bronze_df.sparkSession,
        [(name, 0) for name in casts],
        "coluna string, cells bigint",
    )
    counts = (
        union_all([observed_df, defaults_df])
        .groupBy("coluna", "lost_text")
        .agg(F.sum("cells").alias("cells"))
    )
    value_count = F.col("cells")
    failure_count = F.when(F.isnotnull("lost_text"), value_count).otherwise(0)
    return counts.groupBy("coluna").agg(
        F.sum(value_count).alias("filled"),
        F.sum(value_count - failure_count).alias("parsed"),
        F.sum(failure_count).alias("lost"),
        F.min_by("lost_text", F.struct(-failure_count, "lost_text")).alias(
            "commonest_lost"
        ),
        F.max(failure_count).alias("commonest_count"),
    )


def count_entity_overlap(
    results: DataFrame, targets: DataFrame, entity_key: str
) -> DataFrame:
    """Return one row counting the entities in results, in targets, in both and in only one of the two."""
    has_results = F.col("left_rows") > 0
    has_targets = F.col("right_rows") > 0
    return key_presence(results, entity_key, targets, entity_key).agg(
        F.count_if(has_results).alias("in_results"),
        F.count_if(has_targets).alias("in_targets"),
        F.count_if(has_results & has_targets).alias("in_both"),
        F.count_if(~has_targets).alias("results_only"),
        F.count_if(~has_results).alias("targets_only"),
    )


def entity_coverage(
    results: DataFrame, targets: DataFrame, registry: DataFrame, entity_key: str
) -> DataFrame:
    """List each entity in results or targets with where it appears, its row counts and whether it is registered."""
    side_conditions = {
        "results_only": F.col("right_rows") == 0,
        "targets_only": F.col("left_rows") == 0,
    }
    return (
        key_presence(results, entity_key, targets, entity_key)
        .join(registry.select(entity_key), F.col("key") == F.col(entity_key), "left")
        .select(
            F.col("key").alias(entity_key),
            first_match(side_conditions, otherwise="both").alias("side"),
            F.col("left_rows").alias("result_rows"),
            F.col("right_rows").alias("target_rows"),
            F.isnotnull(entity_key).alias("registered"),
        )
    )
