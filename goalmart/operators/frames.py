"""Helpers for building and combining DataFrames and controlling their partitioning, caching and evaluation."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from goalmart.functions.columns import explode_structs, record
from goalmart.session import get_parallelism

# A task may hold a memory page for each partition it has read, so limit the partitions per task.
_PARTITIONS_PER_TASK = 8
_ROWS_PER_TASK = 2000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union like `union_all`, prepending a `label_col` column with each DataFrame's name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as manifest entries.

    Passing them as an Arrow table avoids Python workers and gives Spark an accurate size estimate.
    """
    rows, struct_type = list(rows), (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def snapshot(report: DataFrame) -> DataFrame:
    """Eagerly evaluate a small report (one row per table or check) so that later writes cannot change it."""
    return create_small_df(report.sparkSession, report.collect(), report.schema)


def aggregate_to_rows(rows: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Evaluate structs of aggregate expressions in a single pass, returning one row per struct."""
    return rows.agg(F.array(*agg_structs).alias("lines")).select(F.inline("lines"))


def with_costly_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once, even when filtered on.

    Predicate pushdown copies a projection's expressions into the filter, which evaluates them again.
    Spark cannot do that with a generator's output, so the columns come from a single-row generator.
    """
    return rows.select("*", explode_structs([record(**columns)]))


def filter_after(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, so that expensive columns are not recomputed for the filter."""
    return (
        with_costly_columns(rows, _is_kept=condition).where("_is_kept").drop("_is_kept")
    )


def repartition_if_needed(rows: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    An input with at least as many partitions as cores is returned unchanged, without a shuffle.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores) if rows.rdd.getNumPartitions() < num_cores else rows
    )


def gathered(rows: DataFrame, input_rows: int = 0) -> DataFrame:
    """Coalesce a small stage into fewer tasks without a shuffle, while still using all cores.

    Every task and file costs driver memory, however few rows it has. Pass `input_rows` if the stage's memory
    use grows with the job's input, so that a large job keeps its full parallelism.
    """
    spark = rows.sparkSession
    min_partitions = max(
        spark.sparkContext.defaultParallelism,
        -(-get_parallelism(spark) // _PARTITIONS_PER_TASK),
    )
    return rows.coalesce(max(min_partitions, input_rows // _ROWS_PER_TASK))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame within the context. Cached blocks lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
