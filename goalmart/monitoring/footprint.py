"""Storage usage metrics for tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmart.catalog import bronze_table
from goalmart.literacy import SOURCES, Source
from goalmart.operators.frames import create_small_df
from goalmart.session import run_concurrently
from goalmart.sources.csv_files import read_csv
from goalmart.sources.lake import Lake
from goalmart.sources.storage import get_file_stats

_AUDIT_SCHEMA = """
    fonte string, csv_rows bigint, parquet_rows bigint, rows_preserved boolean,
    csv_bytes bigint, parquet_bytes bigint"""


def audit_storage(
    lake: Lake, source_dir: str, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Compare each source's row count and size as CSV and as Bronze Parquet, and report the space saved."""
    spark = lake.spark

    def measure_source(source: Source) -> tuple:
        csv_path = f"{source_dir}/{source.csv_name}"
        table = bronze_table(source)
        csv_rows = read_csv(spark, csv_path).count()
        parquet_rows = lake.read(table).count()
        sizes = (
            get_file_stats(spark, *paths).size_bytes
            for paths in ([csv_path], lake.folders(table))
        )
        return source.name, csv_rows, parquet_rows, csv_rows == parquet_rows, *sizes

    audit_df = create_small_df(
        spark, run_concurrently(spark, measure_source, sources).values(), _AUDIT_SCHEMA
    )
    return audit_df.withColumn(
        "reducao_pct", 100 * (1 - F.try_divide("parquet_bytes", "csv_bytes"))
    )
