"""Lineage columns that record the ingestion time, source file and loader version of each Bronze row."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalmart.functions.utc import iso_utc

LOADER_VERSION = "1.0.0"
LINEAGE_COLUMNS = ("_ingestion_timestamp", "_source_file", "_job_version")

# Name of the version column written by other loaders.
_ALT_VERSION_COLUMN = "_pipeline_version"


def add_lineage(
    df: DataFrame, source_file: Column, loaded_at: datetime | None = None
) -> DataFrame:
    """Add the source file, the loader version and an ingestion timestamp shared by the whole load."""
    return df.withColumns(
        {
            "_ingestion_timestamp": F.lit(iso_utc(loaded_at)),
            "_source_file": source_file,
            "_job_version": F.lit(LOADER_VERSION),
        }
    )


def non_lineage_columns(df: DataFrame) -> list[str]:
    """Return the names of all non-lineage columns."""
    return [
        name
        for name in df.columns
        if name not in (*LINEAGE_COLUMNS, _ALT_VERSION_COLUMN)
    ]


def drop_lineage(df: DataFrame) -> DataFrame:
    """Drop any lineage columns that are present."""
    return df.drop(*LINEAGE_COLUMNS, _ALT_VERSION_COLUMN)
