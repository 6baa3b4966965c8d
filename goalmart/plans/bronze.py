"""Bronze layer: ingest raw CSV sources as string columns, adding only lineage metadata."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from goalmart.catalog import bronze_table
from goalmart.errors import TABLE_FAILURES, summarize_error
from goalmart.functions.columns import column, null_count, total
from goalmart.literacy import SOURCES, Source
from goalmart.operators.frames import create_small_df
from goalmart.operators.lineage import add_lineage, non_lineage_columns
from goalmart.session import run_concurrently
from goalmart.sources.csv_files import read_csv
from goalmart.sources.lake import Lake
from goalmart.status import ERROR, OK

log = logging.getLogger(__name__)

_MANIFEST_SCHEMA = """
    fonte string, arquivo_csv string, registros bigint, null_cells bigint, characters bigint,
    status string, detalhe string"""


def ingest_source(lake: Lake, source_folder: str, source: Source) -> DataFrame:
    """Overwrite a Bronze table from its CSV source and return the written table."""
    raw_df = read_csv(lake.spark, f"{source_folder}/{source.csv_name}")
    return lake.replace(
        bronze_table(source), add_lineage(raw_df, F.lit(source.csv_name))
    )


def _collect_load_metrics(df: DataFrame) -> Row:
    """Count rows, null cells and characters, which can be reconciled with the source to detect truncation."""
    data_cols = non_lineage_columns(df)
    char_count = F.length(F.concat_ws("", *map(column, data_cols)))
    return df.agg(F.count("*"), total(null_count(data_cols)), total(char_count)).first()


def run_bronze(
    lake: Lake, source_folder: str, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Load all sources and return a manifest with one row per source.

    A missing or unreadable source is reported as an error and keeps its existing table; other sources still load.
    """

    def load_source(source: Source) -> tuple:
        try:
            metrics = _collect_load_metrics(ingest_source(lake, source_folder, source))
        except TABLE_FAILURES as error:
            log.error("cannot load %s: %s", source.csv_name, summarize_error(error))
            return (
                source.name,
                source.csv_name,
                None,
                None,
                None,
                ERROR,
                summarize_error(error),
            )
        return source.name, source.csv_name, *metrics, OK, None

    return create_small_df(
        lake.spark,
        run_concurrently(lake.spark, load_source, sources).values(),
        _MANIFEST_SCHEMA,
    )
