"""A directory of input tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from goalmart.catalog import SILVER
from goalmart.literacy import EVENT_SCHEMA, REGISTRY_SCHEMA, SOURCES, AreaLevel, Source
from goalmart.operators.cleaning import clean_rows, cast_and_drop_null_keys, typed_rows
from goalmart.session import run_concurrently
from goalmart.sources.inbox import PackedInbox
from goalmart.sources.lake import Lake
from goalmart.sources.parquet_stream import stream_parquet

EVENT_TABLE = "streaming_eventos"

_INVENTORY_SCHEMA = """
    file_path string, listed_at timestamp, camada string, tabela string,
    size_bytes bigint, modified_at timestamp, row_count bigint"""


class Dataset:
    """Input tables for the named queries. See the README for the tables and their columns."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table, inferring the schema from its files."""
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(self.path(name))
        return self._opened[name]

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return run_concurrently(self.spark, self.table, names)

    def sources(self, *extra_tables: str) -> dict[str, DataFrame]:
        """Return the five raw source tables and any `extra_tables`, keyed by name."""
        return self.tables([*(source.name for source in SOURCES), *extra_tables])

    def typed(self, sources: Iterable[Source] = SOURCES) -> dict[str, DataFrame]:
        """Return each source cast to its column types, keyed by name."""
        by_name = {source.name: source for source in sources}
        return {
            name: typed_rows(df, by_name[name])
            for name, df in self.tables(by_name).items()
        }

    def keyed(self, source: Source) -> DataFrame:
        return cast_and_drop_null_keys(self.table(source.name), source)

    def clean(self, source: Source) -> DataFrame:
        return clean_rows(self.table(source.name), source)

    def results_and_targets(self, level: AreaLevel) -> tuple[DataFrame, DataFrame]:
        """Return the cleaned results and targets for an area level."""
        results_df, targets_df = run_concurrently(
            self.spark, self.clean, (level.results, level.targets)
        ).values()
        return results_df, targets_df

    def silver_lake(self, *sources: Source) -> Lake:
        """Create a scratch lake with the cleaned sources loaded into its Silver layer."""
        lake = Lake.scratch(self.spark)
        run_concurrently(
            self.spark,
            lambda source: lake.replace(SILVER[source.name], self.clean(source)),
            sources,
        )
        return lake

    def register(self) -> DataFrame:
        """Read the municipality registry: one row per municipality with its state, region and socioeconomic profile."""
        return self.spark.read.schema(REGISTRY_SCHEMA).parquet(
            self.path("municipality_profile")
        )

    def events(self) -> DataFrame:
        return self.spark.read.schema(EVENT_SCHEMA).parquet(self.path(EVENT_TABLE))

    def event_stream(self) -> DataFrame:
        return stream_parquet(self.spark, self.path(EVENT_TABLE), EVENT_SCHEMA)

    def event_inbox(self) -> PackedInbox:
        return PackedInbox(self.spark, self.path("event_files"))

    def deliveries(self) -> DataFrame:
        return PackedInbox(self.spark, self.path("csv_deliveries")).files()

    def inventory(self) -> DataFrame:
        return self.spark.read.schema(_INVENTORY_SCHEMA).parquet(
            self.path("lake_inventory")
        )
