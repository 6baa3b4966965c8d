"""Monitoring queries based on file listings, run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from goalmart.monitoring import alerts, health, inventory
from goalmart.sources.dataset import Dataset


def _table_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.table_states(Dataset(spark, data_dir).inventory())


def layer_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the presence, readability, row count and size of every lake table at each daily listing."""
    return inventory.check_layer_health(_table_states(spark, data_dir))


def table_freshness(
    spark: SparkSession, data_dir: str, max_age_hours: float = alerts.MAX_AGE_HOURS
) -> DataFrame:
    """Report the age of every lake table at each listing, with an alert for stale tables."""
    return inventory.check_freshness(_table_states(spark, data_dir), max_age_hours)


def repeated_load_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lake tables whose daily load failed at least twice in a row."""
    return inventory.failure_streaks(_table_states(spark, data_dir))


def stream_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending and processed event files, with a warning if the consumer appears stalled."""
    dataset = Dataset(spark, data_dir)
    return health.check_backlog(dataset.event_inbox(), dataset.events())
