"""Entry points that run each streaming job to completion on a folder of input tables and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmart import catalog
from goalmart.literacy import (
    EVENT_FIELDS,
    MEASUREMENT,
    MUNICIPAL_RESULTS,
    MUNICIPAL_TARGETS,
)
from goalmart.sources.dataset import Dataset
from goalmart.sources.event_files import EVENT_SUFFIX
from goalmart.sources.lake import Lake
from goalmart.streaming import consumer, file_metrics, followers, scorecard
from goalmart.streaming.runner import finish


def _consumed(data: Dataset) -> Lake:
    lake = Lake.scratch(data.spark)
    consumer.run_consumer(lake, data.event_inbox(), every=None)
    return lake


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inbox and return the Bronze events, each with its count of unknown keys."""
    events_df = consumer.read_events(_consumed(Dataset(spark, data_dir)))
    extra_keys = F.size("_extra").cast("bigint").alias("extra_keys")
    return events_df.select(
        *EVENT_FIELDS,
        extra_keys,
        "_source_file",
        "_job_version",
        "_ingestion_timestamp"
    )


def stream_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and current location of every inbox file, including corrupt ones."""
    data = Dataset(spark, data_dir)
    return consumer.reconcile_files(_consumed(data), data.event_inbox())


def stream_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files rejected by the consumer, so their producers can investigate."""
    return consumer.get_rejected_files(_consumed(Dataset(spark, data_dir)))


def stream_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON keys and value types seen in incoming events, to detect upstream schema drift."""
    lake = Lake.scratch(spark)
    finish(
        file_metrics.start_key_tracking(
            lake, Dataset(spark, data_dir).event_inbox().stream(EVENT_SUFFIX)
        )
    )
    return lake.read(catalog.EVENT_KEYS)


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consumer metrics per poll: file count, valid event count and the running total of valid events."""
    lake = Lake.scratch(spark)
    finish(
        file_metrics.start_poll_metrics(
            lake, Dataset(spark, data_dir).event_inbox().stream(EVENT_SUFFIX)
        )
    )
    return file_metrics.read_poll_metrics(lake)


def stream_dedup_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed Silver events, with replays deduplicated and invalid rows quarantined."""
    lake = Lake.scratch(spark)
    finish(
        *followers.start_silver_events(lake, Dataset(spark, data_dir).event_stream())
    )
    return lake.read_so_far(catalog.REFINED_EVENTS)


def stream_latest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest measurement and target for each municipality."""
    lake = Lake.scratch(spark)
    finish(followers.start_latest_rates(lake, Dataset(spark, data_dir).event_stream()))
    return lake.read(catalog.LATEST_RATES)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts and rate statistics per event-time hour and event type."""
    lake = Lake.scratch(spark)
    finish(
        followers.start_hourly_activity(lake, Dataset(spark, data_dir).event_stream())
    )
    return lake.read(catalog.HOURLY_ACTIVITY)


def stream_state_moving_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-day moving average of measurements per state and day."""
    data = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    finish(
        followers.start_moving_means(
            lake,
            followers.deduplicate_event_stream(data.event_stream(), MEASUREMENT),
            data.register(),
        )
    )
    return lake.read(catalog.MOVING_AVERAGES).select(
        "sigla_uf", "last_day", "measurements", "mean_rate"
    )


def stream_target_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each measurement below its municipality's effective target by more than the margin."""
    data = Dataset(spark, data_dir)
    lake = data.silver_lake(MUNICIPAL_TARGETS)
    finish(
        followers.start_target_alerts(
            lake, followers.deduplicate_event_stream(data.event_stream(), MEASUREMENT)
        )
    )
    return lake.read_so_far(catalog.TARGET_ALERTS)


def stream_inbox_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the historical events and the inbox through Bronze and Silver, and return the live scorecard."""
    data = Dataset(spark, data_dir)
    lake = data.silver_lake(MUNICIPAL_RESULTS, MUNICIPAL_TARGETS)
    consumer.import_events(lake, data.events())
    scorecard.run_inbox_to_scorecard(lake, data.event_inbox())
    return scorecard.read_scorecard(lake)
