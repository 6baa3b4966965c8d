"""Streaming jobs that compute metrics on raw event files, read from a packed inbox or the archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from goalmart.catalog import EVENT_KEYS, POLLS
from goalmart.functions.utc import period_start
from goalmart.operators.ordered import running_total, scan, range_partition
from goalmart.sources.event_files import DECLARED_KEYS, extract_json_keys, parse_files
from goalmart.sources.lake import Lake
from goalmart.streaming.consumer import POLL_SECONDS
from goalmart.streaming.sinks import write_increments


def start_key_tracking(
    lake: Lake, files_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track how often each JSON key and value type occurs in events, and when it was first and last seen."""
    key_stats_df = (
        extract_json_keys(parse_files(files_df))
        .groupBy("json_key", "json_type")
        .agg(
            F.count("*").alias("files"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
            F.col("json_key").isin(*DECLARED_KEYS).alias("declared"),
        )
    )
    return write_increments(key_stats_df, lake, EVENT_KEYS, every)


def start_poll_metrics(
    lake: Lake,
    files_df: DataFrame,
    every: str | None = None,
    poll_seconds: int = POLL_SECONDS,
) -> StreamingQuery:
    """Count files and valid events per poll window. Windows use arrival time, so batching does not affect them."""
    file_count = F.count("*")
    valid_count = F.count("members")
    polls_df = (
        parse_files(files_df)
        .groupBy(period_start("modified_at", poll_seconds).alias("poll_start"))
        .agg(
            file_count.alias("files"),
            valid_count.alias("valid_events"),
            (file_count - valid_count).alias("rejected"),
            (valid_count == 0).alias("nothing_written"),
        )
    )
    return write_increments(polls_df, lake, POLLS, every)


def read_poll_metrics(lake: Lake) -> DataFrame:
    """Read the poll metrics with a running total of valid events in `accumulated`.

    The total is computed on read because one late file changes every subsequent total.
    """
    polls_df = lake.read(POLLS)
    cumulative_df = scan(
        range_partition(polls_df, ["poll_start"]),
        accumulated=running_total(F.col("valid_events")),
    )
    return cumulative_df.select(*polls_df.columns, "accumulated")
