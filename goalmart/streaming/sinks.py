"""Sinks that write streaming micro-batches to the lake.

Spark replays an interrupted micro-batch, so every sink is idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from goalmart.sources.lake import Lake, Table
from goalmart.streaming.runner import start


def _write_to_noop_sink(batch_df: DataFrame) -> None:
    # Streaming state is updated only when the batch's rows are consumed.
    batch_df.write.format("noop").mode("append").save()


def write_appends(
    stream_df: DataFrame, lake: Lake, table: Table, trigger_interval: str | None
) -> StreamingQuery:
    """Append each micro-batch to the table exactly once."""
    lake.require_checkpoint(table)

    def append_batch(batch_df: DataFrame, batch_name: str) -> None:
        if not lake.append_once(table, batch_df, batch_name):
            _write_to_noop_sink(batch_df)

    return start(stream_df, lake, table, append_batch, trigger_interval)


def write_increments(
    stream_df: DataFrame,
    lake: Lake,
    table: Table,
    trigger_interval: str | None,
    build_increment: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Apply each micro-batch's increment exactly once to a table with a merge function, writing only changed keys."""

    def write_increment(batch_df: DataFrame, batch_name: str) -> None:
        if lake.progress(table).get("batch") == batch_name:
            _write_to_noop_sink(batch_df)
        else:
            lake.add(table, build_increment(batch_df), batch=batch_name)

    return start(stream_df, lake, table, write_increment, trigger_interval)
