"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from goalmart.session import default_settings
from goalmart.sources.lake import Lake, Table

# Events may arrive weeks late, so state is never evicted. RocksDB keeps it on disk, off the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise RocksDB preallocates megabytes of disk for every partition, regardless of state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def start(
    stream_df: DataFrame,
    lake: Lake,
    table: Table,
    write_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start the query for `table`, calling `write_batch` with each micro-batch's new or updated rows and its name.

    The batch name is stable when a batch is replayed after a crash, but differs under a new checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, f"{query_id}-{batch_id:010d}")

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with default_settings(lake.spark, _STATE_STORE_SETTINGS):
        return (
            writer.option("checkpointLocation", lake.checkpoint(table))
            .trigger(**trigger)
            .start()
        )


def finish(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the others."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
