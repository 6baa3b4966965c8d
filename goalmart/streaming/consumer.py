"""Ingestion of JSON event files from an inbox into the Bronze event table and the archive."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from goalmart.catalog import EVENT_ARCHIVE, EVENT_INBOX, EVENTS, INGESTED_FILE_NAMES
from goalmart.functions.columns import first_match
from goalmart.functions.json_text import exceeds_parser_limits
from goalmart.operators.frames import cached, repartition_if_needed, union_labelled
from goalmart.operators.lineage import add_lineage
from goalmart.sources.event_files import EVENT_SUFFIX, extract_events, parse_files
from goalmart.sources.inbox import Inbox
from goalmart.sources.lake import Lake
from goalmart.streaming.runner import finish, start

log = logging.getLogger(__name__)

POLL_SECONDS = 3
POLL_INTERVAL = f"{POLL_SECONDS} seconds"

STORED = "stored"
REJECTED = "rejected"
OVER_LIMIT = "over_limit"


def read_events(lake: Lake) -> DataFrame:
    """Read the Bronze event table. Batch schemas are merged by column name, with nulls for missing columns."""
    return lake.read_so_far(EVENTS)


def read_archive(lake: Lake) -> DataFrame:
    """Read the archive of consumed files, each with its original name and body and its `outcome`."""
    return lake.read_so_far(EVENT_ARCHIVE)


def _index(lake: Lake, events_df: DataFrame) -> None:
    lake.add(
        INGESTED_FILE_NAMES,
        events_df.select(F.col("_source_file").cast("string")).distinct(),
    )


def import_events(
    lake: Lake, history_df: DataFrame, batch_name: str = "history"
) -> None:
    """Backfill externally stored events without transforming them. Idempotent for a given `batch_name`."""
    lake.append_once(EVENTS, history_df, batch_name)
    if lake.exists(INGESTED_FILE_NAMES) and "_source_file" in history_df.columns:
        _index(lake, history_df)


def _filter_new_events(
    lake: Lake, events_df: DataFrame, min_file_name: str, max_file_name: str
) -> DataFrame:
    """Drop events from already ingested files, using the sorted and compacted file name index."""
    if not lake.exists(INGESTED_FILE_NAMES):
        if not lake.exists(EVENTS):
            return events_df
        _index(lake, read_events(lake))
    # File names start with the event time, so this range filter lets Parquet skip nearly all historical data.
    ingested_df = lake.read(INGESTED_FILE_NAMES).where(
        F.col("_source_file").between(min_file_name, max_file_name)
    )
    return events_df.join(ingested_df, "_source_file", "left_anti").select(
        events_df.columns
    )


def store_batch(lake: Lake, files_df: DataFrame, batch_name: str) -> None:
    """Append the files' events to Bronze, then archive all the files. Idempotent for a given `batch_name`.

    A file whose name is already in the event table is archived, but adds no event.
    """
    is_corrupt = F.isnull("members")
    with cached(parse_files(repartition_if_needed(files_df))) as parsed_df:
        stats = parsed_df.agg(
            F.count("members").alias("valid"),
            F.count_if(is_corrupt).alias("corrupt"),
            F.min("file_name").alias("first_name"),
            F.max("file_name").alias("last_name"),
            F.min(F.when(is_corrupt, F.col("file_name"))).alias("first_corrupt"),
        ).first()
        if stats.valid:
            events_df = add_lineage(extract_events(parsed_df), F.col("file_name")).drop(
                "file_name"
            )
            lake.append_once(
                EVENTS,
                _filter_new_events(lake, events_df, stats.first_name, stats.last_name),
                batch_name,
            )
            _index(lake, events_df)
        if stats.valid or stats.corrupt:
            outcome_conditions = {
                STORED: ~is_corrupt,
                OVER_LIMIT: exceeds_parser_limits(F.col("body")),
            }
            outcome = first_match(outcome_conditions, otherwise=REJECTED).alias(
                "outcome"
            )
            lake.append_once(
                EVENT_ARCHIVE, parsed_df.select(*files_df.columns, outcome), batch_name
            )
    log.info(
        "batch %s: %d files, %d valid events",
        batch_name,
        stats.valid + stats.corrupt,
        stats.valid,
    )
    if stats.corrupt:
        log.warning(
            "%d corrupt files, from %s on, are listed in %s",
            stats.corrupt,
            stats.first_corrupt,
            EVENT_ARCHIVE,
        )


def start_consumer(
    lake: Lake, inbox: Inbox, every: str | None = POLL_INTERVAL
) -> StreamingQuery:
    """Start consuming the inbox. A file is removed only after its event is stored and the file is archived."""

    def process_batch(micro_batch_df: DataFrame, micro_batch_name: str) -> None:
        for files_df, batch_name in inbox.batches(
            micro_batch_df, micro_batch_name, EVENT_SUFFIX
        ):
            store_batch(lake, files_df, batch_name)

    return start(inbox.stream(EVENT_SUFFIX), lake, EVENTS, process_batch, every)


def run_consumer(lake: Lake, inbox: Inbox, every: str | None = POLL_INTERVAL) -> None:
    """Process the backlog and then, if `every` is set, poll the inbox until interrupted."""
    finish(start_consumer(lake, inbox, every))


def _with_body_size(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn(
        "body_bytes", F.octet_length("body").cast("bigint")
    ).drop("body")


def get_pending_files(lake: Lake, inbox: Inbox) -> DataFrame:
    """Return the name, arrival time and size of each unconsumed file.

    Archived files are excluded because a packed inbox retains files after they are consumed.
    """
    return _with_body_size(inbox.files()).join(
        read_archive(lake), "file_name", "left_anti"
    )


def get_rejected_files(lake: Lake) -> DataFrame:
    """List the files that were corrupt or exceeded the parser limits, so their producers can investigate."""
    return _with_body_size(read_archive(lake).where(F.col("outcome") != STORED)).drop(
        "outcome"
    )


def reconcile_files(lake: Lake, inbox: Inbox) -> DataFrame:
    """Return the current location, outcome and event count of every file received."""
    archive_df = _with_body_size(read_archive(lake))
    outcome = F.when(F.col("file_name").endswith(EVENT_SUFFIX), "pending").otherwise(
        "ignored"
    )
    pending_df = get_pending_files(lake, inbox).withColumn("outcome", outcome)
    event_counts_df = (
        read_events(lake).groupBy(F.col("_source_file").alias("file_name")).count()
    )
    return (
        union_labelled(
            "folder", {EVENT_ARCHIVE.name: archive_df, EVENT_INBOX: pending_df}
        )
        .join(event_counts_df, "file_name", "left")
        .select(
            "file_name",
            "outcome",
            "folder",
            "body_bytes",
            F.zeroifnull("count").alias("event_rows"),
        )
    )


def count_events_by_municipality(lake: Lake) -> DataFrame:
    """Count imported events, events ingested by the consumer and distinct source files per municipality."""
    # Only the consumer populates `_extra`, and it writes an empty map when there are no unknown keys.
    ingested_count = F.count("_extra")
    return (
        read_events(lake)
        .groupBy("id_municipio")
        .agg(
            (F.count("*") - ingested_count).alias("rows_before"),
            ingested_count.alias("rows_added"),
            F.count("*").alias("rows_after"),
            F.count_distinct("_source_file").alias("source_files"),
        )
    )
