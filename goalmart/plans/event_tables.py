"""Batch jobs that deduplicate and compact stored events and merge them into targets and scorecards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmart.catalog import COMPACTED_EVENTS, EVENTS, CURRENT_TARGETS
from goalmart.errors import MissingTableError
from goalmart.functions.columns import first_match
from goalmart.functions.decimals import exact_mean
from goalmart.functions.parsing import parse_iso_timestamp
from goalmart.functions.scoring import target_for_year
from goalmart.functions.utc import utc_date, utc_year
from goalmart.literacy import (
    EVENT_FIELDS,
    MEASUREMENT,
    MUNICIPALITIES,
    RATE,
    TARGET_UPDATE,
    TARGET_YEARS,
)
from goalmart.operators.events import newest, filter_valid_events
from goalmart.operators.frames import union_all
from goalmart.operators.lineage import LINEAGE_COLUMNS
from goalmart.operators.ordered import (
    next_value,
    position,
    previous_value,
    scan,
    range_partition,
)
from goalmart.operators.reshape import filter_by_years
from goalmart.operators.yearly import with_target_gap, yearly_targets
from goalmart.plans.revisions import INSERTED, KEPT, UPDATED
from goalmart.sources.lake import Lake
from goalmart.sources.storage import get_file_stats

# Maximum tolerated clock skew between the machines that write event files.
_CLOCK_SKEW_MICROS = 3600 * 10**6


def _with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn(
        "event_date", utc_date(parse_iso_timestamp(F.col("event_timestamp")))
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the earliest ingested row for each event. Events with invalid values are retained."""
    non_key_cols = [name for name in events.columns if name not in EVENT_FIELDS]
    first_ingested = F.min_by(F.struct(*non_key_cols), F.struct(*LINEAGE_COLUMNS))
    deduplicated_df = events.groupBy(*EVENT_FIELDS).agg(first_ingested.alias("first"))
    return deduplicated_df.select(*EVENT_FIELDS, "first.*").select(events.columns)


def compact_events(lake: Lake, events: DataFrame, **progress: int) -> DataFrame:
    """Write deduplicated events partitioned by date, and return daily row counts before and after compaction."""
    deduplicated_df = _with_event_date(deduplicate_events(events))
    counts_before = (
        _with_event_date(events)
        .groupBy(F.col("event_date").alias("day"))
        .agg(F.count("*").alias("rows_before"))
    )
    stats_after = (
        lake.replace(COMPACTED_EVENTS, deduplicated_df, **progress)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("rows_after"),
            F.count_distinct("id_municipio").alias("municipios"),
            F.max("_ingestion_timestamp").alias("last_stored"),
        )
    )
    daily_stats = counts_before.join(
        stats_after, F.col("day").eqNullSafe(F.col("event_date"))
    )
    return daily_stats.select(
        "event_date", "rows_before", "rows_after", "municipios", "last_stored"
    )


def read_all_events(lake: Lake) -> DataFrame:
    """Read the compacted events plus the small files written since. Each event appears at least once."""
    if not (high_water_mark := lake.progress(COMPACTED_EVENTS).get("written_until")):
        return lake.read_so_far(EVENTS)
    events = lake.read(EVENTS)
    cutoff = F.timestamp_micros(F.lit(high_water_mark - _CLOCK_SKEW_MICROS))
    recent_events = events.where(
        events.metadataColumn("_metadata").file_modification_time >= cutoff
    )
    return union_all([recent_events, lake.read(COMPACTED_EVENTS).drop("event_date")])


def run_compaction(lake: Lake) -> DataFrame:
    """Compact the lake's events and record a high-water mark so that `read_all_events` can skip older files."""
    high_water_mark = (
        get_file_stats(lake.spark, lake.path(EVENTS)).written_micros
        if lake.exists(EVENTS)
        else 0
    )
    return compact_events(lake, read_all_events(lake), written_until=high_water_mark)


def _valid_events_with_year(events: DataFrame, *event_types: str) -> DataFrame:
    return filter_valid_events(events, *event_types).withColumn(
        "ano", utc_year("event_time")
    )


def merge_target_updates(published_targets: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each key's latest update (by `event_time`, then `rate`), falling back to its `previous_target`."""
    key = MUNICIPALITIES.key
    merge_actions = {KEPT: F.isnull("update"), INSERTED: F.isnull("is_published")}
    return (
        published_targets.withColumn("is_published", F.lit(True))
        .join(updates.groupBy(key).agg(newest().alias("update")), key, "full")
        .select(
            *key,
            "previous_target",
            F.coalesce("update.rate", "previous_target").alias("meta_ano_vigente"),
            F.col("update.event_time").alias("updated_at"),
            first_match(merge_actions, otherwise=UPDATED).alias("merge_action"),
        )
    )


def apply_target_updates(
    lake: Lake, events: DataFrame, targets: DataFrame | None = None
) -> DataFrame:
    """Upsert target-update events into the current targets table and return the written table.

    Previously merged and new updates are compared by event time, so a late-arriving event never overwrites
    a newer one. The cleaned `targets` are required on the first run and, when given, replace the published baseline.
    """
    key = MUNICIPALITIES.key
    existing_df = lake.find(CURRENT_TARGETS)
    if targets is not None:
        published_targets = yearly_targets(
            filter_by_years(targets, TARGET_YEARS)
        ).withColumnRenamed("target", "previous_target")
    elif existing_df is not None:
        published_targets = existing_df.where(F.col("merge_action") != INSERTED).select(
            *key, "previous_target"
        )
    else:
        raise MissingTableError(
            f"there is no {CURRENT_TARGETS} yet, and no targets to start it from"
        )

    updates = filter_by_years(
        _valid_events_with_year(events, TARGET_UPDATE), TARGET_YEARS
    ).select(*key, "event_time", "rate")
    if existing_df is not None:
        updates = updates.union(
            existing_df.where("updated_at IS NOT NULL").select(
                *key, "updated_at", "meta_ano_vigente"
            )
        )
    return lake.replace(
        CURRENT_TARGETS, merge_target_updates(published_targets, updates)
    )


def target_versions(events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each municipality's target. An unchanged value creates no new version."""
    sort_key = ["id_municipio", "event_time"]
    updates = range_partition(
        filter_valid_events(events, TARGET_UPDATE)
        .groupBy(sort_key)
        .agg(F.max("rate").alias("target")),
        sort_key,
    )
    changes = scan(updates, ["id_municipio"], before=previous_value("target")).where(
        "target IS DISTINCT FROM before"
    )
    versions = scan(
        changes,
        ["id_municipio"],
        version_no=position(),
        valid_to=next_value("event_time"),
    )
    return versions.select(
        "id_municipio",
        "version_no",
        "target",
        F.col("event_time").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def current_scorecard(
    results: DataFrame, targets: DataFrame, events: DataFrame
) -> DataFrame:
    """Compare rate to target per municipality and year, with the year's latest event overriding the batch value.

    Aggregates ignore nulls, so the three inputs are unioned and aggregated together to avoid a join.
    """
    key = MUNICIPALITIES.key
    latest_events = (
        _valid_events_with_year(events, MEASUREMENT, TARGET_UPDATE)
        .groupBy(key)
        .agg(
            newest(MEASUREMENT)["rate"].alias("measured"),
            newest(TARGET_UPDATE)["rate"].alias("updated"),
        )
    )
    input_dfs = [
        results.select(*key, RATE, F.lit(True).alias("is_result")),
        filter_by_years(targets, TARGET_YEARS).select(
            *key, target_for_year().alias("stated")
        ),
        latest_events,
    ]
    stream_rate = F.max("measured")
    stream_target = F.max("updated")
    merged_df = (
        union_all(input_dfs)
        .groupBy(key)
        .agg(
            F.coalesce(stream_rate, F.bround(exact_mean(F.col(RATE)), 2)).alias("rate"),
            F.when(stream_rate.isNotNull(), "stream")
            .when(F.bool_or("is_result"), "batch")
            .alias("rate_source"),
            F.coalesce(stream_target, exact_mean(F.col("stated"))).alias("target"),
        )
    )
    return with_target_gap(merged_df.where("rate_source IS NOT NULL"))
