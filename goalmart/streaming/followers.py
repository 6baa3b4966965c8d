"""Streaming jobs that maintain downstream tables from the stored events.

None of them sets a watermark, so late events are always included and correct earlier results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from goalmart.catalog import (
    HOURLY_ACTIVITY,
    LATEST_RATES,
    MOVING_AVERAGES,
    REFINED_EVENTS,
    SILVER,
    TARGET_ALERTS,
    REJECTED_EVENTS,
)
from goalmart.functions.scoring import CLASS_WIDTH, gap, valid_percentage
from goalmart.functions.utc import SECONDS_PER_HOUR, period_start, utc_date, utc_year
from goalmart.literacy import (
    EVENT_RATE,
    MEASUREMENT,
    MUNICIPAL_TARGETS,
    MUNICIPALITIES,
    TARGET_UPDATE,
    TARGET_YEARS,
)
from goalmart.operators.events import (
    timed_events,
    filter_invalid_events,
    filter_valid_events,
)
from goalmart.operators.frames import cached, filter_after
from goalmart.operators.joins import NO_HOT_KEYS, HotKeys, salted_join, find_hot_keys
from goalmart.operators.reshape import filter_by_years
from goalmart.operators.yearly import yearly_targets
from goalmart.sources.lake import Lake
from goalmart.streaming.runner import start
from goalmart.streaming.sinks import write_appends, write_increments

# Batches with at most this many measurements need no skew handling, and their join keys can be broadcast.
_SMALL_BATCH_THRESHOLD = 100_000


def deduplicate_event_stream(events_df: DataFrame, *event_types: str) -> DataFrame:
    """Deduplicate the valid events, emitting each only in the micro-batch where it first appears.

    `dropDuplicates` would shuffle every copy of an event to one task, whereas an aggregation combines them
    map-side. In a stream, `current_timestamp` is the batch timestamp, which is stable across retries.
    """
    valid_df = filter_valid_events(events_df, *event_types)
    return (
        valid_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(valid_df.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )


def start_silver_events(
    lake: Lake, events_df: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Write each valid event to Silver exactly once, and quarantine the invalid rows."""
    return [
        write_appends(
            deduplicate_event_stream(events_df).withColumnRenamed("rate", EVENT_RATE),
            lake,
            REFINED_EVENTS,
            every,
        ),
        write_appends(filter_invalid_events(events_df), lake, REJECTED_EVENTS, every),
    ]


def read_silver_event_stream(lake: Lake) -> DataFrame:
    """Stream Silver events in the schema of `deduplicate_event_stream`, so jobs need no deduplication state."""
    return lake.stream(REFINED_EVENTS).withColumnRenamed(EVENT_RATE, "rate")


def start_latest_rates(
    lake: Lake, events_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest measurement and target for each municipality. The output table is the only state."""
    return write_increments(
        filter_valid_events(events_df, MEASUREMENT, TARGET_UPDATE),
        lake,
        LATEST_RATES,
        every,
    )


def start_hourly_activity(
    lake: Lake, events_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain event counts and rate statistics per event-time hour and event type. Duplicates are included."""
    group_cols = ["hour_start", "event_type"]
    rate = valid_percentage(F.col(EVENT_RATE))
    hourly_df = (
        timed_events(events_df)
        .withColumn("hour_start", period_start("event_time", SECONDS_PER_HOUR))
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("event_rows"),
            F.count(rate).alias("rated"),
            F.avg(rate).alias("mean_rate"),
            F.min(rate).alias("min_rate"),
            F.max(rate).alias("max_rate"),
        )
    )
    return write_increments(hourly_df, lake, HOURLY_ACTIVITY, every)


def _filter_measurements(deduplicated_df: DataFrame) -> DataFrame:
    return deduplicated_df.where(F.col("event_type") == MEASUREMENT)


def start_moving_means(
    lake: Lake,
    deduplicated_df: DataFrame,
    municipalities_df: DataFrame,
    every: str | None = None,
    window_days: int = 7,
) -> StreamingQuery:
    """Maintain each state's moving average of measurements over a sliding window of `window_days` days.

    The input must come from `deduplicate_event_stream` or `read_silver_event_stream`, so replays are counted once.
    """
    lake.require_checkpoint(MOVING_AVERAGES)

    def expand_to_windows(measurements_df: DataFrame) -> DataFrame:
        return (
            # Pre-aggregate by municipality so a high-volume producer contributes only one row per day to the join.
            measurements_df.groupBy("id_municipio", utc_date("event_time").alias("day"))
            .agg(F.count("*").alias("measurements"), F.sum("rate").alias("rate_sum"))
            .join(
                municipalities_df.select("id_municipio", "sigla_uf"),
                "id_municipio",
                "left",
            )
            .withColumn("ahead", F.explode(F.lit(list(range(window_days)))))
            .withColumn("last_day", F.date_add("day", "ahead"))
        )

    return write_increments(
        _filter_measurements(deduplicated_df),
        lake,
        MOVING_AVERAGES,
        every,
        expand_to_windows,
    )


def find_target_shortfalls(
    facts_df: DataFrame,
    targets_df: DataFrame,
    margin: float = CLASS_WIDTH,
    hot_keys: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Return the measurements more than `margin` points below the `target` for their municipality and year."""
    join_key = MUNICIPALITIES.key
    rate = F.col("rate")
    target = F.col("target")
    candidates_df = (
        salted_join(facts_df, targets_df, join_key, "inner", left_hot=hot_keys)
        # A cheap pre-filter on doubles drops most rows; the rest are checked using the exact, rounded gap.
        .where(rate - target < 0.01 - margin).select(
            *facts_df.columns,
            target.alias("meta_ano_vigente"),
            gap(rate, target).alias("diferenca_meta"),
        )
    )
    return filter_after(candidates_df, F.col("diferenca_meta") < -margin)


def start_target_alerts(
    lake: Lake,
    deduplicated_df: DataFrame,
    every: str | None = None,
    margin: float = CLASS_WIDTH,
) -> StreamingQuery:
    """Append one alert per measurement more than `margin` points below its Silver target at processing time.

    The input must come from `deduplicate_event_stream` or `read_silver_event_stream`, so replays do not alert again.
    """
    lake.require_checkpoint(TARGET_ALERTS)
    join_key = MUNICIPALITIES.key
    year = utc_year("event_time").alias("ano")

    def write_alerts(batch_df: DataFrame, batch_name: str) -> None:
        measurements_df = batch_df.select(
            "event_id", "id_municipio", "event_time", year, "rate"
        )
        with cached(filter_by_years(measurements_df, TARGET_YEARS)) as facts_df:
            row_count, years = facts_df.agg(F.count("*"), F.collect_set("ano")).first()
            targets_df, hot_keys = (
                filter_by_years(lake.read(SILVER[MUNICIPAL_TARGETS.name]), years),
                NO_HOT_KEYS,
            )
            if row_count <= _SMALL_BATCH_THRESHOLD:
                targets_df = targets_df.join(
                    F.broadcast(facts_df.select(join_key)), join_key, "left_semi"
                )
            else:
                hot_keys = find_hot_keys(facts_df, join_key)
            lake.append_once(
                TARGET_ALERTS,
                find_target_shortfalls(
                    facts_df, yearly_targets(targets_df), margin, hot_keys
                ),
                batch_name,
            )

    return start(
        _filter_measurements(deduplicated_df), lake, TARGET_ALERTS, write_alerts, every
    )
