"""Analyses of the full event history, the largest table. Sketches are used where approximate results suffice."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmart.functions.parsing import parse_iso_timestamp
from goalmart.functions.scoring import is_percentage
from goalmart.functions.utc import SECONDS_PER_DAY, SECONDS_PER_HOUR, elapsed, utc_date
from goalmart.literacy import EVENT_RATE, MEASUREMENT, TARGET_UPDATE
from goalmart.operators import quantiles
from goalmart.operators.events import timed_events, filter_invalid_events, usable_events
from goalmart.operators.joins import asof_join, salted_join, find_hot_keys
from goalmart.operators.sketches import approx_frequent_items
from goalmart.operators.yearly import with_target_gap


def compare_measurements_to_targets(events: DataFrame) -> DataFrame:
    """Compare each measurement to the latest target update as of its event time, with no lookback limit."""
    is_update = (F.col("event_type") == TARGET_UPDATE).alias("is_update")
    timeline = usable_events(events, MEASUREMENT, TARGET_UPDATE).select(
        "event_id", "id_municipio", "event_time", "rate", is_update
    )
    matched = asof_join(
        timeline,
        ["id_municipio"],
        "event_time",
        "is_update",
        target="rate",
        target_time="event_time",
    )
    return with_target_gap(matched)


def daily_ingestion_latency(events: DataFrame) -> DataFrame:
    """Summarize event-to-ingestion latency in seconds per ingestion date, with exact quantiles."""
    delays = timed_events(
        timed_events(events), "_ingestion_timestamp", "stored_time"
    ).select(
        utc_date("stored_time").alias("stored_date"),
        elapsed("event_time", "stored_time").alias("delay"),
    )
    delay, frequency = F.col("value"), F.col("copies")
    buckets = {
        "early": delay < 0,
        "over_hour": delay > SECONDS_PER_HOUR,
        "over_day": delay > SECONDS_PER_DAY,
    }
    return (
        quantiles.value_ranks(delays, ["stored_date"], "delay")
        .groupBy("stored_date")
        .agg(
            F.sum(frequency).alias("event_rows"),
            *(
                F.sum(F.when(in_bucket, frequency).otherwise(0)).alias(name)
                for name, in_bucket in buckets.items()
            ),
            quantiles.quantile(0.5).alias("median_delay"),
            quantiles.quantile(0.99).alias("p99_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def daily_rejections(events: DataFrame) -> DataFrame:
    """Count invalid rows and their distinct municipalities by ingestion date and reason. Unparseable dates are null."""
    return (
        filter_invalid_events(events)
        .groupBy(
            utc_date(parse_iso_timestamp(F.col("_ingestion_timestamp"))).alias(
                "stored_date"
            ),
            "reason",
        )
        .agg(
            F.count("*").alias("event_rows"),
            F.count_distinct("id_municipio").alias("municipios"),
        )
    )


def monthly_quartiles(
    events: DataFrame, registry: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quartiles of reported measurements per state and month, within a relative rank error of `rank_error`."""
    measurements = events.where(
        (F.col("event_type") == MEASUREMENT) & is_percentage(F.col(EVENT_RATE))
    )
    month_start = F.trunc(utc_date("event_time"), "month").alias("month_start")
    rates = salted_join(
        timed_events(measurements).select("id_municipio", month_start, EVENT_RATE),
        registry.select("id_municipio", "sigla_uf"),
        ["id_municipio"],
        left_hot=find_hot_keys(measurements, ["id_municipio"]),
    )
    quartiles = F.approx_percentile(
        EVENT_RATE, [0.25, 0.5, 0.75], round(1 / rank_error)
    )
    return rates.groupBy("sigla_uf", "month_start").agg(
        F.count("*").alias("n"),
        quartiles[0].alias("q1"),
        quartiles[1].alias("median"),
        quartiles[2].alias("q3"),
    )


def estimate_active_municipalities(
    events: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate the number of distinct municipalities that sent events per day, per month and overall.

    Builds one HyperLogLog sketch per day and merges them for the monthly and overall counts. The
    default precision has a standard error of 0.8 percent.
    """
    # Hash the ids first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("id_municipio"), precision_bits)
    day = F.col("day").cast("string")
    return (
        timed_events(events.where("id_municipio IS NOT NULL"))
        .groupBy(utc_date("event_time").alias("day"))
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .withColumn(
            "span",
            F.explode(F.array(day, F.substring_index(day, "-", 2), F.lit("all"))),
        )
        .groupBy("span")
        .agg(
            F.sum("rows").alias("event_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("municipios"),
        )
    )


def find_frequent_municipalities(
    events: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find municipalities with at least `min_share` of the rows that have an id, in one pass without shuffling rows.

    There are no false negatives. Shares may be overestimated by up to `min_share` / 10, so false positives can occur.
    """
    events_with_id = events.where("id_municipio IS NOT NULL")
    return (
        approx_frequent_items(
            events_with_id, F.col("id_municipio"), math.ceil(2 / min_share)
        )
        .toDF("id_municipio", "event_rows", "total_rows")
        .where(F.col("event_rows") / F.col("total_rows") >= min_share)
    )
