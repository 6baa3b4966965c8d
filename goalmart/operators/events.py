"""Parse, validate and deduplicate Bronze events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalmart.functions.columns import first_match
from goalmart.functions.parsing import parse_iso_timestamp
from goalmart.functions.scoring import is_percentage
from goalmart.literacy import EVENT_RATE
from goalmart.operators.frames import with_costly_columns


def timed_events(
    events: DataFrame,
    input_col: str = "event_timestamp",
    output_col: str = "event_time",
) -> DataFrame:
    """Parse `input_col` into the timestamp column `output_col`, dropping rows that cannot be parsed."""
    return with_costly_columns(
        events, **{output_col: parse_iso_timestamp(F.col(input_col))}
    ).where(F.isnotnull(output_col))


def filter_valid_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Return events with an `event_time`, a municipality and a `rate` within 0-100, without lineage columns.

    If `event_types` are given, only those types are kept. Replayed events are not deduplicated.
    """
    rate = F.col(EVENT_RATE)
    valid_df = events.where(F.isnotnull("id_municipio") & is_percentage(rate))
    if event_types:
        valid_df = valid_df.where(F.col("event_type").isin(*event_types))
    # Adding zero normalizes -0.0 to 0.0; the two are equal but have different bit patterns.
    projected_df = valid_df.select(
        "event_id",
        "event_timestamp",
        "event_type",
        "id_municipio",
        (rate + 0.0).alias("rate"),
    )
    return timed_events(projected_df)


def usable_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Apply `filter_valid_events` and deduplicate on all five event fields.

    Event IDs are random and can collide, so the ID alone is not a unique key.
    """
    return filter_valid_events(events, *event_types).distinct()


def filter_invalid_events(events: DataFrame) -> DataFrame:
    """Return the rows rejected by `filter_valid_events`, unchanged, with the first `reason` that applies."""
    reasons = {
        "unreadable_time": F.isnull(parse_iso_timestamp(F.col("event_timestamp"))),
        "no_municipality": F.isnull("id_municipio"),
        "no_rate": F.isnull(EVENT_RATE),
        "rate_out_of_range": ~is_percentage(F.col(EVENT_RATE)),
    }
    return with_costly_columns(events, reason=first_match(reasons)).where(
        "reason IS NOT NULL"
    )


def newest(event_type: str | None = None) -> Column:
    """Aggregate to a struct of the latest event's `event_time` and `rate`, breaking ties by highest rate."""
    measurement = F.struct("event_time", "rate")
    return F.max(
        measurement
        if event_type is None
        else F.when(F.col("event_type") == event_type, measurement)
    )
