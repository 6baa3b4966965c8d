"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _periods_since_epoch(timestamp: Column | str, period_seconds: int) -> Column:
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its period, with periods aligned to the Unix epoch."""
    return F.timestamp_seconds(
        _periods_since_epoch(timestamp, period_seconds) * period_seconds
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        _periods_since_epoch(timestamp, SECONDS_PER_DAY).cast("int")
    )


def utc_year(timestamp: Column | str) -> Column:
    return F.year(utc_date(timestamp)).cast("bigint")


def elapsed(start: Column | str, end: Column | str, unit_seconds: int = 1) -> Column:
    """Return the time from `start` to `end` in units of `unit_seconds`, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (
        MICROS_PER_SECOND * unit_seconds
    )


def iso_utc(timestamp: datetime | None = None) -> str:
    """Format a datetime as an ISO-8601 string in UTC. Defaults to the current time."""
    return (
        (timestamp or datetime.now(UTC))
        .astimezone(UTC)
        .isoformat(timespec="microseconds")
    )
