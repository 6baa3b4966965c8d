"""Merge functions for the increments of streaming tables.

Each reduces its input to one row per key and preserves the columns. Compacting increments early gives the same result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalmart.literacy import MUNICIPAL_YEAR
from goalmart.operators.events import newest
from goalmart.operators.yearly import with_target_gap
from goalmart.sources.lake import INCREMENT_COLUMN


def _last_increment() -> Column:
    return F.max(INCREMENT_COLUMN).alias(INCREMENT_COLUMN)


def latest_by_key(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return an upsert function that keeps the row from the latest increment for each key."""

    def upsert(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*keys)
            .agg(F.max_by(F.struct(*rows.columns), INCREMENT_COLUMN).alias("last"))
            .select("last.*")
        )

    return upsert


def newest_rates(rows: DataFrame) -> DataFrame:
    """Return the latest event per municipality and event type, regardless of arrival order."""
    keys = ("id_municipio", "event_type")
    return (
        rows.groupBy(*keys)
        .agg(newest().alias("newest"), _last_increment())
        .select(*keys, "newest.*", INCREMENT_COLUMN)
    )


def period_means(rows: DataFrame) -> DataFrame:
    """Compute the count, sum and mean of the measurements per state and period."""
    count = F.sum("measurements")
    total = F.sum("rate_sum")
    aggregates = (
        count.alias("measurements"),
        total.alias("rate_sum"),
        (total / count).alias("mean_rate"),
    )
    return rows.groupBy("sigla_uf", "last_day").agg(*aggregates, _last_increment())


def live_scores(rows: DataFrame) -> DataFrame:
    """Score each municipality and year from its latest events, falling back to its latest `published` values."""
    latest_inputs = (
        F.max(name).alias(name) for name in ("published", "measured", "updated")
    )
    event_count = F.zeroifnull(F.sum("silver_events")).alias("silver_events")
    score_cols = {
        "rate": F.coalesce("measured.rate", "published.rate"),
        "rate_source": F.when(F.isnotnull("measured"), "stream").when(
            F.col("published.has_results"), "batch"
        ),
        "target": F.coalesce("updated.rate", "published.target"),
    }
    merged_df = rows.groupBy(*MUNICIPAL_YEAR).agg(
        *latest_inputs, event_count, _last_increment()
    )
    return with_target_gap(merged_df.withColumns(score_cols))
