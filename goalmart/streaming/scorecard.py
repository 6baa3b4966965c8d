"""End-to-end streaming job from the inbox through Bronze and Silver to the live scorecard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from goalmart.catalog import EVENTS, LIVE_SCORECARD, SILVER
from goalmart.functions.columns import record
from goalmart.functions.decimals import exact_mean
from goalmart.functions.scoring import target_for_year
from goalmart.functions.utc import utc_year
from goalmart.literacy import (
    MEASUREMENT,
    MUNICIPAL_RESULTS,
    MUNICIPAL_TARGETS,
    MUNICIPAL_YEAR,
    RATE,
    TARGET_UPDATE,
)
from goalmart.operators.events import newest
from goalmart.operators.frames import create_small_df, union_all
from goalmart.sources.inbox import Inbox
from goalmart.sources.lake import Lake
from goalmart.streaming.consumer import start_consumer
from goalmart.streaming.followers import read_silver_event_stream, start_silver_events
from goalmart.streaming.runner import finish
from goalmart.streaming.sinks import write_increments

_RESULTS = SILVER[MUNICIPAL_RESULTS.name]
_TARGETS = SILVER[MUNICIPAL_TARGETS.name]


def _to_scorecard_increment(df: DataFrame) -> DataFrame:
    return union_all([create_small_df(df.sparkSession, [], LIVE_SCORECARD.schema), df])


def _merge_silver_baseline(lake: Lake) -> None:
    """Merge the published results and targets into the scorecard, unless this Silver commit is already applied."""
    silver_commit = lake.commit_number(_RESULTS)
    if lake.progress(LIVE_SCORECARD).get("silver") == silver_commit:
        return
    results_df, targets_df = lake.read_together(_RESULTS, _TARGETS)
    input_dfs = [
        results_df.select(*MUNICIPAL_YEAR, RATE, F.lit(True).alias("is_result")),
        targets_df.select(*MUNICIPAL_YEAR, target_for_year().alias("stated")).dropna(),
        # Include existing keys so that those deleted from Silver have their published values cleared.
        lake.read_so_far(LIVE_SCORECARD).select(*MUNICIPAL_YEAR),
    ]
    published = record(
        commit=F.lit(silver_commit).cast("bigint"),
        has_results=F.bool_or("is_result"),
        rate=F.bround(exact_mean(F.col(RATE)), 2),
        target=exact_mean(F.col("stated")),
    )
    baseline_df = (
        union_all(input_dfs).groupBy(*MUNICIPAL_YEAR).agg(published.alias("published"))
    )
    lake.add(LIVE_SCORECARD, _to_scorecard_increment(baseline_df), silver=silver_commit)


def start_scorecard(lake: Lake, trigger_interval: str | None = None) -> StreamingQuery:
    """Stream Silver events into the scorecard. Republished results and targets are merged with the next micro-batch."""
    if "batch" in lake.progress(LIVE_SCORECARD):
        lake.require_checkpoint(LIVE_SCORECARD)
    _merge_silver_baseline(lake)

    def build_increment(events_df: DataFrame) -> DataFrame:
        _merge_silver_baseline(lake)
        updates_df = events_df.groupBy(
            "id_municipio", utc_year("event_time").alias("ano")
        ).agg(
            newest(MEASUREMENT).alias("measured"),
            newest(TARGET_UPDATE).alias("updated"),
            F.count("*").alias("silver_events"),
        )
        return _to_scorecard_increment(updates_df)

    return write_increments(
        read_silver_event_stream(lake),
        lake,
        LIVE_SCORECARD,
        trigger_interval,
        build_increment,
    )


def read_scorecard(lake: Lake) -> DataFrame:
    """Return rate versus target and the event count for each municipality and year with a result or a measurement."""
    scored_df = lake.read(LIVE_SCORECARD).where("rate_source IS NOT NULL")
    output_columns = (
        "rate",
        "rate_source",
        "target",
        "diferenca_meta",
        "classificacao",
        "silver_events",
    )
    return scored_df.select(*MUNICIPAL_YEAR, *output_columns)


def run_inbox_to_scorecard(
    lake: Lake, inbox: Inbox, trigger_interval: str | None = None
) -> None:
    """Process the backlog layer by layer, then run all layers until interrupted if `trigger_interval` is set."""
    layers = (
        lambda interval: [start_consumer(lake, inbox, interval)],
        lambda interval: start_silver_events(lake, lake.stream(EVENTS), interval),
        lambda interval: [start_scorecard(lake, interval)],
    )
    for start_layer in layers:
        finish(*start_layer(None))
    if trigger_interval:
        finish(
            *(
                query
                for start_layer in layers
                for query in start_layer(trigger_interval)
            )
        )
