"""Catalog of all data lake tables, with their layer, name and storage layout."""

from goalmart.literacy import (
    AREA_LEVELS,
    EVENT_RATE,
    EVENT_SCHEMA,
    MUNICIPALITIES,
    RESULT_MEASURES,
    SOURCES,
    Source,
)
from goalmart.operators import folds
from goalmart.sources.inbox import FILE_SCHEMA, PROCESSED_FOLDER
from goalmart.sources.lake import Table


def bronze_table(source: Source) -> Table:
    return Table("bronze", source.name, minimum_rows=source.minimum_rows)


def _silver_table(name: str, entity: str | None, **table_options) -> Table:
    """Define a table in the Silver group, which is published as a unit. Large municipal tables are partitioned by year."""
    partition_by_year = entity == MUNICIPALITIES.entity
    return Table(
        "silver",
        name,
        "ano" if partition_by_year else None,
        group="silver",
        few_partitions=partition_by_year,
        **table_options,
    )


# Daily batch tables. The health report warns when a table's row count is below `minimum_rows`.
BRONZE = {source.name: bronze_table(source) for source in SOURCES}
SILVER = {
    source.name: _silver_table(source.name, source.entity) for source in SOURCES
} | {
    level.consolidated: _silver_table(
        level.consolidated, level.entity, minimum_rows=level.results.minimum_rows
    )
    for level in AREA_LEVELS
}
QUARANTINE = {
    source.name: Table("quarantine", source.name, group="silver") for source in SOURCES
}

MUNICIPAL_SCORECARD = Table(
    "gold", "indicador_municipio", "ano", sort_by="id_municipio", few_partitions=True
)
STATE_RANKING = Table("gold", "ranking_uf", minimum_rows=20)
TARGET_VS_ACTUAL = Table(
    "gold",
    "meta_vs_realizado_uf",
    partition_by="ano",
    sort_by="sigla_uf",
    minimum_rows=20,
)
STATE_EVOLUTION = Table("gold", "evolucao_uf", minimum_rows=20)
NATIONAL_PANEL = Table("gold", "painel_nacional", minimum_rows=1)
GOLD = {
    table.name: table
    for table in (
        MUNICIPAL_SCORECARD,
        STATE_RANKING,
        TARGET_VS_ACTUAL,
        STATE_EVOLUTION,
        NATIONAL_PANEL,
    )
}

DAILY_TABLES = (*BRONZE.values(), *SILVER.values(), *GOLD.values())

# Revised results that arrive as CSV deliveries.
DELIVERED_RESULTS = Table("bronze", "delivered_results")
REJECTED_DELIVERIES = Table("quarantine", "deliveries")
REVISIONS = _silver_table(
    "revisions",
    MUNICIPALITIES.entity,
    schema=f"""id_municipio string, ano bigint, serie bigint, rede bigint,
        {", ".join(f"{name} double" for name in RESULT_MEASURES)},
        _delivered_at timestamp, _source_file string, _record_no bigint, merge_action string, _commit bigint""",
)

# Events: the inbox name used in reports, the event storage tables and their downstream tables.
EVENT_INBOX = "streaming_raw"
EVENTS = Table(
    "bronze",
    "streaming_eventos",
    appended=True,
    schema=f"{EVENT_SCHEMA}, _extra map<string, string>",
)
INGESTED_FILE_NAMES = Table("bronze", "event_file_names", sort_by="_source_file")
EVENT_ARCHIVE = Table(
    "archive", PROCESSED_FOLDER, appended=True, schema=f"{FILE_SCHEMA}, outcome string"
)
COMPACTED_EVENTS = Table("bronze", "events_by_day", partition_by="event_date")
REFINED_EVENTS = Table(
    "silver",
    "events",
    appended=True,
    schema=f"""event_id string, event_timestamp string, event_type string, id_municipio string,
        {EVENT_RATE} double, event_time timestamp""",
)
REJECTED_EVENTS = Table("quarantine", "events", appended=True)
CURRENT_TARGETS = Table("silver", "targets_in_force")
TARGET_HISTORY = Table("silver", "target_history")
HYBRID_SCORECARD = Table(
    "gold", "hybrid_scorecard", partition_by="ano", sort_by="id_municipio"
)
LIVE_SCORECARD = Table(
    "gold",
    "live_scorecard",
    fold=folds.live_scores,
    schema="""id_municipio string, ano bigint, silver_events bigint,
        published struct<commit: bigint, has_results: boolean, rate: double, target: double>,
        measured struct<event_time: timestamp, rate: double>, updated struct<event_time: timestamp, rate: double>""",
)
LATEST_RATES = Table("gold", "latest_rates", fold=folds.newest_rates)
MOVING_AVERAGES = Table("gold", "state_moving_means", fold=folds.period_means)
TARGET_ALERTS = Table(
    "gold",
    "target_alerts",
    appended=True,
    schema="""event_id string, id_municipio string, event_time timestamp, ano bigint,
        rate double, meta_ano_vigente double, diferenca_meta double""",
)
HOURLY_ACTIVITY = Table(
    "monitoring",
    "hourly_activity",
    fold=folds.latest_by_key("hour_start", "event_type"),
)
EVENT_KEYS = Table(
    "monitoring", "event_keys", fold=folds.latest_by_key("json_key", "json_type")
)
POLLS = Table("monitoring", "polls", fold=folds.latest_by_key("poll_start"))
