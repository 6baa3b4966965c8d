"""DuckDB reference SQL for the final output of each streaming job. The tests compare each query with its SQL."""

from goalmart.plans.queries_sql import current_scorecard_sql
from goalmart.sources.dataset_sql import (
    EVENT_COLUMNS,
    TARGET_FOR_YEAR_SQL,
    FIXED_POINT_SCALE,
    difference,
    mean_fraction_sql,
    parse_timestamp_sql,
    comma_join,
    fraction_value_sql,
    with_shared_ctes,
    units,
    to_utc_sql,
)

_TEXT_KEYS = {
    "event_id": "event_id",
    "event_timestamp": "timestamp",
    "event_type": "event_type",
    "id_municipio": "id_municipio",
}
_DECLARED = "('event_id', 'timestamp', 'event_type', 'id_municipio', 'taxa_alfabetizacao_atualizada')"
_TEXT_FIELDS = comma_join(
    f"max(value) FILTER (key = '{key}' AND type IN ('VARCHAR', 'BIGINT', 'UBIGINT')) AS {column}"
    for column, key in _TEXT_KEYS.items()
)

# The ingested events without `_ingestion_timestamp`, which depends on when the job runs.
EVENTS_IN_VALID_FILES = with_shared_ctes(
    f"""
    SELECT {_TEXT_FIELDS},
        max(value) FILTER (key = 'taxa_alfabetizacao_atualizada' AND type IN ('DOUBLE', 'BIGINT', 'UBIGINT'))::DOUBLE
            AS taxa_alfabetizacao_atualizada,
        count(*) FILTER (key NOT IN {_DECLARED}) AS extra_keys, file_name AS _source_file, '1.0.0' AS _job_version
    FROM json_files LEFT JOIN json_members USING (file_name) WHERE is_valid GROUP BY file_name"""
)

STREAM_ARCHIVE = with_shared_ctes("""
    SELECT file_name, CASE is_valid WHEN TRUE THEN 'stored' WHEN FALSE THEN 'rejected' ELSE 'ignored' END AS outcome,
        if(is_valid IS NULL, 'streaming_raw', 'streaming_processed') AS folder,
        strlen(event_files.body) AS body_bytes, coalesce(is_valid::BIGINT, 0) AS event_rows
    FROM event_files LEFT JOIN json_files USING (file_name)""")

STREAM_REJECTED_FILES = with_shared_ctes(f"""
    SELECT file_name, {to_utc_sql("modified_at")} AS modified_at, strlen(body) AS body_bytes
    FROM json_files WHERE NOT is_valid""")

STREAM_SCHEMA_DRIFT = with_shared_ctes(f"""
    SELECT key AS json_key,
        CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(type) END AS json_type,
        count(*) AS files, {to_utc_sql("min(modified_at)")} AS first_seen, {to_utc_sql("max(modified_at)")} AS last_seen,
        json_key IN {_DECLARED} AS declared
    FROM json_members GROUP BY json_key, json_type""")

STREAM_BATCH_METRICS = with_shared_ctes("""
    SELECT *, (sum(valid_events) OVER (ORDER BY poll_start))::BIGINT AS accumulated FROM (
        SELECT make_timestamp(epoch_us(modified_at) // 3000000 * 3000000) AS poll_start, count(*) AS files,
            count(*) FILTER (is_valid) AS valid_events, files - valid_events AS rejected,
            valid_events = 0 AS nothing_written
        FROM json_files GROUP BY poll_start
    )""")

STREAM_DEDUP_REPLAYS = with_shared_ctes(
    f"SELECT {EVENT_COLUMNS}, event_time FROM usable_events"
)

STREAM_LATEST_RATE = with_shared_ctes(
    """
    SELECT id_municipio, event_type, event_time, rate FROM usable_events
    WHERE event_type IN ('nova_medicao_desempenho', 'atualizacao_meta')
    QUALIFY row_number() OVER (PARTITION BY id_municipio, event_type ORDER BY event_time DESC, rate DESC) = 1"""
)

STREAM_HOURLY_ACTIVITY = with_shared_ctes("""
    SELECT date_trunc('hour', event_time) AS hour_start, event_type, count(*) AS event_rows, count(rate) AS rated,
        avg(rate) AS mean_rate, min(rate) AS min_rate, max(rate) AS max_rate
    FROM (
        SELECT *, if(taxa_alfabetizacao_atualizada BETWEEN 0 AND 100, taxa_alfabetizacao_atualizada, NULL) AS rate
        FROM timed_events
    ) GROUP BY ALL""")

STREAM_STATE_MOVING_MEAN = with_shared_ctes("""
    SELECT sigla_uf, last_day, count(*) AS measurements, avg(rate) AS mean_rate FROM (
        SELECT sigla_uf, rate, event_time::DATE + unnest(range(7))::INT AS last_day
        FROM usable_events LEFT JOIN municipality_profile USING (id_municipio)
        WHERE event_type = 'nova_medicao_desempenho'
    ) GROUP BY ALL""")

STREAM_TARGET_ALERTS = with_shared_ctes(f"""
    SELECT event_id, id_municipio, event_time, ano, rate, {fraction_value_sql("target")} AS meta_ano_vigente,
        {difference("rate", "target")} AS diferenca_meta
    FROM (SELECT *, {units("rate")} AS rate_top, {FIXED_POINT_SCALE} AS rate_bottom FROM usable_events) JOIN (
        SELECT id_municipio, ano, {mean_fraction_sql(TARGET_FOR_YEAR_SQL, "target")} FROM clean_meta_municipio GROUP BY id_municipio, ano
    ) USING (id_municipio, ano)
    WHERE event_type = 'nova_medicao_desempenho' AND diferenca_meta < -5""")

STREAM_INBOX_TO_GOLD = with_shared_ctes(f"""
    WITH refined AS (
        SELECT *, {parse_timestamp_sql("event_timestamp")} AS event_time, year(event_time) AS ano,
            taxa_alfabetizacao_atualizada AS rate
        FROM (
            SELECT {EVENT_COLUMNS} FROM streaming_eventos
            UNION
            SELECT {EVENT_COLUMNS} FROM ({EVENTS_IN_VALID_FILES}) ANTI JOIN streaming_eventos USING (_source_file)
        ) WHERE event_time IS NOT NULL AND id_municipio IS NOT NULL AND rate BETWEEN 0 AND 100
    )
    SELECT * REPLACE (coalesce(silver_events, 0) AS silver_events) FROM ({current_scorecard_sql("refined")})
    LEFT JOIN (
        SELECT id_municipio, ano, count(*) AS silver_events FROM refined GROUP BY ALL
    ) USING (id_municipio, ano)""")
