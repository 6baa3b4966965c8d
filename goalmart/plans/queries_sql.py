"""DuckDB reference SQL for the batch jobs. Tests compare each query's output with that of its reference SQL."""

from goalmart.sources.dataset_sql import (
    COLUMNS,
    ENTITY_KEYS,
    EVENT_COLUMNS,
    MEASURE_COLUMNS,
    TARGET_FOR_YEAR_SQL,
    TARGET_COLUMNS_BY_YEAR,
    FIXED_POINT_SCALE,
    change_columns_sql,
    difference,
    mean_fraction_sql,
    round_half_even_sql,
    parse_timestamp_sql,
    join_targets_sql,
    has_null_key,
    comma_join,
    fraction_value_sql,
    number,
    performance_class_sql,
    rounded_mean_sql,
    scorecard_sql,
    with_shared_ctes,
    typed,
    cast_columns_sql,
    union,
    units,
)

SILVER_INDICATORS = with_shared_ctes(
    f"""
    SELECT tabela, id_municipio, sigla_uf, ano, serie, rede, {comma_join(MEASURE_COLUMNS)}
    FROM ({union(f"SELECT 'indicador_{level}' AS tabela, * FROM clean_indicador_{level}" for level in ENTITY_KEYS)})"""
)

SILVER_TARGETS = with_shared_ctes(
    f"""
    SELECT tabela, id_municipio, sigla_uf, ano, rede, taxa_alfabetizacao, {comma_join(TARGET_COLUMNS_BY_YEAR.values())},
        nivel_alfabetizacao, percentual_participacao
    FROM ({union(f"SELECT 'meta_{level}' AS tabela, * FROM clean_meta_{level}" for level in (*ENTITY_KEYS, "brasil"))})"""
)

SILVER_CONSOLIDATED_MUNICIPAL = with_shared_ctes(
    "SELECT id_municipio, * EXCLUDE (id_municipio) FROM municipio_consolidado"
)

SILVER_CONSOLIDATED_STATE = with_shared_ctes(
    "SELECT sigla_uf, * EXCLUDE (sigla_uf) FROM uf_consolidado"
)


def _gate_sql(
    name: str, relation: str, null_key_condition: str, fraction_count_sql: str
) -> str:
    return f"""
        SELECT '{name}' AS tabela, count(*) AS registros,
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {relation})) AS duplicatas,
            count(*) FILTER ({null_key_condition}) AS null_key_rows, ({fraction_count_sql})::BIGINT AS fractions
        FROM {relation}"""


def _fractions(table: str) -> str:
    codes = [column for column in COLUMNS[table] if column in ("ano", "serie", "rede")]
    return f"SELECT {' + '.join(f'count({number(code)}) - count({typed(code)})' for code in codes)} FROM {table}"


_GATES = [
    *(
        _gate_sql(table, f"typed_{table}", has_null_key(table), _fractions(table))
        for table in COLUMNS
    ),
    *(
        _gate_sql(
            f"{name}_consolidado",
            f"({join_targets_sql('typed', name)})",
            has_null_key(f"meta_{name}"),
            "0",
        )
        for name in ENTITY_KEYS
    ),
]

SILVER_PUBLISH_GATED = with_shared_ctes(
    f"""
    SELECT *, bool_and(passed) OVER () AS published
    FROM (SELECT *, duplicatas + null_key_rows + fractions = 0 AS passed FROM ({union(_GATES)}))"""
)

_SOURCE_ROW_COUNTS = [
    f"""SELECT '{table}' AS tabela, count(*) AS rows_in, count(*) FILTER ({has_null_key(table)}) AS null_key_rows,
        (SELECT count(*) FROM clean_{table}) AS registros FROM typed_{table}"""
    for table in COLUMNS
]
_JOINED_ROW_COUNTS = [
    f"""SELECT '{level}_consolidado' AS tabela, count(*) AS rows_in, 0 AS null_key_rows, count(*) AS registros
        FROM {level}_consolidado"""
    for level in ENTITY_KEYS
]

SILVER_PUBLISH_QUARANTINE = with_shared_ctes(f"""
    SELECT tabela, rows_in, null_key_rows, rows_in - null_key_rows - registros AS duplicatas, registros
    FROM ({union(_SOURCE_ROW_COUNTS + _JOINED_ROW_COUNTS)})""")

GOLD_ENTITY_SCORECARD = with_shared_ctes(scorecard_sql("clean_indicador_municipio"))

GOLD_RANKING = with_shared_ctes(f"""
    SELECT sigla_uf, {fraction_value_sql("rate")} AS taxa_alfabetizacao, media_portugues, percentual_participacao,
        row_number() OVER (ORDER BY {fraction_value_sql("rate")} DESC NULLS LAST, sigla_uf) AS posicao_ranking,
        {round_half_even_sql("80 * rate_bottom - rate_top", "rate_bottom", 2)} AS distancia_meta_2030,
        coalesce(rate_top >= 80 * rate_bottom, FALSE) AS bateu_meta_2030, 2024::BIGINT AS ano_referencia,
        {fraction_value_sql("target")} AS meta_alfabetizacao_2024,
        coalesce(rate_top * target_bottom >= target_top * rate_bottom, FALSE) AS bateu_meta_2024
    FROM (
        SELECT sigla_uf, {mean_fraction_sql("taxa_alfabetizacao", "rate")}, avg(media_portugues) AS media_portugues
        FROM clean_indicador_uf WHERE ano = 2024 AND rede IN (2, 3, 5) GROUP BY sigla_uf
    ) LEFT JOIN (
        SELECT sigla_uf, {mean_fraction_sql(TARGET_COLUMNS_BY_YEAR[2024], "target")}, avg(percentual_participacao) AS percentual_participacao
        FROM clean_meta_uf WHERE ano = 2024 GROUP BY sigla_uf
    ) USING (sigla_uf)""")

GOLD_TARGET_VS_ACTUAL = with_shared_ctes(f"""
    SELECT sigla_uf, ano, {fraction_value_sql("rate")} AS taxa_realizada, {comma_join(f"meta_{year}" for year in TARGET_COLUMNS_BY_YEAR)},
        percentual_participacao, {fraction_value_sql("target")} AS meta_ano_vigente,
        {difference("rate", "target")} AS diferenca_meta,
        {round_half_even_sql("100 * rate_top * target_bottom", "rate_bottom * target_top", 1)} AS pct_atingimento_meta,
        {performance_class_sql("diferenca_meta")} AS classificacao
    FROM (
        SELECT sigla_uf, ano, {mean_fraction_sql("taxa_alfabetizacao", "rate")} FROM clean_indicador_uf GROUP BY sigla_uf, ano
    ) LEFT JOIN (
        SELECT sigla_uf, ano, {comma_join(f"avg({column}) AS meta_{year}" for year, column in TARGET_COLUMNS_BY_YEAR.items())},
            avg(percentual_participacao) AS percentual_participacao, {mean_fraction_sql(TARGET_FOR_YEAR_SQL, "target")}
        FROM clean_meta_uf GROUP BY sigla_uf, ano
    ) USING (sigla_uf, ano)""")

_YEARS = range(2021, 2026)

GOLD_EVOLUTION = with_shared_ctes(f"""
    SELECT sigla_uf, {comma_join(f"{fraction_value_sql(f'y{year}')} AS taxa_{year}" for year in _YEARS)}, {change_columns_sql("y2023", "y2024")}
    FROM (
        SELECT sigla_uf, {comma_join(mean_fraction_sql(f"if(ano = {y}, taxa_alfabetizacao, NULL)", f"y{y}") for y in _YEARS)}
        FROM clean_indicador_uf GROUP BY sigla_uf
    )""")

GOLD_NATIONAL_PANEL = with_shared_ctes(
    f"""
    SELECT * FROM (
        SELECT ano, {rounded_mean_sql("taxa_alfabetizacao")} AS taxa_media_nacional,
            {rounded_mean_sql("media_portugues")} AS media_portugues_nacional, count(DISTINCT sigla_uf) AS total_ufs
        FROM uf_consolidado GROUP BY ano
    ) LEFT JOIN (SELECT DISTINCT ano, {comma_join(TARGET_COLUMNS_BY_YEAR.values())} FROM clean_meta_brasil) USING (ano)"""
)

GOLD_PUBLISH = union(
    f"SELECT '{name}' AS dataset, count(*) AS registros, {year_count_sql}::BIGINT AS years, 'ok' AS status FROM ({query})"
    for name, query, year_count_sql in (
        ("indicador_municipio", GOLD_ENTITY_SCORECARD, "count(DISTINCT ano)"),
        ("ranking_uf", GOLD_RANKING, "NULL"),
        ("meta_vs_realizado_uf", GOLD_TARGET_VS_ACTUAL, "count(DISTINCT ano)"),
        ("evolucao_uf", GOLD_EVOLUTION, "NULL"),
        ("painel_nacional", GOLD_NATIONAL_PANEL, "NULL"),
    )
)

CSV_SCAN_RAW = with_shared_ctes("SELECT * FROM csv_records")

_KNOWN_COLUMNS = comma_join(f"'{column}'" for column in COLUMNS["indicador_municipio"])

CSV_DELIVERY_MANIFEST = with_shared_ctes(f"""
    SELECT file_name, status, if(status = 'ok', records, NULL) AS registros, missing_columns, unknown_columns
    FROM csv_verdicts LEFT JOIN (
        SELECT file_name, 15 - count(*) FILTER (coluna IN ({_KNOWN_COLUMNS})) AS missing_columns,
            count(*) FILTER (coluna NOT IN ({_KNOWN_COLUMNS})) AS unknown_columns
        FROM csv_headers GROUP BY file_name
    ) USING (file_name)""")

_KEY_JOIN_CONDITION = " AND ".join(
    f"stored.{name} IS NOT DISTINCT FROM winners.{name}"
    for name in ("id_municipio", "ano", "serie", "rede")
)

_LATEST_DELIVERED_RECORDS = f"""
    SELECT *, count(*) OVER (PARTITION BY id_municipio, ano, serie, rede) AS delivered_records
    FROM (SELECT _source_file, record_no, {cast_columns_sql("indicador_municipio")} FROM csv_records)
    JOIN csv_verdicts ON file_name = _source_file WHERE id_municipio IS NOT NULL AND ano IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_municipio, ano, serie, rede ORDER BY modified_at DESC, file_name DESC, record_no DESC
    ) = 1"""

_MERGED_RESULTS = f"""
    WITH winners AS ({_LATEST_DELIVERED_RECORDS})
    SELECT id_municipio, ano, serie, rede, {comma_join(MEASURE_COLUMNS)},
        if(EXISTS (FROM clean_indicador_municipio AS stored WHERE {_KEY_JOIN_CONDITION}), 'updated', 'inserted') AS merge_action,
        _source_file
    FROM winners
    UNION ALL
    SELECT id_municipio, ano, serie, rede, {comma_join(MEASURE_COLUMNS)}, 'kept', NULL
    FROM clean_indicador_municipio AS stored ANTI JOIN winners ON {_KEY_JOIN_CONDITION}"""

RESULTS_UPSERT = with_shared_ctes(_MERGED_RESULTS)

DELIVERY_CHANGES = with_shared_ctes(f"""
    SELECT winners.id_municipio, winners.ano, winners.serie, winners.rede, coalesce(size, 0) AS stored_rows,
        {fraction_value_sql("old")} AS stored_rate, delivered_records, taxa_alfabetizacao AS delivered_rate,
        {difference("new", "old")} AS rate_change,
        coalesce(abs(rate_change) > 5, delivered_rate IS NULL AND stored_rate IS NOT NULL) AS needs_review, _source_file
    FROM (SELECT *, {units("taxa_alfabetizacao")} AS new_top, {FIXED_POINT_SCALE} AS new_bottom FROM ({_LATEST_DELIVERED_RECORDS})) AS winners
    LEFT JOIN (
        SELECT id_municipio, ano, serie, rede, count(*) AS size, {mean_fraction_sql("taxa_alfabetizacao", "old")}
        FROM clean_indicador_municipio GROUP BY ALL
    ) AS stored ON {_KEY_JOIN_CONDITION}""")

GOLD_INCREMENTAL_REFRESH = with_shared_ctes(
    f"""
    SELECT * REPLACE (refreshed IS NOT NULL AS refreshed) FROM ({scorecard_sql(f"({_MERGED_RESULTS})")})
    LEFT JOIN (SELECT DISTINCT id_municipio, ano, TRUE AS refreshed FROM ({_LATEST_DELIVERED_RECORDS})) USING (id_municipio, ano)"""
)

GOLD_YEAR_BACKFILL = with_shared_ctes(f"""
    SELECT id_municipio, ano, taxa_alfabetizacao, diferenca_meta, classificacao FROM (
        SELECT * FROM ({scorecard_sql("clean_indicador_municipio")}) WHERE ano <> 2024
        UNION ALL
        SELECT * FROM ({scorecard_sql(f"({_MERGED_RESULTS})")}) WHERE ano = 2024
    )""")


def _latest_event_sql(
    event_type: str, alias: str, events_table: str = "usable_events"
) -> str:
    return f"""(
        SELECT id_municipio, ano, rate AS {alias}, event_time AS {alias}_at FROM {events_table}
        WHERE event_type = '{event_type}'
        QUALIFY row_number() OVER (PARTITION BY id_municipio, ano ORDER BY event_time DESC, rate DESC) = 1
    )"""


TARGETS_UPSERT_FROM_EVENTS = with_shared_ctes(f"""
    SELECT id_municipio, ano, previous_target, coalesce(updated, previous_target) AS meta_ano_vigente, updated_at,
        CASE WHEN updated IS NULL THEN 'kept' WHEN is_stored THEN 'updated' ELSE 'inserted' END AS merge_action
    FROM (
        SELECT id_municipio, ano, avg({TARGET_FOR_YEAR_SQL}) AS previous_target, TRUE AS is_stored
        FROM clean_meta_municipio GROUP BY id_municipio, ano
    ) FULL JOIN {_latest_event_sql("atualizacao_meta", "updated")} USING (id_municipio, ano)
    WHERE ano BETWEEN 2024 AND 2030""")

TARGET_HISTORY = with_shared_ctes("""
    SELECT id_municipio, row_number() OVER in_time AS version_no, target, event_time AS valid_from,
        lead(event_time) OVER in_time AS valid_to, valid_to IS NULL AS is_current
    FROM (
        SELECT id_municipio, event_time, max(rate) AS target FROM usable_events WHERE event_type = 'atualizacao_meta'
        GROUP BY id_municipio, event_time
        QUALIFY target IS DISTINCT FROM lag(target) OVER (PARTITION BY id_municipio ORDER BY event_time)
    ) WINDOW in_time AS (PARTITION BY id_municipio ORDER BY event_time)""")


def current_scorecard_sql(events_table: str) -> str:
    """Build the SQL for the current scorecard from a table of valid events."""
    return f"""
    SELECT id_municipio, ano, rate, rate_source, {fraction_value_sql("target")} AS target,
        {difference("rate", "target")} AS diferenca_meta, {performance_class_sql("diferenca_meta")} AS classificacao
    FROM (
        SELECT id_municipio, ano, coalesce(measured, batch_rate) AS rate,
            if(measured IS NULL, 'batch', 'stream') AS rate_source, {units("rate")} AS rate_top, {FIXED_POINT_SCALE} AS rate_bottom,
            coalesce({units("updated")}, stated_top) AS target_top,
            if(updated IS NULL, stated_bottom, {FIXED_POINT_SCALE}) AS target_bottom
        FROM (
            SELECT id_municipio, ano, {rounded_mean_sql("taxa_alfabetizacao")} AS batch_rate
            FROM clean_indicador_municipio GROUP BY id_municipio, ano
        ) FULL JOIN {_latest_event_sql("nova_medicao_desempenho", "measured", events_table)} USING (id_municipio, ano)
        LEFT JOIN {_latest_event_sql("atualizacao_meta", "updated", events_table)} USING (id_municipio, ano)
        LEFT JOIN (
            SELECT id_municipio, ano, {mean_fraction_sql(TARGET_FOR_YEAR_SQL, "stated")} FROM clean_meta_municipio GROUP BY ALL
        ) USING (id_municipio, ano)
    )"""


HYBRID_SCORECARD = with_shared_ctes(current_scorecard_sql("usable_events"))

EVENT_TABLE_COMPACTION = f"""
    SELECT ({parse_timestamp_sql("event_timestamp")})::DATE AS event_date, sum(copies)::BIGINT AS rows_before,
        count(*) AS rows_after, count(DISTINCT id_municipio) AS municipios, max(first_stored) AS last_stored
    FROM (
        SELECT {EVENT_COLUMNS}, count(*) AS copies, min(_ingestion_timestamp) AS first_stored
        FROM streaming_eventos GROUP BY ALL
    ) GROUP BY event_date"""

QUARANTINED_ROWS = union(
    f"""SELECT '{table}' AS fonte, reason, count(*) AS copies, {comma_join(f"written.{name}" for name in columns)} FROM (
        SELECT written, if({has_null_key(table)}, 'null_key', 'duplicate') AS reason
        FROM (SELECT {cast_columns_sql(table)}, {table} AS written FROM {table})
        QUALIFY reason = 'null_key' OR row_number() OVER (
            PARTITION BY {comma_join(columns)} ORDER BY {comma_join(f"written.{name} NULLS FIRST" for name in columns)}
        ) > 1
    ) GROUP BY ALL"""
    for table, columns in COLUMNS.items()
)
