"""DuckDB reference SQL for the monitoring queries. The tests compare each query with its SQL equivalent."""

from goalmart.sources.dataset_sql import to_utc_sql

EXPECTED_TABLES = """(VALUES
    ('bronze', 'indicador_municipio', 1000), ('bronze', 'indicador_uf', 50), ('bronze', 'meta_municipio', 1000),
    ('bronze', 'meta_uf', 20), ('bronze', 'meta_brasil', 1),
    ('silver', 'indicador_municipio', 0), ('silver', 'indicador_uf', 0), ('silver', 'meta_municipio', 0),
    ('silver', 'meta_uf', 0), ('silver', 'meta_brasil', 0),
    ('silver', 'municipio_consolidado', 1000), ('silver', 'uf_consolidado', 50),
    ('gold', 'indicador_municipio', 0), ('gold', 'ranking_uf', 20), ('gold', 'meta_vs_realizado_uf', 20),
    ('gold', 'evolucao_uf', 20), ('gold', 'painel_nacional', 1)
) AS expected(camada, tabela, minimum)"""

_STATES = f"""(
    SELECT {to_utc_sql("listed_at")} AS listed_at, camada, tabela, minimum, count(file_path) AS files,
        count(file_path) > 0 AND count(row_count) = count(file_path) AS usable, sum(row_count)::BIGINT AS row_total,
        round_even(sum(size_bytes) * 10 / 1024, 0) / 10 AS kilobytes, {to_utc_sql("max(modified_at)")} AS newest_file_at,
        (epoch_us(grid.listed_at) - epoch_us(max(modified_at))) / 3.6e9 AS idade_horas
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT listed_at) FROM lake_inventory)) AS listed_at FROM {EXPECTED_TABLES}
    ) grid
    LEFT JOIN (SELECT * FROM lake_inventory WHERE ends_with(file_path, '.parquet')) USING (listed_at, camada, tabela)
    GROUP BY grid.listed_at, camada, tabela, minimum
)"""

LAYER_HEALTH = f"""
    SELECT *, (sum(coalesce(registros, 0)) OVER layer)::BIGINT AS layer_registros, CASE
        WHEN bool_or(status = 'erro') OVER layer THEN 'erro'
        WHEN bool_or(status = 'alerta') OVER layer THEN 'alerta' ELSE 'ok' END AS layer_status
    FROM (
        SELECT listed_at, camada, tabela, if(usable, row_total, NULL) AS registros,
            if(usable, kilobytes, NULL) AS tamanho_kb,
            CASE WHEN files = 0 THEN 'arquivo_ausente' WHEN NOT usable THEN 'erro_leitura' ELSE nullif(concat_ws(
                ',', if(row_total < minimum, 'volume_baixo', NULL), if(kilobytes < 1, 'arquivo_pequeno', NULL)
            ), '') END AS alertas,
            CASE WHEN NOT usable THEN 'erro' WHEN alertas IS NULL THEN 'ok' ELSE 'alerta' END AS status
        FROM {_STATES}
    ) WINDOW layer AS (PARTITION BY listed_at, camada)"""

TABLE_FRESHNESS = f"""
    SELECT listed_at, camada, tabela, files, newest_file_at, idade_horas,
        if(idade_horas > 24, 'arquivo_desatualizado', NULL) AS alerta
    FROM {_STATES} WHERE files > 0"""

REPEATED_LOAD_FAILURES = f"""
    SELECT camada, tabela, min(listed_at) AS first_listed_at, max(listed_at) AS last_listed_at, count(*) AS failures,
        min(from_last) = 1 AS ongoing
    FROM (
        SELECT *, from_last + row_number() OVER (PARTITION BY camada, tabela ORDER BY listed_at) AS streak
        FROM (SELECT *, dense_rank() OVER (ORDER BY listed_at DESC) AS from_last FROM {_STATES})
        WHERE NOT usable OR row_total = 0 OR idade_horas > 24
    ) GROUP BY camada, tabela, streak HAVING count(*) >= 2"""

STREAM_BACKLOG = f"""
    WITH pending AS (SELECT * FROM event_files WHERE ends_with(file_name, '.json'))
    SELECT count(*) AS pendentes,
        count(*) FILTER (file_name IN (SELECT _source_file FROM streaming_eventos)) AS already_stored,
        (SELECT count(*) FROM (SELECT _source_file FROM streaming_eventos EXCEPT SELECT file_name FROM pending))
            AS processados,
        {to_utc_sql("min(modified_at)")} AS oldest_pending, if(count(*) > 100, 'alerta', 'ok') AS status,
        if(count(*) > 100, 'fila_streaming_alta', NULL) AS alerta
    FROM pending"""
