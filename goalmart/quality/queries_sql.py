"""DuckDB statements of what the checks and profiles return. The tests compare each query with its statement."""

from goalmart.sources.dataset_sql import (
    COLUMNS,
    ENTITY_KEYS,
    EVENT_COLUMNS,
    MEASURE_COLUMNS,
    SHARE_COLUMNS,
    TARGET_COLUMNS_BY_YEAR,
    TEXT_COLUMNS,
    FIXED_POINT_SCALE,
    round_half_even_sql,
    join_targets_sql,
    comma_join,
    number,
    rounded_mean_sql,
    with_shared_ctes,
    typed,
    union,
    units,
)


def _cells(table: str, source: str | None = None, kept: str = "") -> str:
    """One row per cell, as text."""
    names = comma_join(f"'{c}'" for c in COLUMNS[table])
    values = comma_join(f"{c}::VARCHAR" for c in COLUMNS[table])
    return f"""SELECT '{table}' AS fonte, {kept} unnest([{names}]) AS coluna, unnest([{values}]) AS valor
        FROM {source or table}"""


_ALL_CELLS = union(map(_cells, COLUMNS))
_DUPLICATE_CHECK_COLUMNS = {
    **{table: comma_join(columns) for table, columns in COLUMNS.items()},
    "streaming_eventos": EVENT_COLUMNS,
}

CHECK_DUPLICATES = union(
    f"""SELECT '{table}' AS fonte, coalesce(sum(copies), 0)::BIGINT AS registros, registros - count(*) AS duplicatas,
        count(*) FILTER (copies > 1) AS repeated_kinds, coalesce(max(copies), 0) AS most_copies,
        if(duplicatas = 0, 'ok', 'alerta') AS status
    FROM (SELECT count(*) AS copies FROM {table} GROUP BY {columns})"""
    for table, columns in _DUPLICATE_CHECK_COLUMNS.items()
)

CHECK_NULLS = f"""
    SELECT *, {round_half_even_sql("100 * nulos", "registros", 1)} AS pct FROM (
        SELECT fonte, coluna, count(*) - count(valor) AS nulos, count(*) AS registros FROM ({_ALL_CELLS}) GROUP BY ALL
    ) WHERE nulos * 5 > registros"""

CHECK_CONSISTENCY = f"""
    SELECT fonte, coluna, if(value < 0, 'valores negativos', 'acima de 100') AS problema, count(*) AS quantidade
    FROM (SELECT *, {number("valor")} AS value FROM ({_ALL_CELLS}))
    WHERE value < 0 OR (value > 100 AND regexp_matches(coluna, 'pct|percentual|meta|indicador|taxa')) GROUP BY ALL"""

_FOREIGN_KEYS = (
    ("indicador_uf", "meta_uf", "sigla_uf"),
    ("indicador_municipio", "meta_municipio", "id_municipio"),
    ("streaming_eventos", "indicador_municipio", "id_municipio"),
)

CHECK_RELATIONSHIP = union(
    f"""SELECT '{child}.{key}' AS de, '{parent}.{key}' AS para, count(DISTINCT {key}) AS orfaos,
        count(*) AS orphan_rows, list_aggregate(list_sort(list(DISTINCT {key}))[:5], 'string_agg', '|') AS exemplos,
        if(orfaos = 0, 'ok', 'alerta') AS status
    FROM {child} ANTI JOIN {parent} USING ({key}) WHERE {key} IS NOT NULL"""
    for child, parent, key in _FOREIGN_KEYS
)

ORPHAN_KEYS = union(
    f"""SELECT '{child}.{key}' AS de, '{parent}.{key}' AS para, {key} AS key, count(*) AS orphan_rows
    FROM {child} ANTI JOIN {parent} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}"""
    for child, parent, key in _FOREIGN_KEYS
)

QUALITY_SUITE = f"""
    WITH sources AS (SELECT unnest([{comma_join(f"'{table}'" for table in COLUMNS)}]) AS fonte)
    SELECT verificacao, fonte, findings, if(findings = 0, 'ok', 'alerta') AS status FROM (
        SELECT 'duplicatas' AS verificacao, fonte, duplicatas AS findings FROM ({CHECK_DUPLICATES})
        UNION ALL
        SELECT 'nulos', fonte, count(coluna) FROM sources LEFT JOIN ({CHECK_NULLS}) USING (fonte) GROUP BY fonte
        UNION ALL
        SELECT 'consistencia', fonte, count(coluna) FROM sources LEFT JOIN ({CHECK_CONSISTENCY}) USING (fonte)
        GROUP BY fonte
        UNION ALL
        SELECT 'relacionamento', split_part(de, '.', 1), orfaos FROM ({CHECK_RELATIONSHIP})
    ) JOIN sources USING (fonte)"""

CHECK_UNIQUE_KEY = with_shared_ctes(
    union(
        f"""SELECT '{level}_consolidado' AS tabela, {entity} AS entity, ano, rede,
            joined_rows // greatest(target_rows, 1) AS result_rows, coalesce(target_rows, 0) AS target_rows, joined_rows
        FROM (SELECT {entity}, ano, rede, count(*) AS joined_rows FROM {level}_consolidado GROUP BY ALL)
        LEFT JOIN (SELECT {entity}, ano, count(*) AS target_rows FROM clean_meta_{level} GROUP BY ALL)
        USING ({entity}, ano) WHERE joined_rows > 1"""
        for level, entity in ENTITY_KEYS.items()
    )
)

_MINIMUM_ROWS = dict(zip(COLUMNS, (1000, 50, 1000, 20, 1), strict=True))

CHECK_RANGE = with_shared_ctes(
    union(
        f"""SELECT '{table}' AS fonte, '{name}' AS check_name, count(value) AS checked,
            count(*) FILTER (value < {low}) AS too_low, count(*) FILTER (value > {high}) AS too_high,
            min(value) AS lowest, max(value) AS highest, too_low + too_high = 0 AS passed
        FROM (SELECT {value}::DOUBLE AS value FROM typed_{table})"""
        for table, minimum in _MINIMUM_ROWS.items()
        for name, value, low, high in (
            ("ano", "ano", 2019, 2030),
            ("taxa_alfabetizacao", "taxa_alfabetizacao", 0, 100),
            ("registros", "count(*)", minimum, "NULL"),
        )
    )
)

_UNEXPECTED_VALUE_QUERIES = [
    f"""SELECT '{table}' AS fonte, '{column}' AS coluna, {column}::VARCHAR AS valor, 'unexpected' AS problem,
        count(*) AS registros
    FROM typed_{table} WHERE {column}::VARCHAR NOT IN ('0', '1', '2', '3', '4', '5') GROUP BY valor"""
    for table, column in (
        ("indicador_municipio", "rede"),
        ("indicador_uf", "rede"),
        ("meta_municipio", "nivel_alfabetizacao"),
    )
]
_MISSING_VALUE_QUERIES = [
    f"""SELECT '{table}' AS fonte, '{column}' AS coluna, value::VARCHAR AS valor, 'absent' AS problem, 0 AS registros
    FROM ({required} EXCEPT SELECT {column} FROM typed_{table}) AS absent(value) WHERE value IS NOT NULL"""
    for table, column, required in (
        ("indicador_municipio", "ano", "SELECT unnest([2023, 2024])"),
        ("indicador_uf", "ano", "SELECT unnest([2023, 2024])"),
        ("indicador_uf", "sigla_uf", "SELECT sigla_uf FROM meta_uf"),
    )
]

CHECK_VALUE_SET = with_shared_ctes(
    union(_UNEXPECTED_VALUE_QUERIES + _MISSING_VALUE_QUERIES)
)

CHECK_DERIVED_COLUMN = with_shared_ctes(f"""
    SELECT 'base_rate' AS check_name, id_municipio, ano, taxa_alfabetizacao AS stored_value, expected_value
    FROM clean_meta_municipio JOIN (
        SELECT id_municipio, ano, {rounded_mean_sql("taxa_alfabetizacao")} AS expected_value
        FROM clean_indicador_municipio WHERE rede = 3 GROUP BY id_municipio, ano
    ) USING (id_municipio, ano) WHERE stored_value <> expected_value
    UNION ALL
    SELECT 'top_level', id_municipio, ano, {SHARE_COLUMNS[8]} AS stored_value, {round_half_even_sql("rest", str(FIXED_POINT_SCALE), 2)} AS due
    FROM (SELECT *, {" - ".join(map(units, ["100::DOUBLE", *SHARE_COLUMNS[:8]]))} AS rest FROM clean_indicador_municipio)
    WHERE abs({units("stored_value")} - {units("due")}) > {FIXED_POINT_SCALE // 20}""")

CHECK_TARGET_TRAJECTORY = with_shared_ctes(
    f"""
    SELECT id_municipio, ano, target_year, target, lag(target_year) OVER path AS previous_year,
        lag(target) OVER path AS previous_target
    FROM (
        SELECT row_no, id_municipio, ano, unnest(range(2024, 2031)) AS target_year,
            unnest([{comma_join(TARGET_COLUMNS_BY_YEAR.values())}]) AS target
        FROM (SELECT *, row_number() OVER () AS row_no FROM clean_meta_municipio)
    ) WHERE target IS NOT NULL
    WINDOW path AS (PARTITION BY row_no ORDER BY target_year) QUALIFY target < previous_target"""
)

_CANDIDATE_TABLES = {
    **{table: f"typed_{table}" for table in COLUMNS},
    **{
        f"{level}_consolidado": f"({join_targets_sql('typed', level)})"
        for level in ENTITY_KEYS
    },
}

TABLE_SCORECARD = with_shared_ctes(
    union(
        f"""SELECT '{name}' AS tabela, registros, registros - kinds AS duplicatas, null_pct,
            if(registros = kinds, 'OK', 'WARN') AS status
        FROM (
            SELECT count(*) AS registros, count(DISTINCT cells) AS kinds,
                avg(100 - 100 * list_count(cells) / len(cells)) AS null_pct
            FROM (SELECT [*COLUMNS(*)] AS cells FROM (SELECT COLUMNS(*)::VARCHAR FROM {rows}))
        )"""
        for name, rows in _CANDIDATE_TABLES.items()
    )
)

JOIN_MATCH_RATE = with_shared_ctes(
    union(
        f"""SELECT '{level}_consolidado' AS tabela, ano, count(*) AS registros, count(found) AS matched,
            count(meta_alfabetizacao_2030) AS with_target, with_target / registros AS match_rate
        FROM clean_indicador_{level} LEFT JOIN (SELECT *, 1 AS found FROM clean_meta_{level}) USING ({entity}, ano)
        GROUP BY ROLLUP (ano) HAVING count(*) > 0"""
        for level, entity in ENTITY_KEYS.items()
    )
)

_STORED_COLUMNS = {
    **COLUMNS,
    "streaming_eventos": [
        *EVENT_COLUMNS.split(", "),
        "_ingestion_timestamp",
        "_source_file",
        "_job_version",
    ],
}

SOURCE_PROFILE = union(
    f"""SELECT '{table}' AS fonte, '{column}' AS coluna, {place}::BIGINT AS column_no,
        replace(lower(typeof(min({column}))), 'varchar', 'string') AS data_type, count(*) AS registros,
        {len(columns)}::BIGINT AS colunas, count(DISTINCT {column}) AS distinct_values,
        if(data_type = 'string', max(length({column}::VARCHAR)), NULL) AS longest
    FROM {table}"""
    for table, columns in _STORED_COLUMNS.items()
    for place, column in enumerate(columns, 1)
)

NULL_PROFILE = with_shared_ctes(f"""
    SELECT fonte, ano, coluna, nulos, registros, {round_half_even_sql("100 * nulos", "registros", 1)} AS pct,
        {round_half_even_sql("100 * all_nulls", "all_rows", 1)} AS table_pct
    FROM (
        SELECT fonte, ano, coluna, count(*) - count(valor) AS nulos, count(*) AS registros,
            sum(nulos) OVER whole AS all_nulls, sum(registros) OVER whole AS all_rows
        FROM ({union(_cells(table, f"typed_{table}", "ano,") for table in COLUMNS)})
        GROUP BY fonte, ano, coluna WINDOW whole AS (PARTITION BY fonte, coluna)
    ) WHERE nulos > 0""")

_ENTITY_CELLS = union(
    _cells(f"{kind}_{level}", kept=f"{entity} AS entity,")
    for kind in ("indicador", "meta")
    for level, entity in ENTITY_KEYS.items()
)

COLUMN_DOMAIN = f"""
    SELECT fonte, coluna, valor, count(*) AS registros, count(DISTINCT entity) AS entities FROM ({_ENTITY_CELLS})
    WHERE coluna IN ('ano', 'serie', 'rede', 'sigla_uf', 'nivel_alfabetizacao') AND valor <> '' GROUP BY ALL"""

DESCRIBE_NUMERIC = with_shared_ctes(
    union(
        f"""SELECT 'indicador_{level}' AS fonte, '{column}' AS coluna, count(x) AS n, avg(x) AS mean,
            stddev_samp(x) AS std, min(x) AS minimum, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
            quantile_cont(x, 0.75) AS q3, max(x) AS maximum
        FROM (SELECT {column} AS x FROM typed_indicador_{level})"""
        for level in ENTITY_KEYS
        for column in MEASURE_COLUMNS
    )
)

CSV_SCAN_INFERRED = with_shared_ctes(
    f"""
    SELECT file_name, coluna, count(valor) AS filled, CASE
        WHEN filled = 0 THEN 'empty'
        WHEN filled = count(try_cast(valor AS BIGINT)) FILTER (regexp_full_match(valor, ' *[+-]?[0-9]+ *'))
            THEN 'bigint'
        WHEN filled = count({number("valor")}) THEN 'double' ELSE 'string' END AS inferred_type,
        if(inferred_type = 'string', NULL, max({number("valor")})) AS maximum
    FROM csv_headers LEFT JOIN csv_cells USING (file_name, coluna) GROUP BY file_name, coluna"""
)

CAST_LOSS_REPORT = union(
    f"""SELECT '{table}' AS fonte, '{column}' AS coluna, coalesce(sum(cells), 0)::BIGINT AS filled,
        coalesce(sum(cells) FILTER (NOT is_lost), 0)::BIGINT AS parsed, filled - parsed AS lost,
        first(valor ORDER BY cells DESC, valor) FILTER (is_lost) AS commonest_lost,
        coalesce(max(cells) FILTER (is_lost), 0) AS commonest_count
    FROM (
        SELECT {column} AS valor, ({typed(column)}) IS NULL AS is_lost, count(*) AS cells
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}
    )"""
    for table, columns in COLUMNS.items()
    for column in columns
    if column not in TEXT_COLUMNS
)


def _entity_counts_sql(level: str) -> str:
    entity = ENTITY_KEYS[level]
    return f"""
        (SELECT {entity}, count(*) AS results FROM indicador_{level} WHERE {entity} IS NOT NULL GROUP BY ALL) FULL JOIN
        (SELECT {entity}, count(*) AS targets FROM meta_{level} WHERE {entity} IS NOT NULL GROUP BY ALL)
        USING ({entity})"""


KEY_OVERLAP = union(
    f"""SELECT '{level}' AS area_level, count(results) AS in_results, count(targets) AS in_targets,
        count(results + targets) AS in_both, in_results - in_both AS results_only, in_targets - in_both AS targets_only
    FROM {_entity_counts_sql(level)}"""
    for level in ENTITY_KEYS
)

KEY_COVERAGE = f"""
    SELECT id_municipio,
        CASE WHEN targets IS NULL THEN 'results_only' WHEN results IS NULL THEN 'targets_only' ELSE 'both' END AS side,
        coalesce(results, 0) AS result_rows, coalesce(targets, 0) AS target_rows,
        id_municipio IN (SELECT id_municipio FROM municipality_profile) AS registered
    FROM {_entity_counts_sql("municipio")}"""
