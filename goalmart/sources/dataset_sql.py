"""Shared SQL fragments for the DuckDB reference statements that define each query's expected output.

Tests compare each query with its reference statement. To keep the check independent, the SQL uses naive
approaches, such as whole-table windows and cross joins, and exact arithmetic on integer fractions.
No job runs this SQL. Each input table must be registered as a view with the same name.
"""

from collections.abc import Iterable

from goalmart.functions.parsing import MISSING_MARKERS

SHARE_COLUMNS = [f"proporcao_aluno_nivel_{level}" for level in range(9)]
TARGET_COLUMNS_BY_YEAR = {
    year: f"meta_alfabetizacao_{year}" for year in range(2024, 2031)
}
MEASURE_COLUMNS = ["taxa_alfabetizacao", "media_portugues", *SHARE_COLUMNS]
_TARGET_VALUE_COLUMNS = ["rede", "taxa_alfabetizacao", *TARGET_COLUMNS_BY_YEAR.values()]

COLUMNS = {
    "indicador_municipio": ["ano", "id_municipio", "serie", "rede", *MEASURE_COLUMNS],
    "indicador_uf": ["ano", "sigla_uf", "serie", "rede", *MEASURE_COLUMNS],
    "meta_municipio": [
        "ano",
        "id_municipio",
        *_TARGET_VALUE_COLUMNS,
        "nivel_alfabetizacao",
        "percentual_participacao",
    ],
    "meta_uf": ["ano", "sigla_uf", *_TARGET_VALUE_COLUMNS, "percentual_participacao"],
    "meta_brasil": ["ano", *_TARGET_VALUE_COLUMNS, "percentual_participacao"],
}
TEXT_COLUMNS = ("id_municipio", "sigla_uf", "nivel_alfabetizacao")
ENTITY_KEYS = {"municipio": "id_municipio", "uf": "sigla_uf"}
EVENT_COLUMNS = (
    "event_id, event_timestamp, event_type, id_municipio, taxa_alfabetizacao_atualizada"
)
MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)


def comma_join(items: Iterable[str]) -> str:
    return ", ".join(items)


def union(queries: Iterable[str]) -> str:
    return "\nUNION ALL BY NAME\n".join(f"({query})" for query in queries)


def number(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim({expr}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} + 0 END"


def typed(column: str) -> str:
    if column in ("ano", "serie", "rede"):
        return f"CASE WHEN ({number(column)}) % 1 = 0 THEN try_cast({number(column)} AS BIGINT) END"
    return column if column in TEXT_COLUMNS else number(column)


def cast_columns_sql(table: str) -> str:
    return comma_join(f"{typed(column)} AS {column}" for column in COLUMNS[table])


def has_null_key(table: str) -> str:
    keys = [
        column for column in COLUMNS[table] if column in ("ano", *ENTITY_KEYS.values())
    ]
    return "(" + " OR ".join(f"{column} IS NULL" for column in keys) + ")"


def parse_timestamp_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {to_utc_sql(f'try_cast({expr} AS TIMESTAMPTZ)')} END"


def to_utc_sql(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


FIXED_POINT_SCALE = 10**9


def units(value: str) -> str:
    """Convert a double to a fixed-point integer with nine decimal places."""
    return f"round(({value}) * {FIXED_POINT_SCALE})::HUGEINT"


def mean_fraction_sql(value: str, name: str) -> str:
    """Aggregate the mean as the fraction `<name>_top / <name>_bottom`. The numerator is null if there are no values."""
    return f"sum({units(value)}) AS {name}_top, count({value})::HUGEINT * {FIXED_POINT_SCALE} AS {name}_bottom"


def round_half_even_sql(numerator: str, denominator: str, scale: int) -> str:
    """Round an integer fraction half-even to `scale` decimal places, as a double. Null if the denominator is zero."""
    scaled = f"abs(({numerator})::HUGEINT * {10**scale})"
    divisor = f"nullif(abs({denominator}), 0)"
    quotient = f"({scaled} // {divisor})"
    twice_remainder = f"2 * ({scaled} % {divisor})"
    round_up = f"({twice_remainder} > {divisor} OR ({twice_remainder} = {divisor} AND {quotient} % 2 = 1))::INT"
    return f"((sign({numerator}) * sign({denominator}) * ({quotient} + {round_up}))::DOUBLE / {10**scale})"


def rounded_mean_sql(value: str) -> str:
    return round_half_even_sql(
        f"sum({units(value)})", f"count({value})::HUGEINT * {FIXED_POINT_SCALE}", 2
    )


def fraction_value_sql(name: str) -> str:
    return f"({name}_top / nullif({name}_bottom, 0))"


def difference(left: str, right: str) -> str:
    """Subtract the named fraction `right` from `left`, rounding to two decimal places."""
    return round_half_even_sql(
        f"{left}_top * {right}_bottom - {right}_top * {left}_bottom",
        f"{left}_bottom * {right}_bottom",
        2,
    )


def performance_class_sql(gap: str) -> str:
    return f"""CASE WHEN {gap} IS NULL THEN 'Sem meta definida' WHEN {gap} >= 5 THEN 'Acima da meta'
        WHEN {gap} >= 0 THEN 'Na meta' WHEN {gap} >= -5 THEN 'Abaixo da meta' ELSE 'Muito abaixo da meta' END"""


def change_columns_sql(old: str, new: str) -> str:
    """Build the absolute change, percent change and trend columns from two named fractions."""
    percent = round_half_even_sql(
        f"100 * ({new}_top * {old}_bottom - {old}_top * {new}_bottom)",
        f"{new}_bottom * {old}_top",
        1,
    )
    return f"""{difference(new, old)} AS variacao_absoluta, {percent} AS variacao_percentual,
        CASE sign(variacao_absoluta) WHEN 1 THEN 'Melhorou' WHEN -1 THEN 'Piorou' ELSE 'Estável' END AS tendencia"""


TARGET_FOR_YEAR_SQL = f"CASE ano {' '.join(f'WHEN {year} THEN {column}' for year, column in TARGET_COLUMNS_BY_YEAR.items())} END"


def join_targets_sql(stage: str, level: str) -> str:
    """Left join an area level's `clean` or `typed` results to their targets."""
    return f"""SELECT * FROM {stage}_indicador_{level} LEFT JOIN (
        SELECT * EXCLUDE (rede) RENAME (
            taxa_alfabetizacao AS taxa_alfabetizacao_meta_base, percentual_participacao AS percentual_participacao_meta
        ) FROM {stage}_meta_{level}
    ) USING ({ENTITY_KEYS[level]}, ano)"""


def scorecard_sql(results: str) -> str:
    """Build the municipal scorecard query over the `results` relation."""
    return f"""
    SELECT id_municipio, ano, taxa_alfabetizacao, media_portugues, taxa_meta_base,
        {comma_join(f"meta_{year}" for year in TARGET_COLUMNS_BY_YEAR)}, nivel_alfabetizacao, percentual_participacao,
        {fraction_value_sql("target")} AS meta_ano_vigente, {difference("rate", "target")} AS diferenca_meta,
        coalesce(taxa_alfabetizacao >= 80, FALSE) AS bateu_meta_2030,
        {performance_class_sql("diferenca_meta")} AS classificacao
    FROM (
        SELECT *, {units("taxa_alfabetizacao")} AS rate_top, {FIXED_POINT_SCALE} AS rate_bottom FROM (
            SELECT id_municipio, ano, {rounded_mean_sql("taxa_alfabetizacao")} AS taxa_alfabetizacao,
                {rounded_mean_sql("media_portugues")} AS media_portugues
            FROM {results} GROUP BY id_municipio, ano
        )
    ) LEFT JOIN (
        SELECT id_municipio, ano, avg(taxa_alfabetizacao) AS taxa_meta_base,
            {comma_join(f"avg({column}) AS meta_{year}" for year, column in TARGET_COLUMNS_BY_YEAR.items())},
            min(nivel_alfabetizacao) AS nivel_alfabetizacao, avg(percentual_participacao) AS percentual_participacao,
            {mean_fraction_sql(TARGET_FOR_YEAR_SQL, "target")}
        FROM clean_meta_municipio GROUP BY id_municipio, ano
    ) USING (id_municipio, ano)"""


_QUOTED_FIELD = r'"((?:[^"]|"")*)"((?:[^",\n][^,\n]*)?)'

_SHARED_CTES = {
    **{
        f"typed_{table}": f"SELECT {cast_columns_sql(table)} FROM {table}"
        for table in COLUMNS
    },
    **{
        f"clean_{table}": f"SELECT DISTINCT * FROM typed_{table} WHERE NOT {has_null_key(table)}"
        for table in COLUMNS
    },
    **{
        f"{level}_consolidado": join_targets_sql("clean", level)
        for level in ENTITY_KEYS
    },
    "yearly_rates": f"""
        SELECT id_municipio, ano, {mean_fraction_sql("taxa_alfabetizacao", "rate")}, {fraction_value_sql("rate")} AS rate
        FROM clean_indicador_municipio WHERE taxa_alfabetizacao BETWEEN 0 AND 100 GROUP BY id_municipio, ano""",
    "timed_events": f"""
        SELECT * FROM (SELECT *, {parse_timestamp_sql("event_timestamp")} AS event_time FROM streaming_eventos)
        WHERE event_time IS NOT NULL""",
    "usable_events": f"""
        SELECT DISTINCT {EVENT_COLUMNS}, event_time, taxa_alfabetizacao_atualizada AS rate, year(event_time) AS ano
        FROM timed_events WHERE id_municipio IS NOT NULL AND taxa_alfabetizacao_atualizada BETWEEN 0 AND 100""",
    "json_files": """
        SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE FALSE END AS is_valid
        FROM event_files WHERE ends_with(file_name, '.json')""",
    "json_members": """
        SELECT file_name, modified_at, member.key, member.type, member.value ->> '$' AS value
        FROM json_files, json_each(if(is_valid, body, '{}')) AS member
        QUALIFY row_number() OVER (PARTITION BY file_name, member.key ORDER BY member.id DESC) = 1""",
    "csv_tokens": rf"""
        SELECT file_name, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no FROM (
            SELECT file_name, regexp_extract_all(
                regexp_replace(body, '^\x{{FEFF}}', '') || chr(10), '(?:{_QUOTED_FIELD}|[^,\n]*)[,\n]'
            ) AS tokens FROM csv_deliveries
        )""",
    "csv_fields": rf"""
        SELECT file_name, dense_rank() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS record_no,
            row_number() OVER (PARTITION BY file_name, line_no ORDER BY token_no) AS field_no,
            starts_with(raw, '"') AND NOT regexp_full_match(raw, '{_QUOTED_FIELD}') AS is_unclosed,
            if(starts_with(raw, '"'), replace(regexp_extract(raw, '{_QUOTED_FIELD}', 1), '""', '"')
                || regexp_extract(raw, '{_QUOTED_FIELD}', 2), raw) AS field
        FROM (
            SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS raw,
                count_if(ends_with(token, chr(10))) OVER (PARTITION BY file_name ORDER BY token_no)
                    - ends_with(token, chr(10))::INT AS line_no,
                lag(token, 1, chr(10)) OVER (PARTITION BY file_name ORDER BY token_no) AS token_before
            FROM csv_tokens
        ) WHERE NOT (raw = '' AND ends_with(token, chr(10)) AND ends_with(token_before, chr(10)))""",
    "csv_verdicts": """
        SELECT file_name, modified_at, max(record_no) AS records, CASE
            WHEN NOT ends_with(file_name, '.csv') THEN 'ignored'
            WHEN count(field) = 0 THEN 'empty'
            WHEN bool_or(is_unclosed) THEN 'unclosed_quote'
            WHEN max(field_no) > count_if(record_no = 0) THEN 'long_record'
            ELSE 'ok' END AS status
        FROM csv_deliveries LEFT JOIN csv_fields USING (file_name) GROUP BY file_name, modified_at""",
    "csv_headers": """
        SELECT file_name, field AS coluna, min(field_no) AS field_no
        FROM csv_fields JOIN csv_verdicts USING (file_name) WHERE record_no = 0 AND status = 'ok' GROUP BY ALL""",
    "csv_cells": f"""
        SELECT file_name, record_no, coluna, if(field IN ({MISSING_MARKERS_SQL}), NULL, field) AS valor
        FROM csv_fields JOIN csv_headers USING (file_name, field_no) WHERE record_no > 0""",
    "csv_records": f"""
        SELECT file_name AS _source_file, record_no,
            {comma_join(f"max(valor) FILTER (coluna = '{name}') AS {name}" for name in COLUMNS["indicador_municipio"])}
        FROM csv_cells GROUP BY file_name, record_no""",
}


def with_shared_ctes(query: str) -> str:
    """Build a complete statement by prepending the shared CTEs that the query depends on."""
    required_ctes: dict[str, str] = {}
    for name, definition in reversed(_SHARED_CTES.items()):
        if any(name in sql for sql in (query, *required_ctes.values())):
            required_ctes[name] = definition
    definitions = ",\n".join(
        f"{name} AS ({definition})"
        for name, definition in reversed(required_ctes.items())
    )
    return f"WITH {definitions}\nSELECT * FROM ({query})" if required_ctes else query
