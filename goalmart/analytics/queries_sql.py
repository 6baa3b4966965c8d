"""DuckDB statements of what the exact analyses return. The tests compare each query with its statement."""

from goalmart.sources.dataset_sql import (
    ENTITY_KEYS,
    TARGET_FOR_YEAR_SQL,
    SHARE_COLUMNS,
    TARGET_COLUMNS_BY_YEAR,
    FIXED_POINT_SCALE,
    change_columns_sql,
    difference,
    mean_fraction_sql,
    round_half_even_sql,
    parse_timestamp_sql,
    comma_join,
    fraction_value_sql,
    number,
    performance_class_sql,
    scorecard_sql,
    with_shared_ctes,
    typed,
    union,
    units,
)

# Means are added up as whole multiples of 1 / _FINE, which is exact for up to sixteen values per mean.
_FIXED_POINT_SCALE = 720720 * FIXED_POINT_SCALE
_FIXED_POINT_RATE = f"(rate_top * {_FIXED_POINT_SCALE} // rate_bottom)"


def _rates_subquery(level: str, condition: str, by: str = "ano") -> str:
    return f"""(
        SELECT {ENTITY_KEYS[level]}, {by}, {mean_fraction_sql("taxa_alfabetizacao", "rate")}, {fraction_value_sql("rate")} AS rate
        FROM clean_indicador_{level} WHERE {condition} GROUP BY {ENTITY_KEYS[level]}, {by}
    )"""


_VALID_RATE_FILTER = "taxa_alfabetizacao BETWEEN 0 AND 100"

NETWORK_GAP = with_shared_ctes(f"""
    WITH rates AS (SELECT *, {_FIXED_POINT_RATE} AS fine FROM {_rates_subquery("municipio", _VALID_RATE_FILTER, "ano, rede")})
    SELECT regiao, ano, other.rede, count(*) AS municipios, avg(other.rate) AS mean_rate, avg(base.rate) AS mean_rate_3,
        {round_half_even_sql("sum(other.fine - base.fine)", f"count(*)::HUGEINT * {_FIXED_POINT_SCALE}", 2)} AS gap,
        count(*) FILTER (other.fine > base.fine) AS ahead
    FROM rates AS other JOIN rates AS base USING (id_municipio, ano) LEFT JOIN municipality_profile USING (id_municipio)
    WHERE other.rede IN (2, 4) AND base.rede = 3 GROUP BY regiao, ano, other.rede""")

REGIONAL_INEQUALITY = with_shared_ctes("""
    SELECT regiao, ano, count(*) AS municipios, avg(rate) AS mean_rate, quantile_cont(rate, 0.1) AS p10,
        quantile_cont(rate, 0.9) AS p90,
        round(sum(step * (place - 1) * (n - place + 1)) / nullif(count(*) * sum(rate), 0), 6) AS gini
    FROM (
        SELECT *, row_number() OVER ascending AS place, rate - lag(rate, 1, 0) OVER ascending AS step,
            count(*) OVER (PARTITION BY regiao, ano) AS n
        FROM yearly_rates LEFT JOIN municipality_profile USING (id_municipio)
        WINDOW ascending AS (PARTITION BY regiao, ano ORDER BY rate, id_municipio)
    ) GROUP BY regiao, ano""")

REGIONAL_ROLLUP = with_shared_ctes(
    """
    SELECT ['uf', 'regiao', NULL, 'nacional'][grouping(regiao, sigla_uf) + 1] AS area_level, ano, regiao, sigla_uf,
        count(*) AS municipios, avg(rate) AS mean_rate,
        sum(rate * populacao) FILTER (populacao > 0) / sum(populacao) FILTER (populacao > 0) AS weighted_rate,
        count(*) FILTER (rate_top >= 80 * rate_bottom) AS at_goal
    FROM yearly_rates LEFT JOIN municipality_profile USING (id_municipio) GROUP BY ano, ROLLUP (regiao, sigla_uf)"""
)

STATE_RECONCILIATION = with_shared_ctes(f"""
    SELECT sigla_uf, ano, rate AS published_rate, weighted / (people * {_FIXED_POINT_SCALE}) AS municipal_rate,
        coalesce(municipios, 0) AS municipios,
        {round_half_even_sql(f"{_FIXED_POINT_RATE} * people - weighted", f"people * {_FIXED_POINT_SCALE}", 2)} AS gap
    FROM {_rates_subquery("uf", f"rede = 5 AND {_VALID_RATE_FILTER}")} FULL JOIN (
        SELECT sigla_uf, ano, count(*) AS municipios,
            sum({_FIXED_POINT_RATE} * populacao) AS weighted, sum(populacao) AS people
        FROM {_rates_subquery("municipio", f"rede = 5 AND {_VALID_RATE_FILTER}")} JOIN municipality_profile USING (id_municipio)
        WHERE sigla_uf IS NOT NULL AND populacao > 0 GROUP BY sigla_uf, ano
    ) USING (sigla_uf, ano)""")

LEVEL_DISTRIBUTION = with_shared_ctes(f"""
    SELECT sigla_uf, ano, nivel, count(*) AS registros, avg(share) AS mean_share,
        sum(avg(share)) OVER (PARTITION BY sigla_uf, ano ORDER BY nivel) AS cumulative_share
    FROM (
        SELECT sigla_uf, ano, unnest(range(9)) AS nivel, unnest([{comma_join(SHARE_COLUMNS)}]) AS share
        FROM clean_indicador_municipio LEFT JOIN municipality_profile USING (id_municipio)
        WHERE rede = 5 AND {" AND ".join(f"{share} BETWEEN 0 AND 100" for share in SHARE_COLUMNS)}
    ) GROUP BY sigla_uf, ano, nivel""")

SOCIOECONOMIC_GRADIENT = with_shared_ctes(
    union(
        f"""SELECT ano, '{factor}' AS factor, count(*) AS municipios,
            if(count(DISTINCT {factor}) > 1 AND count(DISTINCT rate) > 1, corr(rate, {factor}), NULL) AS correlation,
            if(count(DISTINCT {factor}) > 1, regr_slope(rate, {factor}), NULL) AS slope
        FROM yearly_rates JOIN municipality_profile USING (id_municipio)
        WHERE isfinite({factor}::DOUBLE) GROUP BY ano"""
        for factor in ("renda_per_capita", "pct_rural", "gasto_por_aluno", "populacao")
    )
)

RESULTS_EXTRACT = with_shared_ctes(
    f"""
    SELECT id_municipio, rede, taxa_alfabetizacao, {comma_join(SHARE_COLUMNS)}, ano AS ano_referencia
    FROM clean_indicador_municipio
    WHERE ano = 2024 AND rede IN (2, 3, 5) AND (taxa_alfabetizacao + {" + ".join(SHARE_COLUMNS)}) IS NOT NULL"""
)

CLASS_DISTRIBUTION = with_shared_ctes(f"""
    SELECT area_level, ano, {performance_class_sql("diferenca_meta")} AS classificacao, count(*) AS entities,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY area_level, ano) AS pct
    FROM (
        SELECT 'municipio' AS area_level, ano, diferenca_meta FROM ({scorecard_sql("clean_indicador_municipio")})
        UNION ALL
        SELECT 'uf', ano, {difference("rate", "target")} FROM {_rates_subquery("uf", "TRUE")} LEFT JOIN (
            SELECT sigla_uf, ano, {mean_fraction_sql(TARGET_FOR_YEAR_SQL, "target")} FROM clean_meta_uf GROUP BY sigla_uf, ano
        ) USING (sigla_uf, ano)
    ) GROUP BY area_level, ano, classificacao""")

LARGEST_SHORTFALLS = with_shared_ctes(f"""
    SELECT sigla_uf, ano,
        row_number() OVER (PARTITION BY sigla_uf, ano ORDER BY diferenca_meta, id_municipio) AS posicao,
        id_municipio, nome, taxa_alfabetizacao, meta_ano_vigente, diferenca_meta
    FROM ({scorecard_sql("clean_indicador_municipio")}) JOIN municipality_profile USING (id_municipio)
    WHERE diferenca_meta < 0 AND sigla_uf IS NOT NULL QUALIFY posicao <= 10""")

_RANKING_ORDER = "ORDER BY rate DESC NULLS LAST, id_municipio"

MUNICIPAL_RANKING = with_shared_ctes(f"""
    SELECT id_municipio, sigla_uf, rate AS taxa_alfabetizacao, row_number() OVER ({_RANKING_ORDER}) AS posicao_ranking,
        if(sigla_uf IS NULL, NULL, row_number() OVER (PARTITION BY sigla_uf {_RANKING_ORDER})) AS posicao_uf,
        {round_half_even_sql("80 * rate_bottom - rate_top", "rate_bottom", 2)} AS distancia_meta_2030,
        coalesce(rate_top >= 80 * rate_bottom, FALSE) AS bateu_meta_2030
    FROM {_rates_subquery("municipio", "ano = 2024 AND rede IN (2, 3, 5)")}
    LEFT JOIN municipality_profile USING (id_municipio)""")

MUNICIPAL_EVOLUTION = with_shared_ctes(f"""
    SELECT id_municipio, ano, rate AS taxa_alfabetizacao, taxa_anterior, {change_columns_sql("before", "rate")}
    FROM {_rates_subquery("municipio", "TRUE")} LEFT JOIN (
        SELECT id_municipio, ano + 1 AS ano, rate AS taxa_anterior, rate_top AS before_top, rate_bottom AS before_bottom
        FROM {_rates_subquery("municipio", "TRUE")}
    ) USING (id_municipio, ano)""")

OVERALL_PROGRESS = with_shared_ctes(
    union(
        f"""SELECT '{level}' AS area_level, avg(rate) FILTER (ano = 2023) AS media_2023,
            avg(rate) FILTER (ano = 2024) AS media_2024, media_2024 - media_2023 AS variacao,
            80 - media_2024 AS distancia_meta_2030
        FROM {_rates_subquery(level, "TRUE")}""" for level in ENTITY_KEYS
    )
)

_REGRESSION_DENOMINATOR = f"(years * sxx - sx * sx) * {_FIXED_POINT_SCALE}"

GOAL_2030_PROJECTION = with_shared_ctes(
    union(f"""SELECT '{level}' AS area_level, entity, years, last_ano, last_rate,
            {round_half_even_sql("years * sxy - sx * sy", _REGRESSION_DENOMINATOR, 2)} AS pace,
            if(years > 1, least(100, greatest(0, {round_half_even_sql("sxx * sy - sx * sxy", _REGRESSION_DENOMINATOR, 2)})), NULL)
                AS projected_2030,
            greatest(0, {round_half_even_sql(f"{80 * _FIXED_POINT_SCALE} - last_y", f"(2030 - last_ano) * {_FIXED_POINT_SCALE}", 2)}) AS required_pace,
            coalesce(projected_2030 >= 80, FALSE) AS on_track
        FROM (
            SELECT {entity} AS entity, count(*) AS years, max(ano) AS last_ano, arg_max(rate, ano) AS last_rate,
                arg_max(y, ano) AS last_y, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(x * y) AS sxy
            FROM (
                SELECT *, ano - 2030 AS x, {_FIXED_POINT_RATE} AS y
                FROM {_rates_subquery(level, f"ano BETWEEN 2019 AND 2029 AND {_VALID_RATE_FILTER}")}
            ) GROUP BY entity
        )""" for level, entity in ENTITY_KEYS.items())
)

TARGET_REVISIONS = with_shared_ctes(
    f"""
    SELECT id_municipio, target_year, ano, max(stated) AS target, lag(ano) OVER statements AS previous_ano,
        lag(max(stated)) OVER statements AS previous_target,
        if(target > previous_target, 'raised', 'lowered') AS direction
    FROM (
        SELECT id_municipio, ano, unnest(range(2024, 2031)) AS target_year,
            unnest([{comma_join(TARGET_COLUMNS_BY_YEAR.values())}]) AS stated
        FROM clean_meta_municipio
    ) WHERE stated IS NOT NULL GROUP BY id_municipio, target_year, ano
    WINDOW statements AS (PARTITION BY id_municipio, target_year ORDER BY ano) QUALIFY target <> previous_target"""
)

FIRST_KNOWN_LEVEL = with_shared_ctes(
    """
    SELECT id_municipio, min(ano) FILTER (known) AS first_ano,
        first(nivel_alfabetizacao ORDER BY ano, nivel_alfabetizacao) FILTER (known) AS first_level,
        max(ano) FILTER (known) AS last_ano,
        first(nivel_alfabetizacao ORDER BY ano DESC, nivel_alfabetizacao) FILTER (known) AS last_level,
        count(DISTINCT ano) FILTER (known) AS years_known
    FROM (SELECT *, nivel_alfabetizacao IS NOT NULL AS known FROM clean_meta_municipio) GROUP BY id_municipio"""
)

_MEASURE_COLUMNS = (
    "taxa_alfabetizacao",
    "percentual_participacao",
    *TARGET_COLUMNS_BY_YEAR.values(),
)

TARGETS_STANDARDIZED = f"""
    SELECT id_municipio, {typed("ano")} AS ano, rede AS rede_original,
        CASE lower(strip_accents(trim(rede)))
            WHEN 'publica' THEN 'Pública' WHEN 'privada' THEN 'Privada' WHEN 'municipal' THEN 'Municipal'
        END AS rede_padrao,
        {" OR ".join(f"({number(column)}) IS NULL" for column in _MEASURE_COLUMNS)} AS dados_ausentes
    FROM meta_municipio"""

MEASUREMENT_VS_TARGET_ASOF = with_shared_ctes(
    f"""
    SELECT event_id, measured.id_municipio, event_time, rate, target, target_time,
        {round_half_even_sql(f"{units('rate')} - {units('target')}", str(FIXED_POINT_SCALE), 2)} AS diferenca_meta,
        {performance_class_sql("diferenca_meta")} AS classificacao
    FROM (SELECT * FROM usable_events WHERE event_type = 'nova_medicao_desempenho') AS measured ASOF LEFT JOIN (
        SELECT id_municipio, event_time AS target_time, max(rate) AS target
        FROM usable_events WHERE event_type = 'atualizacao_meta' GROUP BY ALL
    ) AS updates ON measured.id_municipio = updates.id_municipio AND event_time >= target_time"""
)

EVENT_LATENESS = with_shared_ctes(f"""
    SELECT stored::DATE AS stored_date, count(*) AS event_rows, count(*) FILTER (delay < 0) AS early,
        count(*) FILTER (delay > 3600) AS over_hour, count(*) FILTER (delay > 86400) AS over_day,
        quantile_cont(delay, 0.5) AS median_delay, quantile_cont(delay, 0.99) AS p99_delay, max(delay) AS max_delay
    FROM (
        SELECT {parse_timestamp_sql("_ingestion_timestamp")} AS stored, (epoch_us(stored) - epoch_us(event_time)) / 1e6 AS delay
        FROM timed_events
    ) WHERE stored IS NOT NULL GROUP BY stored_date""")

EVENT_REJECTIONS = f"""
    SELECT stored_date, reason, count(*) AS event_rows, count(DISTINCT id_municipio) AS municipios FROM (
        SELECT id_municipio, ({parse_timestamp_sql("_ingestion_timestamp")})::DATE AS stored_date, CASE
            WHEN ({parse_timestamp_sql("event_timestamp")}) IS NULL THEN 'unreadable_time'
            WHEN id_municipio IS NULL THEN 'no_municipality'
            WHEN taxa_alfabetizacao_atualizada IS NULL THEN 'no_rate'
            WHEN taxa_alfabetizacao_atualizada NOT BETWEEN 0 AND 100 THEN 'rate_out_of_range' END AS reason
        FROM streaming_eventos
    ) WHERE reason IS NOT NULL GROUP BY ALL"""
