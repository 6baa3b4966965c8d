"""Transformations that produce the five Gold tables.

To match the definition of the published figures, means are unweighted and cover all rows of a key,
including school networks that are rollups of other networks.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalmart.functions.decimals import exact_mean
from goalmart.functions.scoring import attainment, gap, meets_target, target_for_year
from goalmart.literacy import (
    BASE_YEAR,
    GOAL_RATE,
    MUNICIPALITIES,
    RANKED_NETWORKS,
    RATE,
    REPORT_YEAR,
    SCORE,
    STATES,
    TARGET_COLUMNS,
    PARTICIPATION_RATE,
)
from goalmart.operators.reshape import (
    columns_containing,
    filter_by_year,
    pivot_years,
    distinct_years,
)
from goalmart.operators.yearly import reported_rates, with_change, with_target_gap
from goalmart.plans.silver import BASE_RATE, TARGET_TURNOUT, prepare_targets

# Gold column name for each year's target.
_YEARLY_TARGET_ALIASES = {year: f"meta_{year}" for year in TARGET_COLUMNS}


def _mean(col_name: str) -> Column:
    return exact_mean(F.col(col_name))


def _rounded_mean(col_name: str) -> Column:
    return F.bround(_mean(col_name), 2)


def _yearly_target_aggs() -> list[Column]:
    return [
        _mean(name).alias(_YEARLY_TARGET_ALIASES[year])
        for year, name in TARGET_COLUMNS.items()
    ]


def _compare_to_target(
    means: DataFrame, rate_col: str, **extra_cols: Column
) -> DataFrame:
    """Append the year's target, the target gap, `extra_cols` and the performance class, in that order."""
    target_df = means.withColumn(
        "meta_ano_vigente", target_for_year(columns=_YEARLY_TARGET_ALIASES)
    )
    scored_df = with_target_gap(target_df, rate_col, "meta_ano_vigente").withColumns(
        extra_cols
    )
    return scored_df.select(
        *target_df.columns, "diferenca_meta", *extra_cols, "classificacao"
    )


def _municipal_result_aggs() -> list[Column]:
    return [_rounded_mean(name).alias(name) for name in (RATE, SCORE)]


def _municipal_target_aggs() -> list[Column]:
    return [
        _mean(BASE_RATE).alias("taxa_meta_base"),
        *_yearly_target_aggs(),
        F.min("nivel_alfabetizacao").alias("nivel_alfabetizacao"),
        _mean(TARGET_TURNOUT).alias(PARTICIPATION_RATE),
    ]


def _score_municipalities(means: DataFrame, goal: float) -> DataFrame:
    return _compare_to_target(
        means, RATE, bateu_meta_2030=meets_target(F.col(RATE), goal)
    )


def municipal_scorecard(consolidated: DataFrame, goal: float = GOAL_RATE) -> DataFrame:
    """Compare each municipality's yearly rate to that year's target. The rate is rounded before comparison."""
    means = consolidated.groupBy(MUNICIPALITIES.key).agg(
        *_municipal_result_aggs(), *_municipal_target_aggs()
    )
    return _score_municipalities(means, goal)


def municipal_scorecard_from_sources(
    results: DataFrame, targets: DataFrame, goal: float = GOAL_RATE
) -> DataFrame:
    """Build the municipal scorecard from cleaned results and targets, aggregating each by key before the join."""
    aggregated_results = results.groupBy(MUNICIPALITIES.key).agg(
        *_municipal_result_aggs()
    )
    aggregated_targets = (
        prepare_targets(targets)
        .groupBy(MUNICIPALITIES.key)
        .agg(*_municipal_target_aggs())
    )
    return _score_municipalities(
        aggregated_results.join(aggregated_targets, MUNICIPALITIES.key, "left"), goal
    )


def state_ranking(
    consolidated: DataFrame,
    year: int = REPORT_YEAR,
    networks: Iterable[int] = RANKED_NETWORKS,
    goal: float = GOAL_RATE,
) -> DataFrame:
    """Rank states by descending rate for `year`, with nulls last and ties broken by state code.

    If the input has a target column for that year, include the target and a flag for whether it was met.
    """
    rate = F.col(RATE)
    target_col = TARGET_COLUMNS.get(year)
    aggs = [
        _mean(RATE).alias(RATE),
        _mean(SCORE).alias(SCORE),
        _mean(TARGET_TURNOUT).alias(PARTICIPATION_RATE),
    ]
    comparison_cols = []
    if target_col in consolidated.columns:
        aggs.append(_mean(target_col).alias(target_col))
        comparison_cols = [
            target_col,
            meets_target(rate, F.col(target_col)).alias(f"bateu_meta_{year}"),
        ]
    # The window partition is small: one row per state.
    rank_window = Window.partitionBy("ano").orderBy(rate.desc_nulls_last(), "sigla_uf")
    return (
        filter_by_year(consolidated, year, networks)
        .groupBy(STATES.key)
        .agg(*aggs)
        .select(
            "sigla_uf",
            RATE,
            SCORE,
            PARTICIPATION_RATE,
            F.row_number().over(rank_window).cast("bigint").alias("posicao_ranking"),
            gap(F.lit(float(goal)), rate).alias("distancia_meta_2030"),
            meets_target(rate, goal).alias("bateu_meta_2030"),
            F.col("ano").alias("ano_referencia"),
            *comparison_cols,
        )
    )


def target_vs_actual(consolidated: DataFrame) -> DataFrame:
    """Compare each state's unrounded yearly rate to that year's target: gap, attainment and performance class."""
    means = consolidated.groupBy(STATES.key).agg(
        _mean(RATE).alias("taxa_realizada"),
        *_yearly_target_aggs(),
        _mean(TARGET_TURNOUT).alias(PARTICIPATION_RATE),
    )
    attainment_pct = attainment(F.col("taxa_realizada"), F.col("meta_ano_vigente"))
    return _compare_to_target(
        means, "taxa_realizada", pct_atingimento_meta=attainment_pct
    )


def state_evolution(
    results: DataFrame, base_year: int = BASE_YEAR, year: int = REPORT_YEAR
) -> DataFrame:
    """Pivot state rates to one column per available year, sorted by descending change from `base_year` to `year`."""
    available_years = distinct_years(results)
    missing_years = {base_year, year}.difference(available_years)
    rates = pivot_years(
        reported_rates(results, STATES.key),
        "sigla_uf",
        "rate",
        sorted([*available_years, *missing_years]),
        "taxa_",
    )
    return (
        with_change(rates, f"taxa_{base_year}", f"taxa_{year}")
        .drop(*(f"taxa_{missing_year}" for missing_year in missing_years))
        .orderBy(F.desc_nulls_last("variacao_absoluta"), "sigla_uf")
    )


def national_panel(consolidated: DataFrame, national_targets: DataFrame) -> DataFrame:
    """Average all state rows by year and left join each distinct set of that year's national targets."""
    means = consolidated.groupBy("ano").agg(
        _rounded_mean(RATE).alias("taxa_media_nacional"),
        _rounded_mean(SCORE).alias("media_portugues_nacional"),
        F.count_distinct("sigla_uf").alias("total_ufs"),
    )
    distinct_targets = national_targets.select(
        "ano", *columns_containing(national_targets, "meta_alfabetizacao")
    ).distinct()
    return means.join(distinct_targets, "ano", "left").sortWithinPartitions("ano")
