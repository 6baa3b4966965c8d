"""Performance, rankings and trends for municipalities and states. All functions expect cleaned input."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalmart.analytics.regional import located
from goalmart.functions.decimals import exact_mean, round_half_even
from goalmart.functions.scoring import gap, meets_target, clamp_percentage
from goalmart.literacy import (
    BASE_YEAR,
    FIRST_YEAR,
    GOAL_RATE,
    GOAL_YEAR,
    MUNICIPALITIES,
    RANKED_NETWORKS,
    RATE,
    REPORT_YEAR,
    TARGET_YEARS,
    AreaLevel,
)
from goalmart.operators.ordered import position, scan, range_partition
from goalmart.operators.reshape import (
    columns_containing,
    drop_incomplete_rows,
    filter_by_year,
    filter_by_years,
)
from goalmart.operators.yearly import (
    plausible_rates,
    reported_rates,
    with_change,
    with_target_gap,
    yearly_targets,
)


def extract_results(
    results: DataFrame,
    year: int = REPORT_YEAR,
    networks: Iterable[int] = RANKED_NETWORKS,
    substring: str = "nivel",
) -> DataFrame:
    """Filter by year and networks, dropping rows missing the rate or any column whose name contains `substring`."""
    measure_cols = [RATE, *columns_containing(results, substring)]
    output_cols = dict.fromkeys(["id_municipio", "rede", *measure_cols])
    return drop_incomplete_rows(
        filter_by_year(results, year, networks), measure_cols
    ).select(*output_cols, F.col("ano").alias("ano_referencia"))


def compare_results_to_targets(
    results: DataFrame, targets: DataFrame, level: AreaLevel
) -> DataFrame:
    """Return rate, target, gap and class per entity and year. As in Gold, only municipal rates are rounded first."""
    rates = reported_rates(results, level.key)
    if level == MUNICIPALITIES:
        rates = rates.withColumn("rate", F.bround("rate", 2))
    return with_target_gap(
        rates.join(
            yearly_targets(filter_by_years(targets, TARGET_YEARS), level.key),
            level.key,
            "left",
        )
    )


def summarize_performance_classes(classified: DataFrame) -> DataFrame:
    """Return the count and percentage of entities in each performance class, per year."""
    counts = classified.groupBy("ano", "classificacao").agg(
        F.count("*").alias("entities")
    )
    return counts.withColumn(
        "pct",
        F.col("entities") * 100.0 / F.sum("entities").over(Window.partitionBy("ano")),
    )


def rank_shortfalls(
    results: DataFrame, targets: DataFrame, registry: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` municipalities furthest below target in each state and year."""
    shortfall_window = Window.partitionBy("sigla_uf", "ano").orderBy(
        "diferenca_meta", "id_municipio"
    )
    return (
        compare_results_to_targets(
            filter_by_years(results, TARGET_YEARS), targets, MUNICIPALITIES
        )
        .where("diferenca_meta < 0")
        .join(registry.where("sigla_uf IS NOT NULL"), "id_municipio")
        # Filtering directly on the row number lets Spark keep only each task's top N rows before the shuffle.
        .withColumn("place", F.row_number().over(shortfall_window))
        .where(F.col("place") <= top_n)
        .select(
            "sigla_uf",
            "ano",
            F.col("place").cast("bigint").alias("posicao"),
            "id_municipio",
            "nome",
            F.col("rate").alias(RATE),
            F.col("target").alias("meta_ano_vigente"),
            "diferenca_meta",
        )
    )


def rank_municipalities(
    results: DataFrame,
    registry: DataFrame,
    year: int = REPORT_YEAR,
    networks: Iterable[int] = RANKED_NETWORKS,
    goal: float = GOAL_RATE,
) -> DataFrame:
    """Rank municipalities by rate, nationally and within each state. Nulls sort last and ties are broken by id."""
    rate = F.col("rate")
    rates = located(
        reported_rates(filter_by_year(results, year, networks), ["id_municipio"]),
        registry,
        "sigla_uf",
    )
    national_ranking = scan(
        range_partition(rates, [rate.desc_nulls_last(), "id_municipio"]),
        posicao_ranking=position(),
    )
    return scan(national_ranking, ["sigla_uf"], in_state=position()).select(
        "id_municipio",
        "sigla_uf",
        rate.alias(RATE),
        "posicao_ranking",
        F.when(F.isnotnull("sigla_uf"), F.col("in_state")).alias("posicao_uf"),
        gap(F.lit(float(goal)), rate).alias("distancia_meta_2030"),
        meets_target(rate, goal).alias("bateu_meta_2030"),
    )


def year_over_year_changes(results: DataFrame) -> DataFrame:
    """Compute each municipality's year-over-year rate change. Only consecutive years are compared."""
    year_window = Window.partitionBy("id_municipio").orderBy("ano")
    previous_rate = F.when(
        F.lag("ano").over(year_window) + 1 == F.col("ano"),
        F.lag(RATE).over(year_window),
    )
    rates = reported_rates(results).withColumnRenamed("rate", RATE)
    return with_change(
        rates.withColumn("taxa_anterior", previous_rate), "taxa_anterior", RATE
    )


def mean_progress(
    results: DataFrame,
    level: AreaLevel,
    base_year: int = BASE_YEAR,
    year: int = REPORT_YEAR,
    goal: float = GOAL_RATE,
) -> DataFrame:
    """Return one row with the mean entity rate in `base_year` and `year`, its change and the gap to the goal."""
    base_mean, current_mean = (
        exact_mean(F.when(F.col("ano") == y, F.col("rate"))) for y in (base_year, year)
    )
    return reported_rates(filter_by_years(results, [base_year, year]), level.key).agg(
        base_mean.alias(f"media_{base_year}"),
        current_mean.alias(f"media_{year}"),
        (current_mean - base_mean).alias("variacao"),
        (goal - current_mean).alias("distancia_meta_2030"),
    )


def prepare_regression_points(results: DataFrame, level: AreaLevel) -> DataFrame:
    """Return the valid `rate` per entity and year before the goal year, with `x` as the offset from the goal year."""
    rates = plausible_rates(
        filter_by_years(results, range(FIRST_YEAR, GOAL_YEAR)), level.key
    )
    return rates.withColumn("x", F.col("ano") - GOAL_YEAR)


def project_to_goal_year(
    results: DataFrame, level: AreaLevel, goal: float = GOAL_RATE
) -> DataFrame:
    """Extrapolate each entity's least-squares trend to the goal year and compute the annual gain the goal requires."""
    last_rate = F.max_by("rate", "ano")
    required_pace = F.greatest((goal - last_rate) / -F.max("x"), F.lit(0.0))
    return (
        prepare_regression_points(results, level)
        .groupBy(F.col(level.entity).alias("entity"))
        .agg(
            F.count("*").alias("years"),
            F.max("ano").alias("last_ano"),
            last_rate.alias("last_rate"),
            round_half_even(F.regr_slope("rate", "x"), 2).alias("pace"),
            round_half_even(clamp_percentage(F.regr_intercept("rate", "x")), 2).alias(
                "projected_2030"
            ),
            round_half_even(required_pace, 2).alias("required_pace"),
        )
        .withColumn("on_track", meets_target(F.col("projected_2030"), goal))
    )
