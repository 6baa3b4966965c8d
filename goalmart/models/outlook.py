"""Each state's probability of reaching the goal if its current trend continues."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalmart.analytics.progress import prepare_regression_points
from goalmart.functions.probability import chance_below
from goalmart.functions.scoring import is_percentage, clamp_percentage
from goalmart.literacy import GOAL_RATE, GOAL_YEAR, STATES, TARGET_COLUMNS

# A few years give a noisy estimate of a state's residual variance, so it is shrunk towards the
# pooled variance of all states, weighted as this many additional observations.
_POOLED_WEIGHT = 4


def _fit_trend_lines(results: DataFrame) -> DataFrame:
    """Fit each state's trend: slope (`pace`), goal-year prediction (`expected`) and standard error (`uncertainty`)."""
    year_count = F.count("*")
    slope = F.regr_slope("rate", "x")
    squared_residuals = F.regr_syy("rate", "x") - slope * F.regr_sxy("rate", "x")
    trends = (
        prepare_regression_points(results, STATES)
        .groupBy("sigla_uf")
        .agg(
            year_count.alias("years"),
            F.max("ano").alias("last_ano"),
            F.max_by("rate", "ano").alias("last_rate"),
            slope.alias("pace"),
            F.regr_intercept("rate", "x").alias("expected"),
            F.when((year_count > 2) & (squared_residuals > 0), squared_residuals)
            .otherwise(0.0)
            .alias("scatter"),
            F.greatest(year_count - 2, F.lit(0)).alias("freedom"),
            (
                1 / year_count
                + F.try_divide(F.pow(F.avg("x"), 2), F.regr_sxx("rate", "x"))
            ).alias("leverage"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per state.
    all_states = Window.partitionBy()
    pooled_variance = F.try_divide(
        F.sum("scatter").over(all_states), F.sum("freedom").over(all_states)
    )
    variance = (F.col("scatter") + _POOLED_WEIGHT * pooled_variance) / (
        F.col("freedom") + _POOLED_WEIGHT
    )
    return trends.withColumn("uncertainty", F.sqrt(variance * (1 + F.col("leverage"))))


def estimate_goal_probabilities(
    results: DataFrame, targets: DataFrame, goal: float = GOAL_RATE
) -> DataFrame:
    """Estimate each state's probability of reaching the national goal and its own latest target in the goal year.

    The rate is modelled as normally distributed around the state's least-squares line, with `uncertainty` as
    the standard error of prediction at the goal year. The linear trend is assumed to continue; this is not
    tested. States with fewer than two years of data have a null slope and null probabilities.
    """
    target = F.col(TARGET_COLUMNS[GOAL_YEAR])
    expected = F.col("expected")
    std_error = F.col("uncertainty")
    latest_target = F.max_by(target, F.struct("ano", target)).alias("target_2030")
    return (
        _fit_trend_lines(results)
        .join(
            targets.where(is_percentage(target)).groupBy("sigla_uf").agg(latest_target),
            "sigla_uf",
            "full",
        )
        .select(
            "sigla_uf",
            F.zeroifnull("years").alias("years"),
            "last_ano",
            "last_rate",
            "pace",
            clamp_percentage(expected).alias("projected_2030"),
            std_error,
            (1 - chance_below(F.lit(goal), expected, std_error)).alias("probability"),
            "target_2030",
            (1 - chance_below(F.col("target_2030"), expected, std_error)).alias(
                "target_probability"
            ),
        )
    )
