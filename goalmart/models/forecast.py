"""Forecasts of next year's municipal rates and the risk of missing their targets.

Rates in small municipalities are volatile, so last year's rate alone is a poor predictor. A
ridge regression weights it against the municipality's historical mean and its covariates.
Rates are centred on each year's national mean, which is extrapolated by its average annual change.
No data after the last known year is used for training.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalmart.functions.columns import explode_structs, record, sum_of, total
from goalmart.functions.decimals import exact_mean
from goalmart.functions.parsing import finite_or_null
from goalmart.functions.probability import chance_below
from goalmart.functions.scoring import valid_percentage, clamp_percentage
from goalmart.literacy import FIRST_YEAR, REPORT_YEAR, TARGET_COLUMNS
from goalmart.models.history import count_non_null, mean_non_null, rate_history, rate_in
from goalmart.operators.reshape import filter_by_year
from goalmart.scratch import materialize

log = logging.getLogger(__name__)

_COVARIATES = ("income", "rurality", "spending", "size")
_RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class Forecast:
    """A one-year forecast. `rows` holds each municipality's `last_rate`, `predicted` and, if known, `actual` rate."""

    rows: DataFrame
    year: int
    typical_error: float | None


def _build_covariates(register: DataFrame) -> DataFrame:
    """Select the covariates, log-transforming skewed ones and replacing invalid values with null."""
    return register.select(
        "id_municipio",
        finite_or_null(F.ln("renda_per_capita")).alias("income"),
        valid_percentage(F.col("pct_rural")).alias("rurality"),
        finite_or_null(F.ln("gasto_por_aluno")).alias("spending"),
        finite_or_null(F.ln("populacao")).alias("size"),
    )


def _build_features(
    year: int, deviations: Mapping[int, Column], covariates: Mapping[str, Column]
) -> list[Column]:
    """Build the features as of the end of `year`. `deviations` holds each year's rate minus the national mean."""
    past_deviations = [
        deviation for past_year, deviation in deviations.items() if past_year <= year
    ]
    mean = mean_non_null(past_deviations)
    return [
        deviations[year],
        mean,
        F.try_divide(mean, count_non_null(past_deviations)),
        mean * covariates["size"],
        *covariates.values(),
    ]


def _fit(history: DataFrame, last_year: int) -> tuple[Column, float | None]:
    """Fit the model and return the prediction expression for the year after `last_year` and the training RMSE.

    If no municipality has two consecutive years, fall back to the last rate, with an RMSE of None.
    """
    years = range(FIRST_YEAR, last_year + 1)
    rate_means, covariate_means, example_count = history.agg(
        F.array(*(F.avg(rate_in(year)) for year in years)),
        F.array(*map(F.avg, _COVARIATES)),
        sum_of(F.count(rate_in(year) + rate_in(year + 1)) for year in years[:-1]),
    ).first()
    national_means = {
        year: mean
        for year, mean in zip(years, rate_means, strict=True)
        if mean is not None
    }
    if not example_count or last_year not in national_means:
        log.warning(
            "no model was fitted: there are no rates of %d, or none of two consecutive years",
            last_year,
        )
        return rate_in(last_year), None

    deviations = {year: rate_in(year) - mean for year, mean in national_means.items()}
    # Impute missing covariates with the mean, which is zero after centring.
    covariates = {
        name: F.zeroifnull(F.col(name) - F.lit(mean))
        for name, mean in zip(_COVARIATES, covariate_means, strict=True)
    }
    examples = (
        record(
            start=deviations[year],
            inputs=F.array(*_build_features(year, deviations, covariates)),
            label=deviations[year + 1],
        )
        for year in deviations
        if year + 1 in deviations
    )
    train_df = history.select(explode_structs(examples)).where(
        "start IS NOT NULL AND label IS NOT NULL"
    )
    estimator = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal")
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(F.col("inputs")))
    )

    first_year = min(national_means)
    annual_change = (national_means[last_year] - national_means[first_year]) / (
        last_year - first_year
    )
    terms = zip(
        _build_features(last_year, deviations, covariates),
        model.coefficients,
        strict=True,
    )
    predicted_deviation = (
        sum_of(feature * float(weight) for feature, weight in terms) + model.intercept
    )
    return (
        national_means[last_year] + annual_change + predicted_deviation,
        model.summary.rootMeanSquaredError,
    )


def forecast_rates(
    results: DataFrame, register: DataFrame, last_year: int = REPORT_YEAR
) -> Forecast:
    """Predict the following year's rate for every municipality that has a rate in `last_year`."""
    has_history = F.coalesce(
        *map(rate_in, range(FIRST_YEAR, last_year + 1))
    ).isNotNull()
    rates = rate_history(results, range(FIRST_YEAR, last_year + 2)).where(has_history)
    history = materialize(
        rates.join(_build_covariates(register), "id_municipio", "left"), "history"
    )
    prediction, rmse = _fit(history, last_year)
    predictions_df = history.where(rate_in(last_year).isNotNull()).select(
        "id_municipio",
        rate_in(last_year).alias("last_rate"),
        F.bround(clamp_percentage(prediction), 4).alias("predicted"),
        rate_in(last_year + 1).alias("actual"),
    )
    return Forecast(predictions_df, last_year + 1, rmse)


def forecast_errors(forecast: Forecast) -> DataFrame:
    """Return one row with the holdout-year RMSE of the model and of a naive last-rate baseline."""

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(prediction_col) - F.col("actual"), 2)))

    return forecast.rows.agg(
        F.lit(forecast.year).cast("bigint").alias("ano"),
        F.count("actual").alias("municipios"),
        rmse("predicted").alias("model_error"),
        rmse("last_rate").alias("repeat_error"),
    )


def predict_miss_risks(forecast: Forecast, targets: DataFrame) -> DataFrame:
    """Return the probability of missing the target published the previous year, rounded to four decimals."""
    valid_target = valid_percentage(F.col(TARGET_COLUMNS[forecast.year]))
    target = F.col("target")
    year_targets = (
        filter_by_year(targets, forecast.year - 1)
        .groupBy("id_municipio")
        .agg(exact_mean(valid_target).alias("target"))
    )
    risk = chance_below(target, F.col("predicted"), F.lit(forecast.typical_error))
    return forecast.rows.join(
        year_targets.where(target.isNotNull()), "id_municipio"
    ).select(
        "id_municipio",
        target,
        F.bround(risk, 4).alias("risk"),
        (F.col("actual") < target).alias("missed"),
    )


def risk_auc(risks: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC (ties count as half) and Brier score of `risk` as a predictor of `missed`.

    Risks are rounded to four decimals, so the window holds at most 10,001 rows and no pairwise join is needed.
    """
    risk = F.col("risk")
    misses = F.col("misses")
    hits = F.col("hits")
    concordant_pairs = F.sum(misses * (F.col("hits_so_far") - hits / 2))
    squared_errors = F.sum(misses * F.pow(1 - risk, 2) + hits * F.pow(risk, 2))
    return (
        risks.groupBy(risk)
        .agg(
            F.count_if("missed").alias("misses"),
            F.count_if(~F.col("missed")).alias("hits"),
        )
        .withColumn("hits_so_far", F.sum(hits).over(Window.orderBy(risk)))
        .agg(
            total(misses).alias("missed"),
            total(hits).alias("met"),
            F.try_divide(
                concordant_pairs, F.sum(misses).cast("double") * F.sum(hits)
            ).alias("separation"),
            F.try_divide(squared_errors, F.sum(misses + hits)).alias("brier_score"),
        )
    )
