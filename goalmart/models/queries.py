"""Entry points that run the models on a directory of input tables. Training uses data through 2024."""

import logging

from pyspark.sql import DataFrame, SparkSession

from goalmart.literacy import (
    MUNICIPAL_RESULTS,
    MUNICIPAL_TARGETS,
    STATE_RESULTS,
    STATE_TARGETS,
)
from goalmart.models import clusters, forecast, outlook, panel
from goalmart.sources.dataset import Dataset

log = logging.getLogger(__name__)


def _log_report(title: str, report: DataFrame) -> None:
    if log.isEnabledFor(logging.INFO):
        for row in sorted(report.collect()):
            log.info("%s: %s", title, row.asDict())


def _forecast(data: Dataset) -> forecast.Forecast:
    return forecast.forecast_rates(data.clean(MUNICIPAL_RESULTS), data.register())


def _risks(data: Dataset) -> DataFrame:
    return forecast.predict_miss_risks(_forecast(data), data.clean(MUNICIPAL_TARGETS))


def _clusters(data: Dataset) -> DataFrame:
    return clusters.cluster_municipalities(
        data.clean(MUNICIPAL_RESULTS), data.register()
    )


def literacy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's predicted and, if known, actual 2025 rate, and log the forecast error."""
    rate_forecast = _forecast(Dataset(spark, data_dir))
    _log_report("forecast error", forecast.forecast_errors(rate_forecast))
    return rate_forecast.rows.toDF(
        "id_municipio", "rate_2024", "predicted_2025", "actual_2025"
    )


def literacy_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2025 RMSE of the forecast and of a naive baseline that repeats the 2024 rate."""
    return forecast.forecast_errors(_forecast(Dataset(spark, data_dir)))


def target_miss_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's risk of missing its 2025 target, to guide early support. Log evaluation metrics."""
    risks = _risks(Dataset(spark, data_dir))
    _log_report("risk separation", forecast.risk_auc(risks))
    return risks.withColumnRenamed("target", "target_2025")


def target_miss_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC AUC and Brier score of the predicted risk of missing the 2025 target."""
    return forecast.risk_auc(_risks(Dataset(spark, data_dir)))


def vulnerability_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign municipalities to five clusters, numbered from most to least vulnerable, and log the cluster means."""
    clustered = _clusters(Dataset(spark, data_dir))
    _log_report("group", clusters.cluster_profiles(clustered))
    return clustered.select("id_municipio", "rate", "cluster_no").withColumnRenamed(
        "rate", "rate_2024"
    )


def vulnerability_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and feature means of each of the five clusters."""
    return clusters.cluster_profiles(_clusters(Dataset(spark, data_dir)))


def rate_panel_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return municipal rates with missing years imputed, so that trends do not depend on assessment coverage."""
    return panel.impute_panel(Dataset(spark, data_dir).clean(MUNICIPAL_RESULTS))


def goal_2030_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's probability of reaching 80 percent by 2030 on its current trend."""
    data = Dataset(spark, data_dir)
    return outlook.estimate_goal_probabilities(
        data.clean(STATE_RESULTS), data.clean(STATE_TARGETS)
    )
