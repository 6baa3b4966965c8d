"""Query entry points that run each analysis on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from goalmart.analytics import event_history, progress, targets
from goalmart.literacy import (
    AREA_LEVELS,
    MUNICIPAL_RESULTS,
    MUNICIPAL_TARGETS,
    MUNICIPALITIES,
    STATE_RESULTS,
)
from goalmart.operators.frames import union_labelled
from goalmart.sources.dataset import Dataset


def results_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an analyst extract of 2024 municipal results in the ranked networks, excluding incomplete rows."""
    return progress.extract_results(Dataset(spark, data_dir).clean(MUNICIPAL_RESULTS))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of states and municipalities across performance classes, per year."""
    dataset = Dataset(spark, data_dir)
    distributions = {
        level.name: progress.summarize_performance_classes(
            progress.compare_results_to_targets(
                *dataset.results_and_targets(level), level
            )
        )
        for level in AREA_LEVELS
    }
    return union_labelled("area_level", distributions)


def largest_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten municipalities furthest below target in each state and year, to prioritize support."""
    dataset = Dataset(spark, data_dir)
    return progress.rank_shortfalls(
        *dataset.results_and_targets(MUNICIPALITIES), dataset.register()
    )


def municipal_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all municipalities by their 2024 rate, nationally and within their state."""
    dataset = Dataset(spark, data_dir)
    return progress.rank_municipalities(
        dataset.clean(MUNICIPAL_RESULTS), dataset.register()
    )


def municipal_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's year-over-year change and trend."""
    return progress.year_over_year_changes(
        Dataset(spark, data_dir).clean(MUNICIPAL_RESULTS)
    )


def overall_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national change from 2023 to 2024, weighting each state or each municipality equally."""
    dataset = Dataset(spark, data_dir)
    return union_labelled(
        "area_level",
        {
            level.name: progress.mean_progress(dataset.clean(level.results), level)
            for level in AREA_LEVELS
        },
    )


def goal_2030_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each state's and municipality's 2030 rate from its trend, with the annual gain the goal requires."""
    dataset = Dataset(spark, data_dir)
    return union_labelled(
        "area_level",
        {
            level.name: progress.project_to_goal_year(
                dataset.clean(level.results), level
            )
            for level in AREA_LEVELS
        },
    )


def target_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return municipal targets that were revised between reporting years."""
    return targets.revisions(Dataset(spark, data_dir).keyed(MUNICIPAL_TARGETS))


def first_known_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's first and latest non-null literacy level."""
    return targets.get_first_and_latest_levels(
        Dataset(spark, data_dir).keyed(MUNICIPAL_TARGETS)
    )


def targets_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return municipal targets with standardized network names and a flag for missing measures."""
    return targets.standardize_targets(
        Dataset(spark, data_dir).table(MUNICIPAL_TARGETS.name)
    )


def measurement_vs_target_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measurement event to the latest target update as of its event time."""
    return event_history.compare_measurements_to_targets(
        Dataset(spark, data_dir).events()
    )


def event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latency between event time and ingestion time, per day."""
    return event_history.daily_ingestion_latency(Dataset(spark, data_dir).events())


def event_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid events per ingestion date and reason, to detect when producers start sending bad data."""
    return event_history.daily_rejections(Dataset(spark, data_dir).events())


def approx_rate_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of reported measurements per state and month."""
    dataset = Dataset(spark, data_dir)
    return event_history.monthly_quartiles(dataset.events(), dataset.register())


def approx_reporting_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct municipalities that send events per day, per month and overall."""
    return event_history.estimate_active_municipalities(
        Dataset(spark, data_dir).events()
    )


def approx_busiest_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the municipalities that are heavy hitters in the event stream."""
    return event_history.find_frequent_municipalities(Dataset(spark, data_dir).events())
