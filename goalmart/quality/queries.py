"""Data quality checks and profiling queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from goalmart.catalog import SILVER
from goalmart.literacy import (
    AREA_LEVELS,
    CODES,
    MUNICIPAL_RESULTS,
    MUNICIPAL_TARGETS,
    RESULT_MEASURES,
    SOURCES,
)
from goalmart.operators.frames import union_all, union_labelled
from goalmart.plans.silver import publish_clean
from goalmart.quality import checks, gates, profiling, rules, suite
from goalmart.session import run_concurrently
from goalmart.sources.dataset import EVENT_TABLE, Dataset
from goalmart.sources.deliveries import unpivot_deliveries
from goalmart.sources.lake import Lake, Table

EVENT_MUNICIPALITY_FOREIGN_KEY = checks.ForeignKey(
    EVENT_TABLE, "id_municipio", MUNICIPAL_RESULTS.name, "id_municipio"
)
FOREIGN_KEYS = (*suite.RESULT_TARGET_FOREIGN_KEYS, EVENT_MUNICIPALITY_FOREIGN_KEY)


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each of the 17 checks at the end of the daily run."""
    return suite.quality_report(spark, Dataset(spark, data_dir).sources())


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in the source tables and the event table."""
    tables = Dataset(spark, data_dir).sources(EVENT_TABLE)
    return union_labelled(
        "fonte", {name: checks.duplicate_report(df) for name, df in tables.items()}
    )


def check_nulls(
    spark: SparkSession, data_dir: str, limit_pct: float = checks.NULL_LIMIT_PCT
) -> DataFrame:
    """Report source columns whose null percentage exceeds `limit_pct`."""
    tables = Dataset(spark, data_dir).sources()
    return union_labelled(
        "fonte",
        {name: checks.null_report(df, limit_pct) for name, df in tables.items()},
    )


def check_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report negative values and percentages above 100 in the source tables."""
    tables = Dataset(spark, data_dir).sources()
    return union_labelled(
        "fonte", {name: checks.consistency_report(df) for name, df in tables.items()}
    )


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan keys: entities with results but no targets, and municipalities with events but no results."""
    tables = Dataset(spark, data_dir).sources(EVENT_TABLE)
    return union_all(
        checks.relationship_report(spark, tables, fk) for fk in FOREIGN_KEYS
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every orphan key counted by `check_relationship`, with its row count, for investigation."""
    tables = Dataset(spark, data_dir).sources(EVENT_TABLE)
    return union_all(
        fk.orphans(tables).select(*fk.ends(), "key", "orphan_rows")
        for fk in FOREIGN_KEYS
    )


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the joined Silver tables and show whether they come from results or targets."""
    dataset = Dataset(spark, data_dir)
    duplicates = {
        level.consolidated: gates.find_duplicate_join_keys(
            *dataset.results_and_targets(level), level
        )
        for level in AREA_LEVELS
    }
    return union_labelled("tabela", duplicates)


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each source's years, rates and row count are within bounds."""
    tables = Dataset(spark, data_dir).typed()
    reports = {
        source.name: checks.range_report(
            tables[source.name], rules.BOUNDS, source.minimum_rows
        )
        for source in SOURCES
    }
    return union_labelled("fonte", reports)


def check_value_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report codes outside their allowed sets and required values that are missing."""
    return rules.find_code_violations(
        spark,
        Dataset(spark, data_dir).typed(source for source in SOURCES if source.entity),
    )


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the schema rules against the input tables and the Silver tables written from them."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    raw_tables = {
        Table("raw", name): df for name, df in dataset.sources(EVENT_TABLE).items()
    }
    publish_clean(lake, dataset.sources())
    return rules.schema_report(
        spark, raw_tables | run_concurrently(spark, lake.read, SILVER.values())
    )


def check_derived_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipal rows where a derived column's stored value differs from its recomputed value."""
    dataset = Dataset(spark, data_dir)
    results = dataset.keyed(MUNICIPAL_RESULTS)
    targets = dataset.keyed(MUNICIPAL_TARGETS)
    mismatches = {
        "base_rate": rules.find_base_rate_mismatches(results, targets),
        "top_level": rules.find_top_level_mismatches(results),
    }
    return union_labelled("check_name", mismatches)


def check_target_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipal targets that decrease at any point up to the goal year."""
    return rules.find_decreasing_targets(
        Dataset(spark, data_dir).keyed(MUNICIPAL_TARGETS)
    )


def table_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade the seven candidate Silver tables on duplicate rows and report their null percentages."""
    return gates.grade_candidate_tables(Dataset(spark, data_dir).sources())


def join_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many joined result rows matched a target, per year and overall."""
    dataset = Dataset(spark, data_dir)
    rates = {
        level.consolidated: gates.compute_match_rates(
            *dataset.results_and_targets(level), level
        )
        for level in AREA_LEVELS
    }
    return union_labelled("tabela", rates)


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw table's row count, columns, data types and distinct counts."""
    return profiling.profile_tables(Dataset(spark, data_dir).sources(EVENT_TABLE))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls after casting, per source and year, to distinguish expected gaps from new ones."""
    tables = Dataset(spark, data_dir).typed()
    return union_labelled(
        "fonte",
        {name: profiling.profile_nulls_by_year(df) for name, df in tables.items()},
    )


def column_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of the raw values in the sources' code columns."""
    tables = Dataset(spark, data_dir).sources()
    columns = (*CODES, "sigla_uf", "nivel_alfabetizacao")
    value_counts = {
        source.name: profiling.count_column_values(
            tables[source.name], columns, source.entity
        )
        for source in SOURCES
        if source.entity
    }
    return union_labelled("fonte", value_counts)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for every measure in the result tables."""
    results = Dataset(spark, data_dir).typed(level.results for level in AREA_LEVELS)
    return profiling.numeric_summary(results, RESULT_MEASURES)


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered CSV file to show where numbers arrive as strings."""
    return profiling.infer_column_types(
        unpivot_deliveries(Dataset(spark, data_dir).deliveries()), ["file_name"]
    )


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that the Silver casts turn into null, per column, with the most frequent failing value."""
    tables = Dataset(spark, data_dir).sources()
    return union_labelled(
        "fonte",
        {
            source.name: profiling.profile_cast_failures(tables[source.name], source)
            for source in SOURCES
        },
    )


def key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the municipalities and states that have results, targets or both."""
    tables = Dataset(spark, data_dir).sources()
    counts = {
        level.name: profiling.count_entity_overlap(
            tables[level.results.name], tables[level.targets.name], level.entity
        )
        for level in AREA_LEVELS
    }
    return union_labelled("area_level", counts)


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each municipality appears in results, targets or both, to help investigate unmatched keys."""
    dataset = Dataset(spark, data_dir)
    results = dataset.table(MUNICIPAL_RESULTS.name)
    targets = dataset.table(MUNICIPAL_TARGETS.name)
    return profiling.entity_coverage(
        results, targets, dataset.register(), "id_municipio"
    )
