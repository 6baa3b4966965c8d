"""Entry points that run the lake's batch jobs on a directory of input tables. Writes go to a scratch lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmart import catalog
from goalmart.literacy import (
    MUNICIPAL_RESULTS,
    MUNICIPAL_TARGETS,
    MUNICIPALITIES,
    NATIONAL_TARGETS,
    RATE,
    RESULT_MEASURES,
    SOURCES,
    STATE_RESULTS,
    STATE_TARGETS,
    STATES,
    TARGET_COLUMNS,
    PARTICIPATION_RATE,
    Source,
)
from goalmart.operators.cleaning import rejected_rows
from goalmart.operators.frames import union_labelled
from goalmart.plans import event_tables, gold, marts, revisions, silver
from goalmart.session import run_concurrently
from goalmart.sources.dataset import Dataset
from goalmart.sources.lake import Lake

ASSESSED_YEARS = range(2021, 2026)


def _union_clean_sources(data: Dataset, *sources: Source) -> DataFrame:
    cleaned_dfs = run_concurrently(data.spark, data.clean, sources)
    return union_labelled(
        "tabela", {source.name: df for source, df in cleaned_dfs.items()}
    )


def _consolidated_states(data: Dataset) -> DataFrame:
    return silver.consolidate(*data.results_and_targets(STATES), STATES)


def silver_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, typed municipal and state results."""
    df = _union_clean_sources(
        Dataset(spark, data_dir), MUNICIPAL_RESULTS, STATE_RESULTS
    )
    return df.select(
        "tabela", "id_municipio", "sigla_uf", "ano", "serie", "rede", *RESULT_MEASURES
    )


def silver_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, typed municipal, state and national targets."""
    df = _union_clean_sources(
        Dataset(spark, data_dir), MUNICIPAL_TARGETS, STATE_TARGETS, NATIONAL_TARGETS
    )
    measure_cols = (
        RATE,
        *TARGET_COLUMNS.values(),
        "nivel_alfabetizacao",
        PARTICIPATION_RATE,
    )
    return df.select("tabela", "id_municipio", "sigla_uf", "ano", "rede", *measure_cols)


def silver_consolidated_municipal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each municipal result to the targets for its year."""
    data = Dataset(spark, data_dir)
    results, targets = data.results_and_targets(MUNICIPALITIES)
    # `keyed` yields the same keys as `clean`, so skew can be detected without parsing the measure columns.
    hot_keys = silver.find_join_hot_keys(
        data.keyed(MUNICIPAL_RESULTS), data.keyed(MUNICIPAL_TARGETS), MUNICIPALITIES
    )
    if all(hot_keys):
        # Each side is replicated across the other's salt buckets, so rule out keys that are hot only from duplicates.
        hot_keys = silver.find_join_hot_keys(results, targets, MUNICIPALITIES)
    df = silver.consolidate(results, targets, MUNICIPALITIES, hot_keys)
    return Lake.scratch(spark).replace(catalog.SILVER[MUNICIPALITIES.consolidated], df)


def silver_consolidated_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each state result to the targets for its year."""
    df = _consolidated_states(Dataset(spark, data_dir))
    return Lake.scratch(spark).replace(catalog.SILVER[STATES.consolidated], df)


def silver_publish_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Silver only if every table passes its quality gate, and return the gate results."""
    return silver.publish_gated(Lake.scratch(spark), Dataset(spark, data_dir).sources())


def silver_publish_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Silver with invalid rows quarantined, and return each table's row counts by outcome."""
    return silver.publish_with_quarantine(
        Lake.scratch(spark), Dataset(spark, data_dir).sources()
    )


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw source rows that Silver quarantines, with the rejection reason and number of copies."""
    source_dfs = Dataset(spark, data_dir).sources()

    def get_rejected_rows(source: Source) -> DataFrame:
        return rejected_rows(source_dfs[source.name], source).select(
            "reason", "copies", "original.*"
        )

    rejected_dfs = run_concurrently(spark, get_rejected_rows, SOURCES)
    return union_labelled(
        "fonte", {source.name: df for source, df in rejected_dfs.items()}
    )


def gold_entity_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each municipality's yearly rate against that year's target."""
    df = marts.municipal_scorecard_from_sources(
        *Dataset(spark, data_dir).results_and_targets(MUNICIPALITIES)
    )
    return Lake.scratch(spark).replace(catalog.MUNICIPAL_SCORECARD, df)


def gold_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by their 2024 rate and flag whether each met its target and the 2030 goal."""
    df = marts.state_ranking(_consolidated_states(Dataset(spark, data_dir)))
    return Lake.scratch(spark).replace(catalog.STATE_RANKING, df)


def gold_target_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's yearly result to that year's target."""
    df = marts.target_vs_actual(_consolidated_states(Dataset(spark, data_dir)))
    return Lake.scratch(spark).replace(catalog.TARGET_VS_ACTUAL, df)


def gold_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's 2021-2025 rates pivoted by year, with the change from 2023 to 2024."""
    df = marts.state_evolution(Dataset(spark, data_dir).clean(STATE_RESULTS))
    written_df = Lake.scratch(spark).replace(catalog.STATE_EVOLUTION, df)
    rate_cols = [f"taxa_{year}" for year in ASSESSED_YEARS]
    padded_df = written_df.withColumns(
        {
            name: F.lit(None).cast("double")
            for name in rate_cols
            if name not in written_df.columns
        }
    )
    return padded_df.select(
        "sigla_uf", *rate_cols, "variacao_absoluta", "variacao_percentual", "tendencia"
    )


def gold_national_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly national averages joined to the national targets."""
    data = Dataset(spark, data_dir)
    df = marts.national_panel(_consolidated_states(data), data.clean(NATIONAL_TARGETS))
    return Lake.scratch(spark).replace(catalog.NATIONAL_PANEL, df)


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Silver, build the five Gold tables from it and return the build manifest."""
    lake = Lake.scratch(spark)
    silver.publish_clean(lake, Dataset(spark, data_dir).sources())
    return gold.run_gold(lake).drop("detalhe")


def _build_scorecard_lake(data: Dataset) -> Lake:
    """Create a scratch lake with the municipal results and targets, and the scorecard built from them."""
    lake = data.silver_lake(MUNICIPAL_RESULTS, MUNICIPAL_TARGETS)
    silver_dfs = lake.read_together(
        catalog.SILVER[MUNICIPAL_RESULTS.name], catalog.SILVER[MUNICIPAL_TARGETS.name]
    )
    lake.replace(
        catalog.MUNICIPAL_SCORECARD, marts.municipal_scorecard_from_sources(*silver_dfs)
    )
    return lake


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, instalments: int = 2
) -> DataFrame:
    """Apply deliveries in `instalments` batches and return the municipal scorecard, refreshed after each batch."""
    data = Dataset(spark, data_dir)
    lake = _build_scorecard_lake(data)
    batch_id_expr = F.pmod(F.xxhash64("file_name"), F.lit(instalments))
    for batch_id in range(instalments):
        revisions.apply_deliveries(
            lake, data.deliveries().where(batch_id_expr == batch_id)
        )
        gold.refresh_scorecard(lake)
    revised_keys = (
        lake.read_so_far(catalog.REVISIONS)
        .select(*MUNICIPALITIES.key, F.lit(True).alias("refreshed"))
        .distinct()
    )
    return (
        lake.read(catalog.MUNICIPAL_SCORECARD)
        .join(revised_keys, MUNICIPALITIES.key, "left")
        .fillna({"refreshed": False})
    )


def gold_year_backfill(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Apply deliveries and return the municipal scorecard with `year` backfilled from the revised results."""
    data = Dataset(spark, data_dir)
    lake = _build_scorecard_lake(data)
    revisions.apply_deliveries(lake, data.deliveries())
    gold.rebuild_year(lake, year)
    scorecard = lake.read(catalog.MUNICIPAL_SCORECARD)
    return scorecard.select(
        "id_municipio", "ano", RATE, "diferenca_meta", "classificacao"
    )


def csv_scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV deliveries with differing schemas into a single Bronze table, keeping values as strings."""
    bronze_df = revisions.land_deliveries(
        Lake.scratch(spark), Dataset(spark, data_dir).deliveries()
    )
    return bronze_df.select("_source_file", "record_no", *revisions.RESULT_COLUMNS)


def csv_delivery_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each delivered CSV file. Malformed files are quarantined."""
    return revisions.validate_deliveries(
        Lake.scratch(spark), Dataset(spark, data_dir).deliveries()
    )


def results_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries into the Silver municipal results and return the merged table."""
    data = Dataset(spark, data_dir)
    lake = data.silver_lake(MUNICIPAL_RESULTS)
    revisions.apply_deliveries(lake, data.deliveries())
    return revisions.results_with_origin(lake)


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare existing and incoming rates per delivered key, to review large revisions before applying them."""
    data = Dataset(spark, data_dir)
    return revisions.review_deliveries(data.clean(MUNICIPAL_RESULTS), data.deliveries())


def targets_upsert_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert target-update events into the municipal targets and return the current targets."""
    data = Dataset(spark, data_dir)
    return event_tables.apply_target_updates(
        Lake.scratch(spark), data.events(), data.clean(MUNICIPAL_TARGETS)
    )


def target_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each municipality's target."""
    versions = event_tables.target_versions(Dataset(spark, data_dir).events())
    return Lake.scratch(spark).replace(catalog.TARGET_HISTORY, versions)


def hybrid_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current scorecard from batch results, batch targets and the latest events."""
    data = Dataset(spark, data_dir)
    df = event_tables.current_scorecard(
        *data.results_and_targets(MUNICIPALITIES), data.events()
    )
    return Lake.scratch(spark).replace(catalog.HYBRID_SCORECARD, df)


def event_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event table, rewrite it partitioned by date and return daily compaction statistics."""
    return event_tables.compact_events(
        Lake.scratch(spark), Dataset(spark, data_dir).events()
    )
