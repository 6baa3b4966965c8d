"""Validation rules specific to the literacy data.

Row-level rules expect rows with non-null keys. They filter before deduplicating, so deduplication
only shuffles the few violating rows.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmart.catalog import (
    BRONZE,
    EVENTS,
    NATIONAL_PANEL,
    STATE_EVOLUTION,
    STATE_RANKING,
    TARGET_VS_ACTUAL,
)
from goalmart.functions.columns import explode_structs, record, sum_of
from goalmart.functions.decimals import difference, round_half_even, remove_float_error
from goalmart.functions.scoring import CLASSES, is_percentage
from goalmart.literacy import (
    BASE_YEAR,
    FIRST_YEAR,
    GOAL_YEAR,
    LEVEL_SHARES,
    MUNICIPAL_RESULTS,
    MUNICIPAL_TARGETS,
    MUNICIPALITIES,
    RATE,
    REPORT_YEAR,
    SOURCES,
    STATE_RESULTS,
    STATE_TARGETS,
    TARGET_COLUMNS,
    TARGET_YEARS,
    TARGETED_NETWORK,
)
from goalmart.operators.frames import (
    filter_after,
    create_small_df,
    union_all,
    union_labelled,
)
from goalmart.operators.joins import salted_join, find_hot_keys
from goalmart.operators.lineage import LINEAGE_COLUMNS
from goalmart.operators.reshape import filter_by_networks
from goalmart.operators.yearly import reported_rates
from goalmart.quality import checks
from goalmart.sources.lake import Lake, Table

BOUNDS = {"ano": (FIRST_YEAR, GOAL_YEAR), RATE: (0, 100)}
NETWORK_CODES = range(6)
LITERACY_LEVELS = ("0", "1", "2", "3", "4", "5")
RANKED_STATE_COUNT_BOUNDS = (20, 27)

# Level shares are published to two decimal places, so their sum may differ from 100 by this much.
SHARE_TOLERANCE = 0.05

SCHEMA_RULES = {
    "lineage_present": checks.SchemaRule(required=LINEAGE_COLUMNS),
    "lineage_absent": checks.SchemaRule(forbidden=LINEAGE_COLUMNS),
    "rate_is_double": checks.SchemaRule(types={RATE: "double"}),
    "has_targets": checks.SchemaRule(required=[TARGET_COLUMNS[GOAL_YEAR]]),
    "names_unique": checks.SchemaRule(unique_names=True),
}


def schema_report(
    spark: SparkSession,
    tables: Mapping[Table, DataFrame],
    rules: Mapping[str, checks.SchemaRule] = SCHEMA_RULES,
) -> DataFrame:
    """Evaluate each schema rule against each table without reading any rows."""
    results = [
        (table.layer, table.name, name, rule.holds(df.schema))
        for table, df in tables.items()
        for name, rule in rules.items()
    ]
    return create_small_df(
        spark,
        results,
        "camada string, tabela string, check_name string, passed boolean",
    )


def check_bronze_lineage(lake: Lake, events: DataFrame) -> DataFrame:
    """Check that Bronze rows and events have a job version and the expected source file.

    Bronze rows must reference their source's CSV file, and events a file whose name ends in their event id.
    """
    source_file = F.col("_source_file")
    reports = {
        source.name: checks.lineage_report(
            lake.read(BRONZE[source.name]), source_file == source.csv_name
        )
        for source in SOURCES
    }
    suffix = F.concat(F.lit("_"), "event_id", F.lit(".json"))
    return union_labelled(
        "fonte",
        reports
        | {EVENTS.name: checks.lineage_report(events, source_file.endswith(suffix))},
    )


def find_code_violations(
    spark: SparkSession, typed_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find unknown network and level codes, comparison years with no results, and states with targets only."""
    required_years = create_small_df(
        spark, [(BASE_YEAR,), (REPORT_YEAR,)], "ano bigint"
    )
    violations = {
        source.name: [
            checks.find_unexpected_values(
                typed_tables[source.name], "rede", NETWORK_CODES
            ),
            checks.find_missing_values(
                typed_tables[source.name], "ano", required_years
            ),
        ]
        for source in (MUNICIPAL_RESULTS, STATE_RESULTS)
    }
    violations[STATE_RESULTS.name].append(
        checks.find_missing_values(
            typed_tables[STATE_RESULTS.name],
            "sigla_uf",
            typed_tables[STATE_TARGETS.name],
        )
    )
    violations[MUNICIPAL_TARGETS.name] = [
        checks.find_unexpected_values(
            typed_tables[MUNICIPAL_TARGETS.name], "nivel_alfabetizacao", LITERACY_LEVELS
        )
    ]
    return union_labelled(
        "fonte", {name: union_all(reports) for name, reports in violations.items()}
    )


def find_derived_mismatches(
    df: DataFrame, column_name: str, expected: Column, tolerance: float = 0
) -> DataFrame:
    """Find rows where `column_name` differs by more than `tolerance` from `expected` rounded to two decimals."""
    # Pre-filter with cheap double arithmetic, which rules out most rows. Only values near a tie could round differently.
    rounded = F.rint(expected * 100) / 100
    is_candidate = (F.abs(F.col(column_name) - rounded) > tolerance * 0.99) | (
        F.abs(expected - rounded) > 0.004
    )
    candidates_df = filter_after(df, is_candidate).distinct()
    comparison_df = candidates_df.select(
        *MUNICIPALITIES.key,
        F.col(column_name).alias("stored_value"),
        round_half_even(expected, 2).alias("expected_value"),
    )
    return filter_after(
        comparison_df,
        F.abs(difference(F.col("stored_value"), F.col("expected_value"))) > tolerance,
    )


def find_base_rate_mismatches(results: DataFrame, targets: DataFrame) -> DataFrame:
    """Find target rows whose base rate differs from that year's result for the targeted network."""
    join_key = MUNICIPALITIES.key
    rates = reported_rates(filter_by_networks(results, [TARGETED_NETWORK]).distinct())
    joined_df = salted_join(
        targets, rates, join_key, "inner", left_hot=find_hot_keys(targets, join_key)
    )
    return find_derived_mismatches(joined_df, RATE, F.col("rate"))


def find_top_level_mismatches(
    results: DataFrame, tolerance: float = SHARE_TOLERANCE
) -> DataFrame:
    """Find results where the share of students at the top level differs from 100 minus the other levels' shares."""
    *lower_columns, top_column = LEVEL_SHARES
    return find_derived_mismatches(
        results, top_column, 100 - sum_of(map(F.col, lower_columns)), tolerance
    )


def find_decreasing_targets(targets: DataFrame) -> DataFrame:
    """Find targets that are lower than the previous non-null target in the same row."""
    target_cols = {year: F.col(name) for year, name in TARGET_COLUMNS.items()}
    year_cols = {
        year: F.when(target.isNotNull(), year).cast("bigint")
        for year, target in target_cols.items()
    }

    def pair_with_previous(year: int) -> Column:
        prior_years = [
            prior_year for prior_year in reversed(TARGET_YEARS) if prior_year < year
        ]
        return record(
            target_year=year_cols[year],
            target=target_cols[year],
            previous_year=F.coalesce(
                *(year_cols[prior_year] for prior_year in prior_years)
            ),
            previous_target=F.coalesce(
                *(target_cols[prior_year] for prior_year in prior_years)
            ),
        )

    pairs_df = targets.select(
        "*", explode_structs(map(pair_with_previous, TARGET_YEARS[1:]))
    )
    decreases_df = pairs_df.where("target < previous_target").distinct()
    return decreases_df.select(
        *MUNICIPALITIES.key, "target_year", "target", "previous_year", "previous_target"
    )


def gold_invariants(
    evolution_columns: Collection[str],
) -> dict[Table, dict[str, Column]]:
    """Return the aggregate conditions that consumers rely on, keyed by state-level Gold table and check name."""
    base_rate, report_rate = (
        F.col(name) if name in evolution_columns else F.lit(None).cast("double")
        for name in (f"taxa_{BASE_YEAR}", f"taxa_{REPORT_YEAR}")
    )
    change_error = remove_float_error(
        F.abs(F.col("variacao_absoluta") - (report_rate - base_rate))
    )
    return {
        STATE_RANKING: {
            "ranking_size": F.count("*").between(*RANKED_STATE_COUNT_BOUNDS),
            "rank_sequence": checks.is_rank_sequence("posicao_ranking"),
        },
        TARGET_VS_ACTUAL: {
            "classes": F.count_if(F.col("classificacao").isin(*CLASSES)) == F.count("*")
        },
        STATE_EVOLUTION: {
            "change_formula": checks.holds_ignoring_nulls(change_error < 0.01)
        },
        NATIONAL_PANEL: {
            "panel_years": F.bool_or(F.col("ano") == BASE_YEAR)
            & F.bool_or(F.col("ano") == REPORT_YEAR),
            "panel_range": checks.holds_ignoring_nulls(
                is_percentage(F.col("taxa_media_nacional"))
            ),
        },
    }


def check_gold_invariants(gold: Mapping[Table, DataFrame]) -> DataFrame:
    """Check that the state-level Gold tables satisfy their invariants."""
    invariants = gold_invariants(gold[STATE_EVOLUTION].columns)
    return union_all(
        checks.invariant_report(gold[table], **conditions)
        for table, conditions in invariants.items()
    )
