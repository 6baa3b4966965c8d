"""Gold layer: build the analytical tables from persisted Silver tables."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmart.catalog import (
    MUNICIPAL_SCORECARD,
    NATIONAL_PANEL,
    REVISIONS,
    SILVER,
    STATE_EVOLUTION,
    STATE_RANKING,
    TARGET_VS_ACTUAL,
)
from goalmart.errors import TABLE_FAILURES, summarize_error
from goalmart.literacy import (
    MUNICIPAL_RESULTS,
    MUNICIPAL_TARGETS,
    MUNICIPALITIES,
    NATIONAL_TARGETS,
    STATES,
)
from goalmart.operators.frames import create_small_df
from goalmart.operators.joins import salted_join, find_hot_keys, null_safe_anti_join
from goalmart.operators.reshape import filter_by_years
from goalmart.plans import marts
from goalmart.plans.revisions import collect_years
from goalmart.scratch import materialize
from goalmart.session import run_concurrently
from goalmart.sources.lake import Lake, Table
from goalmart.status import ERROR, OK

log = logging.getLogger(__name__)

# Maps each Gold table to its transformation and the names of its Silver input tables.
BUILDS: dict[Table, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    MUNICIPAL_SCORECARD: (marts.municipal_scorecard, (MUNICIPALITIES.consolidated,)),
    STATE_RANKING: (marts.state_ranking, (STATES.consolidated,)),
    TARGET_VS_ACTUAL: (marts.target_vs_actual, (STATES.consolidated,)),
    STATE_EVOLUTION: (marts.state_evolution, (STATES.consolidated,)),
    NATIONAL_PANEL: (
        marts.national_panel,
        (STATES.consolidated, NATIONAL_TARGETS.name),
    ),
}

_MANIFEST_SCHEMA = (
    "dataset string, registros bigint, years bigint, status string, detalhe string"
)


def run_gold(lake: Lake) -> DataFrame:
    """Overwrite the five Gold tables and return one manifest row per table, with counts from the written data.

    A missing Silver input raises `MissingTableError` before anything is written. A table that fails
    to build is reported as an error and keeps its existing data; the other tables are still built.
    """
    required_tables = sorted(
        {name for _, input_names in BUILDS.values() for name in input_names}
    )
    commit = lake.commit_number(REVISIONS)
    silver_dfs = dict(
        zip(
            required_tables,
            lake.read_together(*(SILVER[name] for name in required_tables)),
            strict=True,
        )
    )

    def build_table(table: Table) -> tuple:
        transform, input_names = BUILDS[table]
        year_count = F.count_distinct("ano") if table.partition_by else F.lit(None)
        try:
            written_df = lake.replace(
                table,
                transform(*(silver_dfs[name] for name in input_names)),
                silver=commit,
            )
            return (
                table.name,
                *written_df.agg(F.count("*"), year_count).first(),
                OK,
                None,
            )
        except TABLE_FAILURES as error:
            log.error("cannot build %s: %s", table, summarize_error(error))
            return table.name, None, None, ERROR, summarize_error(error)

    return create_small_df(
        lake.spark,
        run_concurrently(lake.spark, build_table, BUILDS).values(),
        _MANIFEST_SCHEMA,
    )


def _read_municipal_silver(lake: Lake, years: list[int]) -> list[DataFrame]:
    silver_dfs = lake.read_together(
        SILVER[MUNICIPAL_RESULTS.name], SILVER[MUNICIPAL_TARGETS.name]
    )
    return [filter_by_years(df, years) for df in silver_dfs]


def rebuild_year(lake: Lake, year: int) -> None:
    """Rebuild one year's partition of the municipal scorecard from Silver, leaving other partitions untouched."""
    lake.replace_partitions(
        MUNICIPAL_SCORECARD,
        marts.municipal_scorecard_from_sources(*_read_municipal_silver(lake, [year])),
        [year],
    )


def refresh_scorecard(lake: Lake) -> list[int]:
    """Rebuild the municipal scorecard rows revised by deliveries since the last build and return the affected years.

    The last processed Silver commit is saved together with the scorecard data, so an interrupted refresh is
    completed by the next run, and a refresh with no new revisions is a no-op.
    """
    key = MUNICIPALITIES.key
    commit = lake.commit_number(REVISIONS)
    existing_df = lake.read(MUNICIPAL_SCORECARD)
    pending_revisions = lake.read_so_far(REVISIONS).where(
        F.col("_commit") > lake.progress(MUNICIPAL_SCORECARD).get("silver", 0)
    )
    if years := collect_years(pending_revisions):
        revised_keys = materialize(pending_revisions.select(key).distinct(), "touched")
        silver_dfs = _read_municipal_silver(lake, years)
        input_dfs = (
            salted_join(df, revised_keys, key, "inner", left_hot=find_hot_keys(df, key))
            for df in silver_dfs
        )
        refreshed_df = null_safe_anti_join(
            filter_by_years(existing_df, years), revised_keys, key
        ).unionByName(marts.municipal_scorecard_from_sources(*input_dfs))
        lake.replace_partitions(MUNICIPAL_SCORECARD, refreshed_df, years, silver=commit)
    return years
