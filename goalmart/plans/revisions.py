"""Upsert new and revised municipal results from CSV deliveries that arrive between daily runs.

The revisions table stores the latest delivered record per key and is applied on every Silver build. Processing is
therefore idempotent and independent of file order or batching, and revisions persist across daily runs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmart.catalog import DELIVERED_RESULTS, REJECTED_DELIVERIES, REVISIONS, SILVER
from goalmart.functions.decimals import exact_mean
from goalmart.functions.scoring import gap
from goalmart.literacy import (
    MUNICIPAL_RESULTS,
    MUNICIPAL_TARGETS,
    MUNICIPALITIES,
    RATE,
    RESULT_KEY,
    RESULT_MEASURES,
)
from goalmart.operators.cleaning import cast_and_drop_null_keys
from goalmart.operators.frames import union_all
from goalmart.operators.joins import find_hot_keys, null_safe_anti_join
from goalmart.operators.lineage import add_lineage
from goalmart.operators.reshape import filter_by_years
from goalmart.plans.silver import consolidate, find_join_hot_keys, with_revisions
from goalmart.scratch import materialize
from goalmart.sources.deliveries import (
    ACCEPTED,
    IGNORED,
    delivered_records,
    judge_deliveries,
)
from goalmart.sources.lake import Lake, Table

RESULT_COLUMNS = ("ano", "id_municipio", "serie", "rede", *RESULT_MEASURES)
REVIEW_THRESHOLD = 5

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"

_RESULTS = SILVER[MUNICIPAL_RESULTS.name]
_JOINED = SILVER[MUNICIPALITIES.consolidated]

# Columns that determine the latest record, in order of precedence, mapped to their names in the revisions table.
_VERSION_COLUMNS = {
    "modified_at": "_delivered_at",
    "file_name": "_source_file",
    "record_no": "_record_no",
}


def _filter_new_files(
    lake: Lake, table: Table, file_name_col: str, files: DataFrame
) -> DataFrame:
    """Return the files not yet in the table, matching on file name and modification time."""
    if (stored := lake.find(table)) is None:
        return files
    processed_files = stored.select(
        F.col(file_name_col).alias("file_name"), "modified_at"
    ).distinct()
    return files.join(processed_files, processed_files.columns, "left_anti")


def land_deliveries(lake: Lake, files: DataFrame) -> DataFrame:
    """Append records from new, accepted files to Bronze as raw strings and return the full table."""
    records = delivered_records(
        _filter_new_files(lake, DELIVERED_RESULTS, "_source_file", files),
        RESULT_COLUMNS,
    )
    lake.add(
        DELIVERED_RESULTS, add_lineage(records, F.col("file_name")).drop("file_name")
    )
    return lake.read(DELIVERED_RESULTS)


def validate_deliveries(lake: Lake, files: DataFrame) -> DataFrame:
    """Quarantine malformed files unchanged, with a rejection reason, and return each file's validation result."""
    is_malformed = ~F.col("status").isin(ACCEPTED, IGNORED)
    classified = judge_deliveries(files, RESULT_COLUMNS).withColumn(
        "body", F.when(is_malformed, F.col("body"))
    )
    report = materialize(classified, "verdicts")
    malformed = report.where(is_malformed).select(
        *files.columns, F.col("status").alias("reason")
    )
    lake.add(
        REJECTED_DELIVERIES,
        _filter_new_files(lake, REJECTED_DELIVERIES, "file_name", malformed),
    )
    return report.drop("modified_at", "body")


def _latest_delivered_records(files: DataFrame) -> DataFrame:
    """Return each key's latest record (`newest`, version fields first) and record count (`delivered_records`)."""
    records = cast_and_drop_null_keys(
        delivered_records(files, RESULT_COLUMNS), MUNICIPAL_RESULTS
    ).withColumnsRenamed(_VERSION_COLUMNS)
    latest = F.max(F.struct(*_VERSION_COLUMNS.values(), *RESULT_MEASURES))
    return records.groupBy(*RESULT_KEY).agg(
        latest.alias("newest"), F.count("*").alias("delivered_records")
    )


def _null_safe_left_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on the result key, wrapped in a struct so that nulls match. `right` must be unique per key."""
    join_key = F.struct(*RESULT_KEY).alias("_key")
    return (
        left.select("*", join_key)
        .join(right.select("*", join_key).drop(*RESULT_KEY), "_key", "left")
        .drop("_key")
    )


def _new_revisions(
    delivered: DataFrame, results: DataFrame, revisions: DataFrame, commit: int
) -> DataFrame:
    """Return delivered records that have no existing revision or are newer than it."""
    version = F.struct(*_VERSION_COLUMNS.values())
    stored_keys = (
        results.select(*RESULT_KEY).distinct().withColumn("action", F.lit(UPDATED))
    )
    stored_versions = revisions.select(
        *RESULT_KEY, "merge_action", version.alias("earlier")
    )
    return (
        _null_safe_left_join(
            _null_safe_left_join(
                delivered.select(*RESULT_KEY, "newest.*"), stored_versions
            ),
            stored_keys,
        )
        .where(F.isnull("earlier") | (version > F.col("earlier")))
        .withColumn(
            "merge_action", F.coalesce("merge_action", "action", F.lit(INSERTED))
        )
        .withColumn("_commit", F.lit(commit).cast("bigint"))
        .select(revisions.columns)
    )


def collect_years(df: DataFrame) -> list[int]:
    """Collect the distinct years to the driver. The result is bounded by the number of year partitions."""
    return [row.ano for row in df.select("ano").distinct().collect()]


def apply_deliveries(lake: Lake, files: DataFrame) -> None:
    """Upsert deliveries into the revisions, the Silver municipal results and, if it exists, the joined table.

    Only year partitions with new revisions are rewritten, and the tables are published atomically.
    """
    results = lake.read(_RESULTS)
    revisions = lake.read_so_far(REVISIONS)
    delivered = materialize(_latest_delivered_records(files), "delivered")
    years = collect_years(delivered)
    commit = lake.commit_number(REVISIONS) + 1
    updates = _new_revisions(
        delivered,
        filter_by_years(results, years),
        filter_by_years(revisions, years),
        commit,
    )
    updates = materialize(updates, "revisions")
    if not (years := collect_years(updates)):
        return
    staged = [
        lake.stage(
            REVISIONS,
            null_safe_anti_join(
                filter_by_years(revisions, years), updates, RESULT_KEY
            ).union(updates),
            years,
        ),
        lake.stage(
            _RESULTS, with_revisions(filter_by_years(results, years), updates), years
        ),
    ]
    if lake.exists(_JOINED):
        join_inputs = lake.read_staged(staged[-1]), filter_by_years(
            lake.read(SILVER[MUNICIPAL_TARGETS.name]), years
        )
        joined = consolidate(
            *join_inputs,
            MUNICIPALITIES,
            find_join_hot_keys(*join_inputs, MUNICIPALITIES),
        )
        staged.append(lake.stage(_JOINED, joined, years))
    lake.publish(*staged)


def results_with_origin(lake: Lake) -> DataFrame:
    """Return the Silver municipal results with `merge_action` and, for delivered rows, `_source_file`.

    The merge action of a revised key comes from its first delivery.
    """
    results = lake.read(_RESULTS)
    revisions = lake.read_so_far(REVISIONS)
    unchanged = null_safe_anti_join(
        results, revisions, RESULT_KEY, find_hot_keys(results, RESULT_KEY)
    )
    merged = union_all([unchanged.withColumn("merge_action", F.lit(KEPT)), revisions])
    return merged.select(*RESULT_KEY, *RESULT_MEASURES, "merge_action", "_source_file")


def review_deliveries(
    results: DataFrame, files: DataFrame, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Compare stored and delivered rates per delivered key, flagging changes beyond `threshold` or to null."""
    stored = results.groupBy(*RESULT_KEY).agg(
        F.count("*").alias("rows"), exact_mean(F.col(RATE)).alias("stored_rate")
    )
    compared = _null_safe_left_join(
        _latest_delivered_records(files), stored
    ).withColumn("delivered_rate", F.col(f"newest.{RATE}"))
    became_null = F.isnull("delivered_rate") & F.isnotnull("stored_rate")
    return compared.withColumn(
        "rate_change", gap(F.col("delivered_rate"), F.col("stored_rate"))
    ).select(
        *RESULT_KEY,
        F.zeroifnull("rows").alias("stored_rows"),
        "stored_rate",
        "delivered_records",
        "delivered_rate",
        "rate_change",
        F.coalesce(F.abs("rate_change") > threshold, became_null).alias("needs_review"),
        "newest._source_file",
    )


def run_deliveries(lake: Lake, files: DataFrame) -> DataFrame:
    """Validate, ingest and upsert the deliveries, and return each file's validation result."""
    report = validate_deliveries(lake, files)
    land_deliveries(lake, files)
    apply_deliveries(lake, files)
    return report
