"""Health checks for a live lake and its event inbox."""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmart.catalog import DAILY_TABLES, EVENT_INBOX
from goalmart.errors import TABLE_FAILURES, summarize_error
from goalmart.functions.columns import total
from goalmart.functions.utc import SECONDS_PER_HOUR, elapsed
from goalmart.monitoring import alerts
from goalmart.operators.frames import create_small_df, union_all
from goalmart.session import run_concurrently
from goalmart.sources.event_files import EVENT_SUFFIX
from goalmart.sources.inbox import PROCESSED_FOLDER, Inbox
from goalmart.sources.lake import Lake, Table
from goalmart.sources.storage import get_file_stats
from goalmart.status import warn_if, worst
from goalmart.streaming.consumer import read_archive

log = logging.getLogger(__name__)

STREAMING = "streaming"
OVERALL = "geral"

_METRICS_SCHEMA = """
    camada string, tabela string, minimum_rows bigint, present boolean, readable boolean,
    registros bigint, latencia_leitura_ms double, size_bytes bigint, written_micros bigint"""


def _collect_table_metrics(lake: Lake, table: Table) -> tuple:
    table_info = (table.layer, table.name, table.minimum_rows)
    try:
        start_time = time.perf_counter()
        # Hash every value to force all pages to be decoded, so corruption anywhere in a file is detected.
        row_count, _ = (
            lake.read(table).agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first()
        )
        read_ms = (time.perf_counter() - start_time) * 1000
        file_stats = get_file_stats(lake.spark, *lake.folders(table))
        return (
            *table_info,
            True,
            True,
            row_count,
            read_ms,
            file_stats.size_bytes,
            file_stats.written_micros,
        )
    except TABLE_FAILURES as error:
        log.error("cannot read %s: %s", table, summarize_error(error))
        return *table_info, lake.exists(table), False, None, None, None, None


@dataclass(frozen=True)
class HealthReport:
    """Health check results: a row for each table, the inbox and the archive, with alerts in the `raised` column."""

    findings: DataFrame

    def details(self) -> DataFrame:
        """Return each table's metrics, alerts and status, plus the inbox and archive file counts."""
        alert_list = F.nullif(F.array_join("raised", ","), F.lit("")).alias("alertas")
        metric_cols = "registros", "tamanho_kb", "latencia_leitura_ms", "idade_horas"
        return self.findings.select(
            "camada", "tabela", *metric_cols, alert_list, "status"
        )

    def alerts(self) -> DataFrame:
        """Return one row per alert, with its layer, table, type and severity."""
        return self.findings.select(
            "camada", "tabela", F.explode("raised").alias("tipo"), "status"
        )

    def summary(self) -> DataFrame:
        """Return one summary row per layer, one for the inbox and one overall.

        The overall `status` only indicates whether any alert was raised; `worst_status` gives the severity.
        """
        alert_count = total(F.size("raised"))
        worst_status = worst(F.col("status"))
        return (
            self.findings.where(F.col("tabela") != PROCESSED_FOLDER)
            .withColumn("camada", F.explode(F.array("camada", F.lit(OVERALL))))
            .groupBy("camada")
            .agg(
                total("registros").alias("registros"),
                alert_count.alias("alertas"),
                F.when(F.col("camada") == OVERALL, warn_if(alert_count > 0))
                .otherwise(worst_status)
                .alias("status"),
                worst_status.alias("worst_status"),
                F.bround(F.sum("tamanho_kb"), 1).alias("tamanho_kb"),
                F.bround(F.sum("latencia_leitura_ms"), 1).alias("latencia_leitura_ms"),
            )
        )


def inspect_lake(
    lake: Lake,
    inbox: Inbox,
    checked_at: datetime | None = None,
    *,
    tables: Sequence[Table] = DAILY_TABLES,
    max_age_hours: float = alerts.MAX_AGE_HOURS,
    max_pending: int = alerts.MAX_PENDING_FILES,
) -> HealthReport:
    """Measure each table's row count, size, age and read latency, and count pending and processed event files.

    Missing or unreadable tables are reported without raising. Reading every value costs one full scan per table.
    """
    spark = lake.spark
    now = F.lit(checked_at or datetime.now(UTC))
    metrics = run_concurrently(
        spark, lambda table: _collect_table_metrics(lake, table), tables
    )
    tables_df = (
        create_small_df(spark, metrics.values(), _METRICS_SCHEMA)
        .withColumn("tamanho_kb", alerts.kilobytes(F.col("size_bytes")))
        .withColumn(
            "idade_horas",
            elapsed(F.timestamp_micros("written_micros"), now, SECONDS_PER_HOUR),
        )
        .withColumn(
            "raised",
            alerts.raised(
                alerts.table_alerts() | {alerts.STALE: alerts.is_stale(max_age_hours)}
            ),
        )
        .withColumn("status", alerts.table_status(F.col("raised")))
    )
    pending, processed = inbox.counts(read_archive(lake), EVENT_SUFFIX)
    file_counts = [
        (STREAMING, EVENT_INBOX, pending),
        (STREAMING, PROCESSED_FOLDER, processed),
    ]
    is_backlogged = (F.col("tabela") == EVENT_INBOX) & (
        F.col("registros") > max_pending
    )
    backlog_df = create_small_df(
        spark, file_counts, "camada string, tabela string, registros bigint"
    ).withColumns(
        {
            "raised": alerts.raised({alerts.HIGH_BACKLOG: is_backlogged}),
            "status": warn_if(is_backlogged),
        }
    )
    return HealthReport(union_all([tables_df, backlog_df]))


def check_backlog(
    inbox: Inbox, events: DataFrame, max_pending: int = alerts.MAX_PENDING_FILES
) -> DataFrame:
    """Return one row with pending and processed file counts, and an alert if the consumer appears stalled."""
    file_dfs = [
        inbox.files(EVENT_SUFFIX).select("file_name", "modified_at"),
        events.select(
            F.col("_source_file").alias("file_name"), F.lit(True).alias("is_stored")
        ),
    ]
    is_pending = F.isnotnull("arrived")
    is_backlogged = F.count("arrived") > max_pending
    return (
        union_all(file_dfs)
        .groupBy("file_name")
        .agg(
            F.min("modified_at").alias("arrived"),
            F.bool_or("is_stored").alias("is_stored"),
        )
        .agg(
            F.count("arrived").alias("pendentes"),
            F.count_if(is_pending & F.col("is_stored")).alias("already_stored"),
            F.count_if(~is_pending).alias("processados"),
            F.min("arrived").alias("oldest_pending"),
            warn_if(is_backlogged).alias("status"),
            F.when(is_backlogged, alerts.HIGH_BACKLOG).alias("alerta"),
        )
    )
