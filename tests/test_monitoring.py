"""Tests for lake health checks and storage audits, using real files on disk."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

from goalmart.literacy import STATE_RESULTS
from goalmart.monitoring import alerts
from goalmart.monitoring.footprint import audit_storage
from goalmart.monitoring.health import check_backlog, inspect_lake
from goalmart.plans.bronze import run_bronze
from goalmart.sources.inbox import PROCESSED_FOLDER, FolderInbox
from goalmart.sources.lake import Table
from tests.comparing import assert_rows
from tests.samples import (
    get_parquet_mtimes,
    make_event,
    make_event_df,
    result,
    write_csv_sources,
)


def _make_inbox(spark, folder: Path, pending_count: int) -> FolderInbox:
    folder.mkdir(exist_ok=True)
    (folder / "unfinished.json.tmp").touch()
    for i in range(pending_count):
        (folder / f"{i}_evt_1.json").write_text("{}" if i else "")
    return FolderInbox(spark, folder)


def test_each_health_issue_triggers_expected_alert(spark, lake, tmp_path):
    healthy = Table("bronze", "sound")
    low_row_count = Table("silver", "short", minimum_rows=1001)
    small_file = Table("silver", "tiny")
    missing = Table("gold", "absent")
    corrupt = Table("gold", "broken")
    for table, row_count in {
        healthy: 1000,
        low_row_count: 1000,
        small_file: 1,
        corrupt: 1000,
    }.items():
        lake.replace(table, spark.range(row_count, numPartitions=1))
    Path(lake.folders(corrupt)[0], "part-z.parquet").write_text(
        "made-up bytes that are not a Parquet file"
    )

    inbox = _make_inbox(spark, tmp_path / "in", 3)
    report = inspect_lake(
        lake,
        inbox,
        tables=[healthy, low_row_count, small_file, missing, corrupt],
        max_pending=2,
    )
    assert_rows(
        report.alerts().select("tabela", "tipo"),
        [
            ("short", alerts.LOW_ROW_COUNT),
            ("tiny", alerts.SMALL_FILE),
            ("absent", alerts.MISSING_FILE),
            ("broken", alerts.UNREADABLE),
            ("streaming_raw", alerts.HIGH_BACKLOG),
        ],
    )
    assert_rows(
        report.summary().drop("tamanho_kb", "latencia_leitura_ms"),
        [
            ("bronze", 1000, 0, "ok", "ok"),
            ("silver", 1001, 2, "alerta", "alerta"),
            ("gold", 0, 2, "erro", "erro"),
            ("streaming", 3, 1, "alerta", "alerta"),
            ("geral", 2004, 5, "alerta", "erro"),
        ],
    )


def test_corrupt_parquet_pages_with_valid_footer_are_reported_unreadable(
    spark, lake, tmp_path
):
    table = Table("bronze", "rotten")
    lake.replace(table, spark.range(5000, numPartitions=1))
    (path,) = get_parquet_mtimes(lake.path(table))
    # Corrupt a copy with no checksum file, so checksum validation cannot detect the corruption.
    content = path.read_bytes()
    path.with_name("part-z.parquet").write_bytes(
        content[:4] + b"\xff" * 2000 + content[2004:]
    )
    assert lake.read(table).count() == 10_000

    (tmp_path / "streaming_processed").mkdir()
    (tmp_path / "streaming_processed" / "done.json").touch()
    details_df = inspect_lake(
        lake, _make_inbox(spark, tmp_path / "in", 3), tables=[table]
    ).details()
    assert_rows(
        details_df.select("tabela", "registros", "alertas", "status"),
        [
            ("rotten", None, alerts.UNREADABLE, "erro"),
            ("streaming_raw", 3, None, "ok"),
            (PROCESSED_FOLDER, 1, None, "ok"),
        ],
    )


def test_table_is_stale_only_after_freshness_threshold(spark, lake, tmp_path):
    table = Table("bronze", "sound")
    lake.replace(table, spark.range(1000, numPartitions=1))
    ((path, mtime_ns),) = get_parquet_mtimes(lake.path(table)).items()
    stale_after = datetime.fromtimestamp(0, UTC) + timedelta(
        hours=24, milliseconds=mtime_ns // 10**6
    )
    inbox = FolderInbox(spark, tmp_path / "never-made")

    fresh_summary = (
        inspect_lake(lake, inbox, stale_after, tables=[table])
        .summary()
        .where("camada = 'geral'")
        .first()
    )
    assert (fresh_summary.status, fresh_summary.tamanho_kb) == (
        "ok",
        round(path.stat().st_size / 1024, 1),
    )
    assert fresh_summary.latencia_leitura_ms > 0
    stale_report = inspect_lake(
        lake, inbox, stale_after + timedelta(milliseconds=1), tables=[table]
    )
    assert_rows(stale_report.alerts(), [("bronze", "sound", alerts.STALE, "alerta")])


def test_backlog_counts_empty_files_and_alerts_above_threshold(spark, tmp_path):
    events_df = make_event_df(
        spark,
        [
            make_event("1", "0", 1.0),
            make_event("1", "earlier", 1.0),
            make_event("1", "earlier", 1.0),
        ],
    )
    assert_rows(
        check_backlog(_make_inbox(spark, tmp_path, 100), events_df).drop(
            "oldest_pending"
        ),
        [(100, 1, 1, "ok", None)],
    )
    assert (
        check_backlog(_make_inbox(spark, tmp_path, 101), events_df).first().alerta
        == alerts.HIGH_BACKLOG
    )


def test_storage_audit_compares_csv_with_parquet_and_detects_missing_rows(
    lake, tmp_path
):
    rows = [result("AA", 2024, "two\nlines"), result("AA", 2024, 1)]
    folder = write_csv_sources(tmp_path / "csv", {STATE_RESULTS.name: rows})
    run_bronze(lake, folder, [STATE_RESULTS])
    csv_bytes = Path(folder, STATE_RESULTS.csv_name).stat().st_size
    parquet_bytes = sum(
        path.stat().st_size for path in get_parquet_mtimes(f"{lake.root}/bronze")
    )
    assert_rows(
        audit_storage(lake, folder, [STATE_RESULTS]),
        [
            (
                STATE_RESULTS.name,
                2,
                2,
                True,
                csv_bytes,
                parquet_bytes,
                100 * (1 - parquet_bytes / csv_bytes),
            )
        ],
    )
    write_csv_sources(tmp_path / "csv", {STATE_RESULTS.name: rows * 2})
    assert not audit_storage(lake, folder, [STATE_RESULTS]).first().rows_preserved
