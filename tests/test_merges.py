"""Tests that merging deliveries and events into stored tables is order-independent and idempotent."""

import os
from datetime import datetime

import pytest

from goalmart import catalog
from goalmart.errors import MissingTableError
from goalmart.literacy import MUNICIPAL_RESULTS, MUNICIPAL_TARGETS, RATE, TARGET_UPDATE
from goalmart.plans import event_tables, gold, revisions
from goalmart.plans.daily import run_daily
from goalmart.sources.dataset_sql import COLUMNS
from goalmart.sources.lake import Lake
from tests.comparing import assert_rows, collect_sorted_rows
from tests.samples import (
    make_arrival_time,
    make_clean_df,
    get_parquet_mtimes,
    make_event,
    make_event_df,
    make_file_df,
    result,
    target,
    make_valid_sources,
    write_csv_sources,
)

# Synthetic delivery files. The last one is deliberately malformed.
HEADER = "id_municipio,ano,serie,rede,taxa_alfabetizacao"
OLDER_FILE = (
    "z.csv",
    make_arrival_time(1),
    f"{HEADER},nota\n1,2024,2,3,11,ver\n9,2024,2,,91\n8,2024,2,3,81\n",
)
NEWER_FILE = (
    "a.csv",
    make_arrival_time(2),
    f"{HEADER}\n1,2024,2,3,0\n1,2024,2,3,NA\n9,2024,2,,92\n",
)
MALFORMED_FILE = ("m.csv", make_arrival_time(3), f'{HEADER}\n1,2024,2,3,"13\n')


@pytest.mark.parametrize(
    "instalments",
    [
        [[OLDER_FILE], [NEWER_FILE, MALFORMED_FILE]],
        [[NEWER_FILE], [OLDER_FILE], [OLDER_FILE, NEWER_FILE]],
    ],
)
def test_upsert_keeps_latest_delivery_regardless_of_order(spark, lake, instalments):
    initial_rows = [
        result("1", 2024, 1),
        result("1", 2024, 2),
        result("2", 2024, 3),
        result("2", 2024, 4),
    ]
    lake.replace(
        catalog.SILVER[MUNICIPAL_RESULTS.name],
        make_clean_df(spark, MUNICIPAL_RESULTS, initial_rows),
    )
    for files in instalments:
        revisions.apply_deliveries(lake, make_file_df(spark, files))
    assert_rows(
        revisions.results_with_origin(lake).select(
            "id_municipio", RATE, "merge_action", "_source_file"
        ),
        [
            ("1", None, "updated", "a.csv"),
            ("2", 3.0, "kept", None),
            ("2", 4.0, "kept", None),
            ("8", 81.0, "inserted", "z.csv"),
            ("9", 92.0, "inserted", "a.csv"),
        ],
    )


def test_incremental_loads_rewrite_only_affected_partitions_and_persist_after_daily_run(
    spark, lake, tmp_path, monkeypatch
):
    def get_2023_partitions() -> set[str]:
        tables = (*catalog.SILVER.values(), catalog.MUNICIPAL_SCORECARD)
        return {
            folder
            for table in tables
            for folder in lake.folders(table)
            if folder.endswith("ano=2023")
        }

    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    run_daily(
        lake, write_csv_sources(tmp_path / "csv", make_valid_sources()), last="gold"
    )
    original_partitions = get_2023_partitions()
    for i, municipality_id in enumerate(("001", "003")):
        files = [
            (
                f"{municipality_id}.csv",
                make_arrival_time(i),
                f"{HEADER}\n{municipality_id},2024,2,3,7{i}\n",
            )
        ]
        revisions.run_deliveries(
            lake,
            make_file_df(
                spark, [*files, (f"cut {municipality_id}.csv", *MALFORMED_FILE[1:])]
            ),
        )
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(Lake, "publish", raise_interrupt)
        gold.refresh_scorecard(lake)
    assert [gold.refresh_scorecard(lake), gold.refresh_scorecard(lake)] == [[2024], []]
    assert (
        len(original_partitions) == 3 and get_2023_partitions() == original_partitions
    )

    refreshed_df = lake.read(catalog.MUNICIPAL_SCORECARD)
    run_daily(lake, first="silver", last="gold")
    assert collect_sorted_rows(
        lake.read(catalog.MUNICIPAL_SCORECARD)
    ) == collect_sorted_rows(refreshed_df)
    assert_rows(
        refreshed_df.where("ano = 2024").select(RATE), [(70.0,), (90.0,), (71.0,)]
    )
    assert (
        lake.read(catalog.SILVER[MUNICIPAL_RESULTS.name]).columns
        == COLUMNS[MUNICIPAL_RESULTS.name]
    )
    assert_rows(
        lake.read(catalog.REJECTED_DELIVERIES).select("file_name"),
        [("cut 001.csv",), ("cut 003.csv",)],
    )
    assert_rows(
        lake.read(catalog.DELIVERED_RESULTS).select("_source_file"),
        [("001.csv",), ("003.csv",)],
    )


def test_apply_deliveries_raises_when_target_table_is_missing(spark, lake):
    with pytest.raises(MissingTableError):
        revisions.apply_deliveries(lake, make_file_df(spark, [NEWER_FILE]))


def test_quarantines_malformed_files_and_preserves_unknown_columns(spark, lake):
    files_df = make_file_df(spark, [OLDER_FILE, MALFORMED_FILE])
    revisions.validate_deliveries(lake, files_df)
    assert_rows(
        lake.read(catalog.REJECTED_DELIVERIES).drop("modified_at"),
        [("m.csv", MALFORMED_FILE[2], "unclosed_quote")],
    )
    landed_df = revisions.land_deliveries(lake, files_df).select(
        "record_no", "_extra", "_source_file", "_job_version"
    )
    notes = enumerate(["ver", None, None], 1)
    assert_rows(
        landed_df,
        [(record_no, {"nota": note}, "z.csv", "1.0.0") for record_no, note in notes],
    )


def test_late_event_never_overwrites_a_newer_target(spark, lake):
    targets_df = make_clean_df(
        spark, MUNICIPAL_TARGETS, [target("1", 2025, 60), target("2", 2025, 61)]
    )
    newer_events = [
        make_event(municipality_id, "2025-06-01T00:00:00Z", 10.0, TARGET_UPDATE)
        for municipality_id in "13"
    ]
    late_events = [
        make_event(municipality_id, "2025-05-01T00:00:00Z", 99.0, TARGET_UPDATE)
        for municipality_id in "13"
    ]
    for events in (newer_events, late_events, newer_events + late_events):
        assert_rows(
            event_tables.apply_target_updates(
                lake, make_event_df(spark, events), targets_df
            ),
            [
                ("1", 2025, 60.0, 10.0, datetime(2025, 6, 1), "updated"),
                ("2", 2025, 61.0, 61.0, None, "kept"),
                ("3", 2025, None, 10.0, datetime(2025, 6, 1), "inserted"),
            ],
        )


def test_updates_persist_after_targets_are_republished(spark, lake):
    update_df = make_event_df(
        spark, [make_event("1", "2025-06-01T00:00:00Z", 10.0, TARGET_UPDATE)]
    )
    with pytest.raises(MissingTableError):
        event_tables.apply_target_updates(lake, update_df)
    event_tables.apply_target_updates(
        lake,
        update_df,
        make_clean_df(spark, MUNICIPAL_TARGETS, [target("2", 2025, 61)]),
    )

    republished_df = make_clean_df(
        spark, MUNICIPAL_TARGETS, [target("1", 2025, 70), target("2", 2025, 71)]
    )
    for targets_df in (republished_df, None):
        assert_rows(
            event_tables.apply_target_updates(
                lake, make_event_df(spark, []), targets_df
            ),
            [
                ("1", 2025, 70.0, 10.0, datetime(2025, 6, 1), "updated"),
                ("2", 2025, 71.0, 71.0, None, "kept"),
            ],
        )


def test_compaction_keeps_first_occurrence_and_is_idempotent(spark, lake):
    original_events = [
        make_event("1", "2025-06-01T23:00:00-03:00", 1.0, stored="a"),
        make_event(None, "no time", None),
    ]
    events_df = make_event_df(
        spark,
        [
            make_event("1", "2025-06-01T23:00:00-03:00", 1.0, stored="b"),
            *original_events,
        ],
    )
    for _ in range(2):
        event_tables.compact_events(lake, events_df)
        events_df = lake.read(catalog.COMPACTED_EVENTS)
        assert collect_sorted_rows(events_df.drop("event_date")) == collect_sorted_rows(
            make_event_df(spark, original_events)
        )
    assert any(
        folder.endswith("/event_date=2025-06-02")
        for folder in lake.folders(catalog.COMPACTED_EVENTS)
    )


def test_batch_reads_skip_old_event_files_after_compaction(spark, lake):
    def append_event(municipality_id: str) -> None:
        lake.append_once(
            catalog.EVENTS,
            make_event_df(
                spark, [make_event(municipality_id, "2025-06-01T00:00:00Z", 1.0)]
            ),
            municipality_id,
        )

    append_event("old")
    old_files = get_parquet_mtimes(lake.path(catalog.EVENTS))
    append_event("recent")
    event_tables.run_compaction(lake)
    append_event("later")
    for path in old_files:
        path.write_text("made-up bytes that would fail any reader")
        os.utime(path, (1, 1))
    assert {
        row.id_municipio for row in event_tables.read_all_events(lake).collect()
    } == {"old", "recent", "later"}
