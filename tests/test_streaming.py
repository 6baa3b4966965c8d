"""Streaming tests covering restarts, crashes, replays and late events. The corrupt files are synthetic."""

import os
import random
import time
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from goalmart import catalog
from goalmart.errors import JobError
from goalmart.literacy import (
    EVENT_RATE,
    EVENT_SCHEMA,
    MEASUREMENT,
    MUNICIPAL_RESULTS,
    MUNICIPAL_TARGETS,
)
from goalmart.operators.frames import create_small_df
from goalmart.plans import event_tables
from goalmart.sources.dataset import EVENT_TABLE, Dataset
from goalmart.sources.inbox import FILE_SCHEMA, FolderInbox, PackedInbox
from goalmart.sources.lake import Lake
from goalmart.sources.parquet_stream import stream_parquet
from goalmart.streaming import consumer, file_metrics, followers, queries_sql, scorecard
from goalmart.streaming.runner import finish
from tests.comparing import assert_matches_sql, assert_rows
from tests.samples import (
    add_parquet_file,
    make_arrival_time,
    make_clean_df,
    make_event,
    make_event_body,
    make_event_df,
    result,
    target,
)

MONTH_SECONDS = 30 * 24 * 3600


def _crash_after(
    patcher: pytest.MonkeyPatch, target_class: type, method_name: str
) -> None:
    """Patch the method to raise after it completes, simulating a crash before the batch is committed."""
    original = getattr(target_class, method_name)

    def call_then_raise(*args, **kwargs):
        original(*args, **kwargs)
        raise OSError("made-up crash")

    patcher.setattr(target_class, method_name, call_then_raise)


def _list_file_names(directory) -> set[str]:
    """Return the names of all files in the directory and its subdirectories."""
    return {path.name for path in directory.rglob("*") if path.is_file()}


def _backdate_files(*paths) -> None:
    for path in paths:
        os.utime(path, (time.time() - MONTH_SECONDS,) * 2)


def _publish_targets(lake, *targets) -> None:
    lake.replace(
        catalog.SILVER[MUNICIPAL_TARGETS.name],
        make_clean_df(lake.spark, MUNICIPAL_TARGETS, list(targets)),
    )


@pytest.fixture
def folders(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    processed_dir = tmp_path / "processed"
    raw_dir.mkdir()
    bodies = {"a+b 1%.json": make_event_body("1"), "b.json": make_event_body("2")}
    bodies |= {"cut.json": "{", "empty.json": "", "c.tmp": "{}"}
    for name, body in bodies.items():
        (raw_dir / name).write_text(body)
    return FolderInbox(spark, raw_dir, processed_dir), raw_dir, processed_dir, bodies


def test_consumer_ingests_and_archives_inbox_files(lake, folders):
    inbox, raw_dir, processed_dir, bodies = folders
    inbox.files_per_batch = 2
    finish(consumer.start_consumer(lake, inbox, every=None))
    stored_df = consumer.read_events(lake).select("id_municipio", "_source_file")
    assert_rows(stored_df, [("1", "a+b 1%.json"), ("2", "b.json")])
    assert _list_file_names(raw_dir) == {"c.tmp"}
    assert {path.name: path.read_text() for path in processed_dir.iterdir()} | {
        "c.tmp": "{}"
    } == bodies
    assert_rows(
        consumer.get_rejected_files(lake).select("file_name"),
        [("cut.json",), ("empty.json",)],
    )
    assert consumer.reconcile_files(lake, inbox).count() == len(bodies)


def test_consumer_processes_files_regardless_of_age_size_or_name(lake, folders):
    inbox, raw_dir, processed_dir, _ = folders
    finish(consumer.start_consumer(lake, inbox, every=None))
    valid_files = [
        "restored.json",
        "_u.json",
        ".dot.json",
        "2026-03-01T10:00:00_evt.json",
        "[a]{b}*.json",
    ]
    empty_files = [f"z{index}.json" for index in range(4)]
    for name in valid_files + empty_files:
        (raw_dir / name).write_text(make_event_body(name) * (name in valid_files))
    (raw_dir / "deep.json").write_text('{"a":' * 1100 + "1" + "}" * 1100)
    _backdate_files(
        raw_dir / "restored.json", *(raw_dir / name for name in empty_files)
    )
    inbox.files_per_batch = 3
    assert inbox.counts(consumer.read_archive(lake), ".json") == (10, 4)

    finish(consumer.start_consumer(lake, inbox, every=None))
    stored_df = (
        consumer.read_events(lake)
        .where("id_municipio = _source_file")
        .select("_source_file")
    )
    assert_rows(stored_df, [(name,) for name in valid_files])
    outcomes = dict(
        consumer.read_archive(lake).select("file_name", "outcome").collect()
    )
    assert [outcomes[name] for name in (*empty_files, "deep.json")] == [
        consumer.REJECTED
    ] * 4 + [consumer.OVER_LIMIT]
    assert (_list_file_names(raw_dir), _list_file_names(processed_dir)) == (
        {"c.tmp"},
        outcomes.keys(),
    )
    assert inbox.counts(consumer.read_archive(lake), ".json") == (0, 14)


@pytest.mark.parametrize(
    ("owner", "method"),
    [
        (FolderInbox, "_claim"),
        (Lake, "append_once"),
        (Lake, "add"),
        (FolderInbox, "_move_to_processed"),
    ],
)
def test_consumer_ingests_exactly_once_after_mid_batch_crash(
    lake, folders, monkeypatch, owner, method
):
    inbox, raw_dir, _, _ = folders
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        _crash_after(patcher, owner, method)
        finish(consumer.start_consumer(lake, inbox, every=None))
    finish(consumer.start_consumer(lake, inbox, every=None))
    assert (
        consumer.read_events(lake).count(),
        consumer.read_archive(lake).count(),
        _list_file_names(raw_dir),
    ) == (2, 4, {"c.tmp"})


def test_running_consumer_ingests_new_files_and_deduplicates_by_file_name(
    spark, lake, tmp_path
):
    consumer.import_events(
        lake, create_small_df(spark, [("imported.json",)], "_source_file string")
    )
    query = consumer.start_consumer(
        lake,
        FolderInbox(spark, tmp_path / "raw", tmp_path / "done"),
        "100 milliseconds",
    )
    try:
        for name in ("new.json", "imported.json", "new.json"):
            (tmp_path / "raw" / "draft.tmp").write_text(make_event_body())
            (tmp_path / "raw" / "draft.tmp").rename(tmp_path / "raw" / name)
            deadline, archived_count = time.monotonic() + 120, len(
                list(tmp_path.glob("done/**/*.json"))
            )
            while (
                len(list(tmp_path.glob("done/**/*.json"))) == archived_count
                and query.isActive
            ):
                assert time.monotonic() < deadline
                time.sleep(0.1)
    finally:
        query.stop()
    assert_rows(
        consumer.read_events(lake).select("_source_file"),
        [("imported.json",), ("new.json",)],
    )
    assert consumer.read_archive(lake).count() == 3


def test_read_and_compaction_preserve_extra_columns_of_imported_events(spark, lake):
    consumer.import_events(
        lake,
        make_event_df(spark, [make_event("1", "old", 1.0)]).selectExpr(
            "*", "'0.9' AS _loader"
        ),
    )
    lake.append_once(
        catalog.EVENTS, make_event_df(spark, [make_event("2", "new", 2.0)]), "later"
    )
    event_tables.run_compaction(lake)
    for events_df in (consumer.read_events(lake), lake.read(catalog.COMPACTED_EVENTS)):
        assert_rows(
            events_df.select("id_municipio", "_loader"), [("1", "0.9"), ("2", None)]
        )


def test_consumer_appends_to_legacy_table_and_skips_imported_files(
    spark, lake, tmp_path
):
    consumer.import_events(
        lake, make_event_df(spark, [make_event("1", "old", 1.0)] * 2).drop("event_type")
    )
    inbox = PackedInbox(spark, tmp_path / "packs")
    for name, body in {
        "bad.json": "[]",
        "old_evt_1.json": make_event_body("1"),
        "new.json": make_event_body("1"),
    }.items():
        add_parquet_file(
            tmp_path / "packs", [(name, make_arrival_time(), body)], FILE_SCHEMA
        )
        finish(consumer.start_consumer(lake, inbox, every=None))
    finish(consumer.start_consumer(lake, inbox, every=None))
    assert_rows(
        consumer.read_events(lake).select("event_type"),
        [(None,), (None,), (MEASUREMENT,)],
    )
    assert_rows(consumer.count_events_by_municipality(lake), [("1", 2, 1, 3, 2)])
    assert consumer.read_archive(lake).count() == 3


FIRST = make_event("1", "2025-06-02T10:30:00Z", 40.0)
LATE_EVENT = make_event("1", "2025-06-02T10:00:00Z", 20.0)
INVALID_EVENT = make_event("1", "no time", 1.0)
EARLIER_TIMESTAMP_OVERRIDE = {"timestamp": "2024-01-01T00:00:00Z"}


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a helper that runs a streaming job on one event, then restarts it on a month-old file.

    That file holds a duplicate, a late event and an invalid event. The helper can inject one crash into that batch.
    """

    def run_scenario(start_job, crash_method=None):
        def run_once():
            queries = start_job(
                stream_parquet(spark, tmp_path / "events", EVENT_SCHEMA)
            )
            finish(*(queries if isinstance(queries, list) else [queries]))

        add_parquet_file(tmp_path / "events", [FIRST], EVENT_SCHEMA)
        run_once()
        existing_files = set((tmp_path / "events").iterdir())
        add_parquet_file(
            tmp_path / "events", [FIRST, LATE_EVENT, INVALID_EVENT], EVENT_SCHEMA
        )
        _backdate_files(*set((tmp_path / "events").iterdir()) - existing_files)
        if crash_method:
            with monkeypatch.context() as patcher, pytest.raises(
                StreamingQueryException
            ):
                _crash_after(patcher, Lake, crash_method)
                run_once()
        run_once()

    return run_scenario


def test_silver_events_are_deduplicated_across_restarts(lake, feed):
    feed(
        lambda events_df: followers.start_silver_events(lake, events_df), "append_once"
    )
    assert_rows(
        lake.read(catalog.REFINED_EVENTS).select(EVENT_RATE), [(40.0,), (20.0,)]
    )
    assert_rows(
        lake.read(catalog.REJECTED_EVENTS), [(*INVALID_EVENT, "unreadable_time")]
    )


def test_silver_stream_raises_when_output_exists_without_checkpoint(
    spark, lake, tmp_path
):
    lake.append_once(catalog.REFINED_EVENTS, make_event_df(spark, [FIRST]), "earlier")
    events_df = stream_parquet(
        spark,
        add_parquet_file(tmp_path / "events", [FIRST], EVENT_SCHEMA),
        EVENT_SCHEMA,
    )
    with pytest.raises(JobError, match="checkpoint"):
        followers.start_silver_events(lake, events_df)


def test_late_event_does_not_replace_the_latest_rate(lake, feed):
    feed(lambda events_df: followers.start_latest_rates(lake, events_df), "add")
    assert_rows(
        lake.read(catalog.LATEST_RATES),
        [("1", MEASUREMENT, datetime(2025, 6, 2, 10, 30), 40.0)],
    )


def test_late_event_updates_hourly_aggregate(lake, feed):
    feed(lambda events_df: followers.start_hourly_activity(lake, events_df), "add")
    expected_row = (datetime(2025, 6, 2, 10), MEASUREMENT, 3, 3, 100 / 3, 20.0, 40.0)
    assert_rows(lake.read(catalog.HOURLY_ACTIVITY), [expected_row])


def test_late_event_updates_seven_sliding_windows_exactly_once(spark, lake, feed):
    state_lookup_df = create_small_df(
        spark, [("2", "AA")], "id_municipio string, sigla_uf string"
    )
    feed(
        lambda events_df: followers.start_moving_means(
            lake, followers.deduplicate_event_stream(events_df), state_lookup_df
        ),
        "add",
    )
    windows_df = lake.read(catalog.MOVING_AVERAGES).select(
        "sigla_uf", "last_day", "measurements", "mean_rate"
    )
    assert_rows(
        windows_df, [(None, date(2025, 6, day), 2, 30.0) for day in range(2, 9)]
    )


def test_each_below_target_measurement_alerts_exactly_once(spark, lake, feed):
    _publish_targets(lake, target("1", 2025, 45.01))
    feed(
        lambda events_df: followers.start_target_alerts(
            lake, followers.deduplicate_event_stream(events_df)
        ),
        "append_once",
    )
    assert_rows(
        lake.read(catalog.TARGET_ALERTS).select("diferenca_meta"), [(-5.01,), (-25.01,)]
    )


def test_running_alert_query_is_stateless_and_uses_updated_targets(spark, lake):
    query = followers.start_target_alerts(
        lake, followers.read_silver_event_stream(lake), "100 milliseconds"
    )
    try:
        for target_rate, measurement in ((50, FIRST), (90, LATE_EVENT)):
            _publish_targets(lake, target("1", 2025, target_rate))
            silver_df = make_event_df(spark, [measurement]).selectExpr(
                "*", "timestamp(event_timestamp) AS event_time"
            )
            lake.append_once(catalog.REFINED_EVENTS, silver_df, str(target_rate))
            query.processAllAvailable()
    finally:
        query.stop()
    assert not query.lastProgress.stateOperators
    assert_rows(
        lake.read(catalog.TARGET_ALERTS).select("diferenca_meta"), [(-10.0,), (-70.0,)]
    )


def test_incremental_batch_writes_only_updated_keys(spark, lake, tmp_path):
    for municipality_count, rate in ((2000, 1.0), (20, 2.0)):
        events = [
            make_event(str(municipality_id), "2025-06-02T10:30:00Z", rate)
            for municipality_id in range(municipality_count)
        ]
        events_dir = add_parquet_file(tmp_path / "events", events, EVENT_SCHEMA)
        finish(
            followers.start_latest_rates(
                lake, stream_parquet(spark, events_dir, EVENT_SCHEMA)
            )
        )
    assert spark.read.parquet(lake.path(catalog.LATEST_RATES)).count() == 2020
    assert_rows(
        lake.read(catalog.LATEST_RATES).groupBy("rate").count(),
        [(1.0, 1980), (2.0, 20)],
    )


def test_live_scorecard_reflects_events_and_updated_results_across_restarts(
    spark, lake, tmp_path
):
    inbox = PackedInbox(spark, tmp_path / "packs")
    _publish_targets(lake, target("1", 2024, 60))
    batches = [
        (
            [result("1", 2024, 10), result("gone", 2024, 1)],
            {"a.json": make_event_body("1", 70.0), "cut.json": "{"},
        ),
        (
            [result("2", 2024, 20)],
            {
                "again.json": make_event_body("1", 70.0),
                "late.json": make_event_body("1", 5.0, **EARLIER_TIMESTAMP_OVERRIDE),
            },
        ),
    ]
    for results, bodies in batches:
        lake.replace(
            catalog.SILVER[MUNICIPAL_RESULTS.name],
            make_clean_df(spark, MUNICIPAL_RESULTS, results),
        )
        add_parquet_file(
            tmp_path / "packs",
            [(name, make_arrival_time(), body) for name, body in bodies.items()],
            FILE_SCHEMA,
        )
        scorecard.run_inbox_to_scorecard(lake, inbox)
    assert_rows(
        scorecard.read_scorecard(lake).drop("ano", "classificacao"),
        [("1", 70.0, "stream", 60.0, 10.0, 2), ("2", 20.0, "batch", None, None, 0)],
    )


def test_streaming_outputs_match_sql_regardless_of_event_order_and_batching(
    spark, lake, awkward_tables, tmp_path
):
    dataset = Dataset(spark, awkward_tables)
    rows = [
        tuple(row.values())
        for row in pq.read_table(dataset.path(EVENT_TABLE)).to_pylist()
    ]
    random.Random(8).shuffle(rows)
    for file_index in range(3):
        add_parquet_file(tmp_path / "events", rows[file_index::3], EVENT_SCHEMA)
    events_df = stream_parquet(
        spark, tmp_path / "events", EVENT_SCHEMA, files_per_batch=1
    )
    finish(*followers.start_silver_events(lake, events_df))
    silver_df = stream_parquet(
        spark,
        lake.path(catalog.REFINED_EVENTS),
        catalog.REFINED_EVENTS.schema,
        files_per_batch=9,
    )
    rates_df = silver_df.withColumnRenamed(EVENT_RATE, "rate")
    lake.replace(
        catalog.SILVER[MUNICIPAL_TARGETS.name], dataset.clean(MUNICIPAL_TARGETS)
    )
    finish(
        followers.start_latest_rates(lake, events_df),
        followers.start_hourly_activity(lake, events_df),
        followers.start_moving_means(lake, rates_df, dataset.register()),
        followers.start_target_alerts(lake, rates_df),
    )
    reference_sql_by_table = {
        catalog.REFINED_EVENTS: queries_sql.STREAM_DEDUP_REPLAYS,
        catalog.LATEST_RATES: queries_sql.STREAM_LATEST_RATE,
        catalog.HOURLY_ACTIVITY: queries_sql.STREAM_HOURLY_ACTIVITY,
        catalog.MOVING_AVERAGES: queries_sql.STREAM_STATE_MOVING_MEAN,
        catalog.TARGET_ALERTS: queries_sql.STREAM_TARGET_ALERTS,
    }
    for table, reference_sql in reference_sql_by_table.items():
        assert_matches_sql(
            lake.read(table).drop("rate_sum"), reference_sql, awkward_tables
        )


def test_file_metrics_do_not_depend_on_batching(spark, lake, tmp_path):
    for file_row in [
        ("a.json", make_arrival_time(7), '{"k": 1}'),
        ("b.json", make_arrival_time(2), '{"k": 2}'),
        ("c.json", make_arrival_time(6), "{"),
    ]:
        add_parquet_file(tmp_path / "packs", [file_row], FILE_SCHEMA)
    files_df = PackedInbox(spark, tmp_path / "packs", packs_per_batch=1).stream(".json")
    finish(
        file_metrics.start_key_tracking(lake, files_df),
        file_metrics.start_poll_metrics(lake, files_df),
    )

    def make_naive_time(second: int) -> datetime:
        return make_arrival_time(second).replace(tzinfo=None)

    assert_rows(
        lake.read(catalog.EVENT_KEYS),
        [("k", "number", 2, make_naive_time(2), make_naive_time(7), False)],
    )
    assert_rows(
        file_metrics.read_poll_metrics(lake),
        [
            (make_naive_time(0), 1, 1, 0, False, 1),
            (make_naive_time(6), 2, 1, 1, False, 2),
        ],
    )
