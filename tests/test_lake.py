"""Tests for table publishing: reruns, failure handling and partition overwrites."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from goalmart.errors import TABLE_FAILURES, JobError, MissingTableError
from goalmart.operators.folds import latest_by_key
from goalmart.operators.frames import create_small_df
from goalmart.scratch import materialize, scratch_path, workspace
from goalmart.sources.lake import Lake, Table
from goalmart.sources.storage import Storage
from tests.comparing import assert_rows
from tests.samples import get_parquet_mtimes

UNPARTITIONED_TABLE = Table("gold", "plain")
PARTITIONED_TABLE = Table("gold", "by_year", partition_by="ano", sort_by="name")
APPEND_ONLY_TABLE = Table("bronze", "log", appended=True)


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, values, "ano bigint, name string")


def test_missing_table_raises_on_read_and_returns_none_on_find(lake):
    assert lake.find(UNPARTITIONED_TABLE) is None
    with pytest.raises(MissingTableError, match="gold/plain"):
        lake.read(UNPARTITIONED_TABLE)


def test_table_can_be_overwritten_from_its_own_snapshot(spark, tmp_path, rows):
    lake = Lake(spark, (tmp_path / "as-uri").as_uri())
    lake.replace(UNPARTITIONED_TABLE, rows((1, "a")))
    snapshot_df = lake.read(UNPARTITIONED_TABLE)
    lake.replace(UNPARTITIONED_TABLE, snapshot_df.selectExpr("ano + 1 AS ano", "name"))
    assert_rows(lake.read(UNPARTITIONED_TABLE), [(2, "a")])
    assert_rows(snapshot_df, [(1, "a")])


def test_failed_write_leaves_table_unchanged(lake, rows):
    lake.replace(UNPARTITIONED_TABLE, rows((1, "a")))
    with pytest.raises(TABLE_FAILURES):
        lake.replace(
            UNPARTITIONED_TABLE,
            lake.spark.range(8).selectExpr(
                "id AS ano", "if(id = 7, raise_error('lost'), 'b') AS name"
            ),
        )
    assert_rows(lake.read(UNPARTITIONED_TABLE), [(1, "a")])


@pytest.mark.parametrize("partitions", [None, [1]])
@pytest.mark.parametrize("step", ["write_text", "move"])
def test_table_group_publish_is_atomic_when_interrupted(
    lake, rows, monkeypatch, step, partitions
):
    tables = [
        Table("silver", name, partition_by="ano", group="pair")
        for name in ("left", "right")
    ]
    lake.publish(*(lake.stage(table, rows((1, "a"), (2, "b"))) for table in tables))
    staged = [lake.stage(table, rows((1, "new")), partitions) for table in tables]

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(Storage, step, raise_interrupt)
        lake.publish(*staged)
    for table in tables:
        assert_rows(Lake(lake.spark, lake.root).read(table), [(1, "a"), (2, "b")])
    lake.publish(*staged)
    assert_rows(
        lake.read(tables[1]), [(1, "new"), (2, "b")] if partitions else [(1, "new")]
    )


def test_partitioned_write_preserves_schema_sorts_rows_and_allows_empty_input(
    lake, rows
):
    lake.replace(PARTITIONED_TABLE, rows((2024, "b"), (2024, "a")).coalesce(1))
    assert lake.read(PARTITIONED_TABLE).dtypes == [
        ("ano", "bigint"),
        ("name", "string"),
    ]
    (partition_dir,) = lake.folders(PARTITIONED_TABLE)
    assert partition_dir.endswith("/ano=2024")
    assert [row.name for row in lake.spark.read.parquet(partition_dir).collect()] == [
        "a",
        "b",
    ]
    lake.replace(PARTITIONED_TABLE, rows())
    assert_rows(lake.read(PARTITIONED_TABLE), [])


def test_replace_partitions_leaves_other_partitions_unchanged(lake, rows):
    lake.replace(PARTITIONED_TABLE, rows((1, "stays"), (2, "old"), (3, "emptied")))
    (first_year_dir,) = (
        path for path in lake.folders(PARTITIONED_TABLE) if path.endswith("ano=1")
    )
    mtimes = get_parquet_mtimes(first_year_dir)
    lake.replace_partitions(
        PARTITIONED_TABLE, rows((2, "new"), (4, "added")), [2, 3, 4]
    )
    assert_rows(lake.read(PARTITIONED_TABLE), [(1, "stays"), (2, "new"), (4, "added")])
    assert (
        first_year_dir in lake.folders(PARTITIONED_TABLE)
        and mtimes
        and get_parquet_mtimes(first_year_dir) == mtimes
    )


def test_compaction_of_incremental_writes_preserves_read_results(lake, rows):
    table = Table("gold", "newest", fold=latest_by_key("ano"))
    for step in range(10):
        lake.add(table, rows((step % 3, f"step {step}")), step=step)
    reader = Lake(lake.spark, lake.root)
    assert_rows(reader.read(table), [(0, "step 9"), (1, "step 7"), (2, "step 8")])
    assert (
        len(reader.folders(table)),
        reader.progress(table),
        reader.commit_number(table),
    ) == (3, {"step": 9}, 10)


def test_append_once_is_idempotent_and_merges_columns_by_name(lake, rows):
    lake.append_once(APPEND_ONLY_TABLE, rows((1, "a")), "first")
    lake.append_once(APPEND_ONLY_TABLE, rows((1, "again")), "first")
    lake.append_once(
        APPEND_ONLY_TABLE, rows((2, "b")).selectExpr("name", "TRUE AS flag"), "second"
    )
    assert_rows(
        lake.read(APPEND_ONLY_TABLE).select("ano", "name", "flag"),
        [(1, "a", None), (None, "b", True)],
    )


def test_workspace_cleans_up_only_its_own_tables(spark, rows):
    with workspace(spark) as scratch:
        intermediate_df = scratch.store(rows((1, "a")), "step")
        result_df = materialize(intermediate_df, "result")
        (intermediate_dir,) = {
            Path(file.removeprefix("file:")).parent
            for file in intermediate_df.inputFiles()
        }
        assert intermediate_dir.exists()
    assert not intermediate_dir.exists()
    assert_rows(result_df, [(1, "a")])


def _mock_cluster_session(settings: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_path_on_cluster_requires_shared_checkpoint_dir():
    assert Path(
        scratch_path(_mock_cluster_session({"spark.checkpoint.dir": "/shared/"}), "x")
    ).is_relative_to("/shared")
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        scratch_path(_mock_cluster_session({}), "x")
