"""A data lake of Parquet tables stored at `<root>/<layer>/<name>`.

Every write goes to a new `_version` folder of its table, which is never moved, modified or deleted. A small
commit record under `<root>/_commits`, written last, lists the folders that make up the table. Commits are
therefore atomic on both object stores and local disks: if a writer fails, readers see either the old or the new
snapshot in full, and in-flight reads are unaffected. Each table supports only one writer at a time.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from goalmart.errors import JobError, MissingTableError
from goalmart.functions.columns import quoted
from goalmart.operators.frames import create_small_df
from goalmart.scratch import scratch_path
from goalmart.sources.commits import CommitLog
from goalmart.sources.parquet_stream import stream_parquet
from goalmart.sources.storage import Storage

# Sequence number that a table's `fold` uses to determine which of two rows was added later.
INCREMENT_COLUMN = "_increment"

# Number of same-size increments that are compacted into one. Bounds both read and write amplification.
_COMPACTION_THRESHOLD = 8


@dataclass(frozen=True)
class Table:
    """A table's location and physical layout.

    `partition_by` creates one folder per value, and files are sorted by `sort_by`. Tables in the same `group` can be
    published atomically. A table with a declared `schema` can be read and streamed before it has any rows.

    Rows are shuffled by partition column before writing, unless the table has `few_partitions`, such as years. In
    that case the shuffle is skipped and each task writes at most one file per partition.

    An `appended` table adds one folder per batch, can be read as a stream, and allows batches with different
    columns. A table with a `fold` is written in increments; the function merges any of their rows into one per key.
    """

    layer: str
    name: str
    partition_by: str | None = None
    sort_by: str | None = None
    group: str | None = None
    appended: bool = False
    fold: Callable[[DataFrame], DataFrame] | None = None
    schema: str | None = None
    minimum_rows: int = 0
    few_partitions: bool = False

    def __str__(self) -> str:
        return f"{self.layer}/{self.name}"


@dataclass(frozen=True)
class StagedWrite:
    """A completed but unpublished write that covers either the whole table or only the given `partitions`."""

    table: Table
    folders: tuple[str, ...]
    schema: StructType
    partitions: frozenset[str] | None = None


def _generate_version_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"


class Lake:
    """Reads and writes the tables under one root, which may be a local folder or any Hadoop-compatible URI."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._storage = Storage(spark, self.root)
        self._logs: dict[str, CommitLog] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared scratch space."""
        return cls(spark, scratch_path(spark, "lake"))

    def path(self, table: Table) -> str:
        """Return the table's base path, which holds all versions. Use `folders` for the current snapshot."""
        return f"{self.root}/{table}"

    def folders(self, table: Table) -> list[str]:
        """Return the data folders of the current snapshot, for use by external readers."""
        if table.appended:
            return [self.path(table)]
        return [
            f"{self.path(table)}/{folder}"
            for folder in self._entry(table).get("folders", ())
        ]

    def checkpoint(self, table: Table) -> str:
        """Return the checkpoint location of the stream that writes to the table."""
        return f"{self.root}/_checkpoints/{table}"

    def require_checkpoint(self, table: Table) -> None:
        """Raise if the table exists but its checkpoint is missing. Guards streams that would write duplicates."""
        if self.exists(table) and not self._storage.exists(self.checkpoint(table)):
            raise JobError(
                f"the checkpoint of {table} is gone: move the table and its commits aside to rebuild it"
            )

    def exists(self, table: Table) -> bool:
        if table.appended:
            return self._storage.exists(
                self.path(table)
            ) and not self._storage.is_empty(self.path(table))
        return bool(self._entry(table))

    def commit_number(self, table: Table) -> int:
        """Return the latest commit number, which increases whenever any table in the group is published."""
        return self._log(table).latest()[0]

    def progress(self, table: Table) -> dict:
        """Return the progress metadata committed with the table, which records the input processed so far."""
        return self._entry(table).get("progress", {})

    def read(self, table: Table) -> DataFrame:
        """Return a snapshot of the table as of this call. Raises `MissingTableError` if the table does not exist."""
        if not table.appended:
            return self.read_together(table)[0]
        if not self.exists(table):
            raise self._missing(table)
        return self.spark.read.schema(self._appended_schema(table)).parquet(
            self.path(table), recursiveFileLookup=True
        )

    def read_together(self, *tables: Table) -> list[DataFrame]:
        """Like `read`, but return a consistent snapshot of several tables in the same group."""
        record = self._log(*tables).latest()[1]
        snapshots = []
        for table in tables:
            if not (entry := record.get(str(table))):
                raise self._missing(table)
            df = self._scan(
                table, entry["folders"], StructType.fromJson(entry["schema"])
            )
            snapshots.append(
                (
                    table.fold(df) if table.fold and len(entry["folders"]) > 1 else df
                ).drop(INCREMENT_COLUMN)
            )
        return snapshots

    def read_so_far(self, table: Table) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the table has a declared schema and does not exist yet."""
        return (
            self.read(table)
            if self.exists(table) or not table.schema
            else create_small_df(self.spark, [], table.schema)
        )

    def stream(self, table: Table) -> DataFrame:
        """Read an append-only table as a stream. The table must have a declared schema."""
        self._storage.make_folder(self.path(table))
        return stream_parquet(self.spark, self.path(table), table.schema)

    def find(self, table: Table) -> DataFrame | None:
        """Return the published rows, or None if the table does not exist."""
        return self.read(table) if self.exists(table) else None

    def stage(
        self, table: Table, rows: DataFrame, partitions: Iterable[int] | None = None
    ) -> StagedWrite:
        """Write a new version of the table, or of the given partitions, without making it visible to readers."""
        version = f"_version={_generate_version_id()}"
        path = f"{self.path(table)}/{version}"
        partition_col = table.partition_by
        # Rebalancing writes one file per small partition while still splitting large ones across tasks.
        output_df = (
            rows.hint("rebalance", partition_col)
            if partition_col and not table.few_partitions
            else rows
        )
        sort_cols = [name for name in (partition_col, table.sort_by) if name]
        (
            output_df.sortWithinPartitions(*sort_cols) if sort_cols else output_df
        ).write.parquet(path, partitionBy=partition_col)
        folders = (
            [
                f"{version}/{name}"
                for name in self._storage.names_in(path)
                if "=" in name
            ]
            if partition_col
            else [version]
        )
        replaced_partitions = (
            None
            if partitions is None
            else frozenset(f"{partition_col}={value}" for value in partitions)
        )
        return StagedWrite(table, tuple(folders), rows.schema, replaced_partitions)

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        return self._scan(staged.table, staged.folders, staged.schema)

    def publish(self, *staged: StagedWrite, **progress: int | str) -> None:
        """Atomically commit staged writes for tables in the same group, along with the `progress` metadata."""

        def build_entry(write: StagedWrite, previous_entry: Mapping) -> dict:
            previous_folders = (
                () if write.partitions is None else previous_entry.get("folders", ())
            )
            retained = [
                folder
                for folder in previous_folders
                if folder.partition("/")[2] not in write.partitions
            ]
            merged_progress = (
                {} if write.partitions is None else previous_entry.get("progress", {})
            ) | progress
            return {
                "schema": write.schema.jsonValue(),
                "folders": [*retained, *write.folders],
                "progress": merged_progress,
            }

        self._log(*(write.table for write in staged)).commit(
            lambda record: record
            | {
                str(write.table): build_entry(write, record.get(str(write.table), {}))
                for write in staged
            }
        )

    def replace(
        self, table: Table, rows: DataFrame, **progress: int | str
    ) -> DataFrame:
        """Overwrite the table with `rows` and return a DataFrame that reads the written data."""
        staged = self.stage(table, rows)
        self.publish(staged, **progress)
        return self.read_staged(staged)

    def replace_partitions(
        self,
        table: Table,
        rows: DataFrame,
        values: Iterable[int],
        **progress: int | str,
    ) -> None:
        """Overwrite the given partitions with `rows`, leaving all other partitions unchanged."""
        self.publish(self.stage(table, rows, values), **progress)

    def add(self, table: Table, rows: DataFrame, **progress: int | str) -> None:
        """Write `rows` as an increment. The cost depends on the size of the increment, not of the table.

        The latest increments are periodically compacted, so each row is rewritten a logarithmic number of times.
        """
        merge = table.fold or (lambda df: df)
        previous_entry = self._entry(table)
        sizes = [*previous_entry.get("sizes", ()), 1]
        staged = self.stage(
            table,
            merge(rows.withColumn(INCREMENT_COLUMN, F.lit(sum(sizes)).cast("bigint"))),
        )
        folders = [*previous_entry.get("folders", ()), *staged.folders]
        while (
            len(sizes) >= _COMPACTION_THRESHOLD
            and sizes[-_COMPACTION_THRESHOLD] == sizes[-1]
        ):
            compacted = self.stage(
                table,
                merge(
                    self._scan(table, folders[-_COMPACTION_THRESHOLD:], staged.schema)
                ).hint("rebalance"),
            )
            folders[-_COMPACTION_THRESHOLD:], sizes[-_COMPACTION_THRESHOLD:] = (
                compacted.folders,
                [_COMPACTION_THRESHOLD * sizes[-1]],
            )
        merged_progress = previous_entry.get("progress", {}) | progress
        entry = {
            "schema": staged.schema.jsonValue(),
            "folders": folders,
            "sizes": sizes,
            "progress": merged_progress,
        }
        self._log(table).commit(lambda record: record | {str(table): entry})

    def append_once(self, table: Table, rows: DataFrame, batch_name: str) -> bool:
        """Append a batch idempotently. Returns False without evaluating `rows` if `batch_name` already exists."""
        batch_path = f"{self.path(table)}/_batch={batch_name}"
        if self._storage.exists(batch_path):
            return False
        staging_path = (
            f"{self.root}/_staging/{table.layer}.{table.name}.{_generate_version_id()}"
        )
        rows.write.parquet(staging_path)
        current_schema = self._appended_schema(table)
        if new_fields := [
            field for field in rows.schema if field.name not in current_schema.names
        ]:
            merged_schema = StructType([*current_schema, *new_fields]).jsonValue()
            self._log(table).commit(
                lambda record: record | {str(table): {"schema": merged_schema}}
            )
        self._storage.move(staging_path, batch_path)
        return True

    def _appended_schema(self, table: Table) -> StructType:
        """Return the declared schema merged with all batch schemas. Storing it avoids reading every Parquet footer."""
        if entry := self._entry(table):
            return StructType.fromJson(entry["schema"])
        return StructType.fromDDL(table.schema) if table.schema else StructType()

    def _log(self, *tables: Table) -> CommitLog:
        (group,) = {table.group or str(table) for table in tables}
        return self._logs.setdefault(
            group, CommitLog(self._storage, f"{self.root}/_commits/{group}")
        )

    def _entry(self, table: Table) -> dict:
        return self._log(table).latest()[1].get(str(table), {})

    def _scan(
        self, table: Table, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        if not folders:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path(table))
        df = reader.parquet(*(f"{self.path(table)}/{folder}" for folder in folders))
        return df.select(*map(quoted, schema.names))

    def _missing(self, table: Table) -> MissingTableError:
        return MissingTableError(f"table {table} is not in the lake at {self.root}")
