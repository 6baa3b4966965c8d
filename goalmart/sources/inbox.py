"""Inboxes of small files, exposed as rows of `file_name`, `modified_at` and `body`.

An inbox is either a folder or a Parquet table into which files have been packed. Each list or move
operation costs one storage call, so producers with a high file volume should pack their files.
"""

import posixpath
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmart.operators.frames import create_small_df
from goalmart.sources.parquet_stream import stream_parquet
from goalmart.sources.storage import ListedFile, Storage

FILE_SCHEMA = "file_name string, modified_at timestamp, body string"
PROCESSED_FOLDER = "streaming_processed"

_CLAIM, _RESENT = "claim-", "resent-"


class Inbox(Protocol):
    def files(self, suffix: str = "") -> DataFrame:
        """Return the files currently in the inbox whose names end in `suffix`."""

    def stream(self, suffix: str) -> DataFrame:
        """Return a stream that triggers a micro-batch for `batches` whenever matching files may have arrived."""

    def batches(
        self, micro_batch_df: DataFrame, batch_name: str, suffix: str
    ) -> Iterator[tuple[DataFrame, str]]:
        """Yield new files in batches whose names are stable across retries after a crash.

        Requesting the next batch acknowledges that the previous one has been durably stored.
        """

    def counts(self, archive_df: DataFrame, suffix: str) -> tuple[int, int]:
        """Return the pending and processed counts of matching files. `archive_df` is the table of consumed files."""


class PackedInbox:
    """A read-only inbox backed by a Parquet table with one row per file. The archive tracks consumed files."""

    def __init__(
        self, spark: SparkSession, path: str, packs_per_batch: int | None = None
    ):
        self.spark = spark
        self.path = str(path)
        self.packs_per_batch = packs_per_batch

    def files(self, suffix: str = "") -> DataFrame:
        files_df = self.spark.read.schema(FILE_SCHEMA).parquet(self.path)
        return files_df.where(files_df.file_name.endswith(suffix))

    def stream(self, suffix: str) -> DataFrame:
        files_df = stream_parquet(
            self.spark, self.path, FILE_SCHEMA, self.packs_per_batch
        )
        return files_df.where(files_df.file_name.endswith(suffix))

    def batches(
        self, micro_batch_df: DataFrame, batch_name: str, suffix: str
    ) -> Iterator[tuple[DataFrame, str]]:
        yield micro_batch_df, batch_name

    def counts(self, archive_df: DataFrame, suffix: str) -> tuple[int, int]:
        processed_df = archive_df.where(archive_df.file_name.endswith(suffix))
        return (
            self.files(suffix).join(processed_df, "file_name", "left_anti").count(),
            processed_df.count(),
        )


def _to_file_rows(text_df: DataFrame) -> DataFrame:
    # Spark percent-encodes the file name but leaves `+` unescaped, which URL decoding would turn into a space.
    return text_df.select(
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("body"),
    )


def _is_unreadable_by_spark(file: ListedFile) -> bool:
    """Spark's readers skip names starting with `_` or `.`, fail on a colon, and return no row for an empty file."""
    return file.name.startswith(("_", ".")) or ":" in file.name or file.size == 0


def _move_concurrently(names: Iterable[str], move: Callable[[str], None]) -> None:
    # Moves are I/O-bound, so run them in a thread pool.
    with ThreadPoolExecutor() as pool:
        list(pool.map(move, names))


class FolderInbox:
    """An inbox backed by a folder. Consumed files are moved to `processed`, a sibling folder by default.

    Producers should write with a different suffix, such as `.tmp`, and rename the file once it is complete. Files
    are selected by suffix alone, regardless of their age, their size or the rest of their name.

    Spark's file source would list the whole folder for every batch and permanently skip some files. Instead, one
    paginated listing per poll feeds successive batches. A batch *claims* its files by moving them to a subfolder
    named after the batch. That subfolder is the only state needed for recovery.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        processed: str | None = None,
        files_per_batch: int = 10_000,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.processed = str(
            processed
            or posixpath.join(posixpath.dirname(self.folder), PROCESSED_FOLDER)
        ).rstrip("/")
        self.files_per_batch = files_per_batch
        self._claims = f"{self.folder}/_claimed"
        self._storage = Storage(spark, self.folder)

    def files(self, suffix: str = "") -> DataFrame:
        return self._files_in(self.folder, suffix)

    def stream(self, suffix: str) -> DataFrame:
        self._storage.make_folder(self.folder)
        return (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )

    def batches(
        self, micro_batch_df: DataFrame, batch_name: str, suffix: str
    ) -> Iterator[tuple[DataFrame, str]]:
        pending_names = (
            file.name for file in self._storage.files_in(self.folder, suffix)
        )
        claim_folder = self._current_claim()
        while True:
            if claim_folder and (
                claimed_names := [
                    file.name for file in self._storage.files_in(claim_folder)
                ]
            ):
                yield self._files_in(claim_folder), posixpath.basename(claim_folder)
                _move_concurrently(
                    (f"{claim_folder}/{name}" for name in claimed_names),
                    self._move_to_processed,
                )
            if not (names := list(islice(pending_names, self.files_per_batch))):
                return
            claim_folder = self._claim(names, claim_folder)

    def counts(self, archive_df: DataFrame, suffix: str) -> tuple[int, int]:
        resent = (
            self._storage.names_in(self.processed, f"{_RESENT}*")
            if self._storage.exists(self.processed)
            else []
        )
        pending = filter(None, (self.folder, self._current_claim()))
        processed = [
            self.processed,
            *(
                f"{self.processed}/{name}"
                for name in resent
                if not name.endswith(suffix)
            ),
        ]
        return self._count(pending, suffix), self._count(processed, suffix)

    def _count(self, folders: Iterable[str], suffix: str) -> int:
        return sum(self._storage.count_in(folder, f"*{suffix}") for folder in folders)

    def _current_claim(self) -> str | None:
        names = (
            self._storage.names_in(self._claims, f"{_CLAIM}*")
            if self._storage.exists(self._claims)
            else []
        )
        return f"{self._claims}/{names[0]}" if names else None

    def _claim(self, names: list[str], previous_folder: str | None) -> str:
        """Move the files to a new claim folder, renaming and reusing the empty `previous_folder` if it exists."""
        claim_folder = f"{self._claims}/{_CLAIM}{uuid4().hex}"
        if previous_folder and self._storage.exists(previous_folder):
            self._storage.move(previous_folder, claim_folder)
        _move_concurrently(
            names,
            lambda name: self._storage.move(
                f"{self.folder}/{name}", f"{claim_folder}/{name}"
            ),
        )
        return claim_folder

    def _move_to_processed(self, path: str) -> None:
        name = posixpath.basename(path)
        destination = f"{self.processed}/{name}"
        if self._storage.exists(destination):
            destination = f"{self.processed}/{_RESENT}{uuid4().hex}/{name}"
        self._storage.move(path, destination)

    def _files_in(self, folder: str, suffix: str = "") -> DataFrame:
        """Read the files on executors, falling back to the driver for the few that Spark cannot read."""
        fallback_rows = (
            (
                file.name,
                file.modified_at,
                self._storage.read_text(f"{folder}/{file.name}"),
            )
            for file in self._storage.files_in(folder, suffix)
            if _is_unreadable_by_spark(file)
        )
        fallback_df = create_small_df(self.spark, fallback_rows, FILE_SCHEMA)
        if not self._storage.exists(folder):
            return fallback_df
        text_df = self.spark.read.text(
            folder, wholetext=True, pathGlobFilter=f"[^_.]*{suffix}"
        )
        return _to_file_rows(
            text_df.where(~F.col("_metadata.file_path").rlike(":[^/]*$"))
        ).unionByName(fallback_df)
