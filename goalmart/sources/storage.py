"""Hadoop file system operations that Spark's readers and writers do not provide."""

import os
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from goalmart.errors import JobError


def get_file_stats(spark: SparkSession, *paths: str) -> Row:
    """Return the total `size_bytes` and the latest `written_micros` of the files under `paths`.

    Marker and checksum files are excluded. Only listing metadata is used; no file is opened.
    """
    listing_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return listing_df.agg(
        F.zeroifnull(F.sum("length")).alias("size_bytes"),
        F.unix_micros(F.max("modificationTime")).alias("written_micros"),
    ).first()


class ListedFile(NamedTuple):
    name: str
    status: JavaObject

    @property
    def size(self) -> int:
        return self.status.getLen()

    @property
    def modified_at(self) -> datetime:
        return datetime.fromtimestamp(self.status.getModificationTime() / 1000, UTC)


class Storage:
    """Wraps the Hadoop file system for `location`, using the session's credentials and configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._is_local = self._files.getScheme() == "file"

    def _files_for(self, path: str) -> JavaObject:
        """Use the raw file system for local file names with a colon, as Hadoop cannot build their checksum path."""
        return (
            self._files.getRawFileSystem()
            if self._is_local and ":" in path.rpartition("/")[2]
            else self._files
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_empty(self, folder: str) -> bool:
        return not self._files.listStatusIterator(self._path(folder)).hasNext()

    def _matching(self, folder: str, pattern: str) -> JavaObject:
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        return self._files.listStatus(self._path(folder), glob_filter)

    def names_in(self, folder: str, pattern: str = "*") -> list[str]:
        return [entry.getPath().getName() for entry in self._matching(folder, pattern)]

    def count_in(self, folder: str, pattern: str) -> int:
        """Count the entries matching `pattern` without iterating in Python. Returns 0 if the folder is missing."""
        if not self.exists(folder):
            return 0
        self._require_readable_names(folder)
        return len(self._matching(folder, pattern))

    def files_in(self, folder: str, suffix: str = "") -> Iterator[ListedFile]:
        """Yield the files whose names end in `suffix`, if the folder exists. Listing pages are fetched lazily."""
        if not self.exists(folder):
            return
        self._require_readable_names(folder)
        entries = self._files.listStatusIterator(self._path(folder))
        while entries.hasNext():
            entry = entries.next()
            if (name := entry.getPath().getName()).endswith(suffix) and entry.isFile():
                yield ListedFile(name, entry)

    def _require_readable_names(self, folder: str) -> None:
        """Raise if a local folder has non-ASCII names that the JVM cannot decode. Hadoop would silently skip them."""
        if (
            not self._is_local
            or self._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"
        ):
            return
        if not all(map(str.isascii, os.listdir(self._path(folder).toUri().getPath()))):
            raise JobError(
                f"{folder} has accented file names: start Spark in a UTF-8 locale (LC_ALL=C.UTF-8)"
            )

    def make_folder(self, folder: str) -> None:
        self._files.mkdirs(self._path(folder))

    def move(self, source: str, destination: str) -> None:
        """Rename a file or folder. Never overwrites an existing destination."""
        fs = self._files_for(source)
        target = self._path(destination)
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(self._path(source), target):
            raise JobError(f"cannot move {source} to {destination}")

    def write_text(self, path: str, text: str) -> None:
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._files_for(path).open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode(errors="replace")
        finally:
            stream.close()
