"""Parallel record reader for multiline CSV files of any size.

Spark reads a multiline CSV file in a single task, because a task starting mid-file cannot tell whether it is inside
a quoted field. However, each line's quote state transition can be computed independently for both starting states.
The first pass aggregates these transitions per file split to resolve the state at every split boundary. The second
pass assembles lines into records within each partition, and shuffles only fragments of records that span splits.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from goalmart.errors import JobError
from goalmart.functions.csv_text import has_unclosed_quote

_FRAGMENT_SCHEMA = (
    "text binary, is_header boolean, is_unended boolean, opened_in bigint, place int"
)
_BYTE_ORDER_MARK_BYTES = 3


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` with its split metadata and quote state transition.

    `opens` and `stays_open` flag whether the line ends inside quotes when it starts outside or inside, respectively.
    """
    line = F.col("value")
    file = F.col("_metadata.file_path")
    start = F.col("_metadata.file_block_start")
    return spark.read.text(path, lineSep="\n").select(
        line.alias("line"),
        (line.contains('"') & has_unclosed_quote(line)).alias("opens"),
        (~line.contains('"') | has_unclosed_quote(F.concat(F.lit('"'), line))).alias(
            "stays_open"
        ),
        F.xxhash64(file, start).alias("split"),
        file.alias("file"),
        start.alias("start"),
        F.col("_metadata.file_block_length").alias("length"),
        F.col("_metadata.file_size").alias("file_size"),
    )


def _collect_split_summaries(lines_df: DataFrame) -> list[Row]:
    """Collect one summary row per split, in order. The driver already holds as much metadata to schedule the scan."""
    transition = F.when(
        F.col("opens") | ~F.col("stays_open"), F.struct("place", "opens", "stays_open")
    )
    summary_df = (
        lines_df.withColumn("place", F.monotonically_increasing_id())
        .groupBy("file", "start", "split", "length", "file_size")
        .agg(
            F.sort_array(F.collect_list(transition)).alias("turns"),
            F.bool_and("stays_open").alias("never_closes"),
            F.bool_or(~F.col("line").isin("", "\r")).alias("has_text"),
            F.sum(F.octet_length("line") + 1).alias("ended_bytes"),
        )
    )
    end_states = {
        name: F.aggregate(
            "turns",
            F.lit(in_quotes),
            lambda state, x: F.when(state, x.stays_open).otherwise(x.opens),
        )
        for name, in_quotes in (("opens", False), ("stays_open", True))
    }
    return sorted(summary_df.withColumns(end_states).drop("turns").collect())


@dataclass
class _SplitBoundaries:
    """Split boundary metadata that a task cannot derive from its own splits."""

    with_header: set[int] = field(default_factory=set)
    unended: set[int] = field(
        default_factory=set
    )  # final splits of files with no trailing newline
    inside: dict[int, tuple[int, int]] = field(
        default_factory=dict
    )  # split -> (record's start split, fragment index)
    crossed_files: set[str] = field(default_factory=set)
    split_bytes: int = 1

    def add_file(self, file: str, splits: list[Row]) -> None:
        start_split = None
        for index, split in enumerate(splits, 1):
            if start_split is None:
                start_split = split.split if split.opens else None
                continue
            self.inside[split.split] = start_split, index
            self.crossed_files.add(file)
            if not split.never_closes:
                start_split = split.split if split.stays_open else None
        if start_split is not None:
            raise JobError(f"{file} ends within an unclosed quote")
        self.with_header.add(
            next((split.split for split in splits if split.has_text), splits[-1].split)
        )
        if splits[0].file_size - sum(split.ended_bytes for split in splits) + 1 in (
            0,
            _BYTE_ORDER_MARK_BYTES,
        ):
            self.unended.add(splits[-1].split)
        self.split_bytes = max(self.split_bytes, splits[0].length)

    def assemble(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assemble a task's lines into records. Records spanning splits yield fragments keyed by `opened_in`."""
        for split_id, slices in groupby(
            _slice_batches_by_split(batches), itemgetter(0)
        ):
            yield from self._assemble_split(split_id, map(itemgetter(1), slices))

    def _assemble_split(
        self, split_id: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        continuation = self.inside.get(split_id)
        needs_header = split_id in self.with_header
        in_quotes, buffer = continuation is not None, []
        for batch, next_batch in pairwise(chain(batches, [None])):
            states = _ends_inside_quotes(batch, in_quotes)
            in_quotes = states[-1]
            is_last = next_batch is None
            states[-1] &= not is_last
            ends = np.flatnonzero(~states) + sum(map(len, buffer)) + 1
            buffer.append(batch["line"])
            if not len(ends):
                continue
            lines = pa.concat_arrays(buffer)
            buffer = [lines[ends[-1] :]]
            texts = pc.binary_join(
                pa.ListArray.from_arrays(np.append(0, ends), lines),
                pa.scalar(b"\n", lines.type),
            )
            is_header, is_unterminated, is_fragment = np.zeros((3, len(texts)), bool)
            start_split = np.full(len(texts), split_id)
            fragment_index = np.zeros(len(texts), np.int32)
            is_fragment[-1], is_unterminated[-1] = (
                is_last and in_quotes,
                is_last and split_id in self.unended,
            )
            if continuation:
                is_fragment[0], (start_split[0], fragment_index[0]), continuation = (
                    True,
                    continuation,
                    None,
                )
            if needs_header:
                is_blank = (
                    pc.is_in(texts, pa.array([b"", b"\r"], lines.type)).to_numpy(False)
                    & ~is_unterminated
                )
                is_header[np.flatnonzero(~is_blank)[:1]], needs_header = (
                    True,
                    is_blank.all(),
                )
            columns = [
                texts,
                is_header,
                is_unterminated,
                pa.array(start_split, mask=~is_fragment),
                fragment_index,
            ]
            yield pa.record_batch(
                columns, ["text", "is_header", "is_unended", "opened_in", "place"]
            )


def _slice_batches_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in filter(len, batches):
        split_ids = batch["split"].to_numpy()
        for start, end in pairwise(
            [0, *np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1, len(split_ids)]
        ):
            yield int(split_ids[start]), batch[start:end]


def _ends_inside_quotes(lines: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return the quote state after each line.

    A line sets, toggles or preserves the state, so only the toggles since it was last set matter.
    """
    opens, stays_open = (
        np.append(starts_in_quotes, lines[name].to_numpy(False))
        for name in ("opens", "stays_open")
    )
    last_set = np.maximum.accumulate(np.arange(len(opens)) * (opens == stays_open))
    toggles = np.cumsum(opens & ~stays_open)
    return (opens[last_set] ^ ((toggles - toggles[last_set]) % 2 == 1))[1:]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per `record`, without its line ending, plus an `is_header` flag. Empty lines are dropped.

    Raises `JobError` eagerly if a file ends inside a quoted field, which would otherwise absorb all later records.
    """
    lines_df = read_lines(spark, path)
    boundaries = _SplitBoundaries()
    for file, splits in groupby(_collect_split_summaries(lines_df), itemgetter("file")):
        boundaries.add_file(file, list(splits))
    is_same_split = (F.col("start") % boundaries.split_bytes == 0) & (
        F.col("length") <= boundaries.split_bytes
    )
    lines_df = lines_df.where(
        F.assert_true(
            is_same_split, f"{path} was split in another way when read again"
        ).isNull()
    )

    def assemble_lines(df: DataFrame) -> DataFrame:
        input_df = df.select(
            F.col("line").cast("binary"), "opens", "stays_open", "split"
        )
        return input_df.mapInArrow(boundaries.assemble, _FRAGMENT_SCHEMA).withColumn(
            "text", F.col("text").cast("string")
        )

    records_df = (
        assemble_lines(lines_df).where("opened_in IS NULL").drop("opened_in", "place")
    )
    if boundaries.crossed_files:
        fragments_df = assemble_lines(
            lines_df.where(F.col("file").isin(boundaries.crossed_files))
        ).where("opened_in IS NOT NULL")
        merged_text = F.array_join(
            F.sort_array(F.collect_list(F.struct("place", "text"))).text, "\n"
        )
        merged_df = fragments_df.groupBy("opened_in").agg(
            merged_text, F.bool_or("is_header"), F.bool_or("is_unended")
        )
        records_df = records_df.union(merged_df.drop("opened_in"))
    text = F.col("text")
    record = F.when(
        text.endswith("\r") & ~F.col("is_unended"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return records_df.select(record.alias("record"), "is_header").where("record != ''")
