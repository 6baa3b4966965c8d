"""UTF-8 CSV sources with a header row. A source is a single file or a directory of files with the same header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmart.errors import JobError
from goalmart.functions.csv_text import split_fields
from goalmart.functions.parsing import MISSING_MARKERS
from goalmart.operators.cleaning import nullify_markers
from goalmart.operators.frames import filter_after, with_costly_columns
from goalmart.sources.csv_lines import read_records

_CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _with_assertion(df: DataFrame, condition: Column, message: str) -> DataFrame:
    """Add a row-level assertion that fails the scan at the first record violating the condition."""
    return df.where(
        F.assert_true(condition, F.concat_ws(" ", F.lit(message), "record")).isNull()
    )


def read_csv(
    spark: SparkSession, path: str, *, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Read all columns as strings, converting the missing-value `markers` to null. Supports multiline fields.

    Files of any size are read in parallel and parsed with `functions.csv_text`, the same as deliveries. Duplicate
    header names resolve to the first occurrence, and short records are padded with nulls. An unclosed quote or a
    record with more fields than the header fails the read, to prevent silent data loss.
    """
    fields = F.col("fields")
    is_header = F.col("is_header")
    df = with_costly_columns(
        read_records(spark, path), fields=split_fields(F.col("record"))
    )
    if not (header := df.where(is_header).select(fields).first()):
        raise JobError(f"{path} has no header")
    df = _with_assertion(
        df, ~is_header | (fields == F.lit(header.fields)), "a file has another header:"
    )
    df = _with_assertion(
        df,
        F.size(fields) <= len(header.fields),
        "a record has more fields than the header:",
    )
    names = [name or f"_c{index}" for index, name in enumerate(header.fields)]
    columns = {name: F.get(fields, names.index(name)).alias(name) for name in names}
    return nullify_markers(
        filter_after(df, ~is_header).select(*columns.values()), columns, markers
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write the DataFrame to a new directory of uncompressed CSV files compatible with `read_csv`."""
    df.write.options(**_CSV_WRITE_OPTIONS).csv(path)
