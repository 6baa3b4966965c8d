"""CSV deliveries: many small files, each with its own schema and accepted or rejected as a whole.

The functions take DataFrames with `file_name`, `modified_at` and `body` columns. Each file is parsed
within its own row, so a malformed file cannot affect the others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalmart.functions.columns import first_match, record
from goalmart.functions.csv_text import has_unclosed_quote, split_fields, split_records
from goalmart.functions.parsing import without_marker
from goalmart.operators.cleaning import nullify_markers
from goalmart.operators.frames import repartition_if_needed

ACCEPTED = "ok"
IGNORED = "ignored"


def _parse_csv_files(files_df: DataFrame) -> DataFrame:
    """Add `status` and, for accepted files only, the parsed `header` and data `records`."""
    lines, cells = F.col("_lines"), F.col("_cells")
    header = F.get(cells, 0)
    rejection_rules = {
        IGNORED: ~F.col("file_name").endswith(".csv"),
        "empty": F.size(lines) == 0,
        "unclosed_quote": has_unclosed_quote(F.try_element_at(lines, F.lit(-1))),
        "long_record": F.exists(cells, lambda fields: F.size(fields) > F.size(header)),
    }
    # Rejected files get nulls instead of being filtered out: predicate pushdown would cause the
    # parsing expressions to be evaluated again in the filter.
    is_accepted = F.col("status") == ACCEPTED
    return (
        repartition_if_needed(files_df)
        .withColumn("_lines", split_records(F.col("body")))
        .withColumn("_cells", F.transform(lines, split_fields))
        .withColumn("status", first_match(rejection_rules, otherwise=ACCEPTED))
        .select(
            *files_df.columns,
            "status",
            F.when(is_accepted, header).alias("header"),
            F.when(is_accepted, F.slice(cells, 2, F.size(cells))).alias("records"),
        )
    )


def _place(name: Column) -> Column:
    """Return the zero-based index of the first occurrence of `name` in the header, or -1 if absent."""
    return F.array_position("header", name).cast("int") - 1


def _get_field(place: Column) -> Column:
    """Return the field at index `place`, or null if it is absent or a missing-value marker."""
    return without_marker(F.get("_fields", place))


def judge_deliveries(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add each file's `status` and, if accepted, its counts of records, missing columns and unknown columns."""
    expected = F.lit(list(columns))
    arrays_to_count = {
        "registros": F.col("records"),
        "missing_columns": F.array_except(expected, "header"),
        "unknown_columns": F.array_except("header", expected),
    }
    counts = (
        F.array_size(items).cast("bigint").alias(name)
        for name, items in arrays_to_count.items()
    )
    return _parse_csv_files(files_df).select(*files_df.columns, "status", *counts)


def delivered_records(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per record in the accepted files, with `columns` resolved by header name as strings.

    `record_no` is the 1-based record number within the file, and the `_extra` map holds any other columns.
    """
    expected = F.lit(list(columns))
    unknown = F.array_except("header", expected)
    layout = {
        "_known": F.transform(expected, _place),
        "_unknown": unknown,
        "_others": F.transform(unknown, _place),
    }
    known_indices = F.col("_known")
    records_df = (
        _parse_csv_files(files_df)
        .withColumns(layout)
        .select(
            "file_name",
            "modified_at",
            *layout,
            F.posexplode_outer("records").alias("_index", "_fields"),
        )
        .where("_index IS NOT NULL")
        .select(
            "file_name",
            "modified_at",
            (F.col("_index").cast("bigint") + 1).alias("record_no"),
            *(
                F.get("_fields", known_indices[index]).alias(name)
                for index, name in enumerate(columns)
            ),
            F.map_from_arrays("_unknown", F.transform("_others", _get_field)).alias(
                "_extra"
            ),
        )
    )
    return nullify_markers(records_df, columns)


def unpivot_deliveries(files_df: DataFrame) -> DataFrame:
    """Unpivot the accepted files to one (`file_name`, `coluna`, `valor`) row per cell.

    A header-only file yields one null per column, so that its columns still appear in the output.
    """
    layout = F.transform(
        F.array_distinct("header"),
        lambda name: record(coluna=name, _place=_place(name)),
    )
    return (
        _parse_csv_files(files_df)
        .withColumn("_layout", layout)
        .select("file_name", "_layout", F.explode_outer("records").alias("_fields"))
        .select("file_name", "_fields", F.inline_outer("_layout"))
        .where("coluna IS NOT NULL")
        .select("file_name", "coluna", _get_field(F.col("_place")).alias("valor"))
    )
