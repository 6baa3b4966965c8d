"""Cast, validate and deduplicate raw Bronze rows.

*Typed rows* have their numeric columns parsed, with null for unparseable values. *Keyed rows* are the typed
rows with a non-null entity and year. *Clean rows* are the deduplicated keyed rows.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalmart.functions.columns import any_null, column, cached_column_expr, sum_of
from goalmart.functions.parsing import (
    MISSING_MARKERS,
    number,
    whole_number,
    without_marker,
)
from goalmart.literacy import Source
from goalmart.operators.joins import salted_join, hot_keys_from_counts
from goalmart.operators.lineage import drop_lineage
from goalmart.scratch import materialize

NULL_KEY = "null_key"
DUPLICATE = "duplicate"


def nullify_markers(
    text: DataFrame, columns: Iterable[str], markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Replace values in `columns` that exactly match a missing-value marker with null."""
    return text.withColumns(
        {
            name: cached_column_expr(without_marker, name, tuple(markers))
            for name in columns
        }
    )


def cast_expressions(columns: Iterable[str], source: Source) -> dict[str, Column]:
    """Return a cast expression for each of the `columns` that the source declares as numeric."""
    parsers = dict.fromkeys(source.numbers, number) | dict.fromkeys(
        source.whole_numbers, whole_number
    )
    return {
        name: cached_column_expr(parsers[name], name)
        for name in columns
        if name in parsers
    }


def _is_fraction(text: Column) -> Column:
    return whole_number(text).isNull() & number(text).isNotNull()


def fraction_count(columns: Iterable[str], source: Source) -> Column:
    """Count the fractional values in each row's integer columns."""
    return sum_of(
        cached_column_expr(_is_fraction, name).cast("int")
        for name in columns
        if name in source.whole_numbers
    )


def typed_rows(bronze_df: DataFrame, source: Source) -> DataFrame:
    """Drop lineage and cast numeric columns. Missing columns are skipped; undeclared ones pass through."""
    return drop_lineage(bronze_df).withColumns(
        cast_expressions(bronze_df.columns, source)
    )


def cast_and_drop_null_keys(bronze_df: DataFrame, source: Source) -> DataFrame:
    """Return typed rows with a complete key. Needs no shuffle and suffices when duplicates do not matter."""
    return typed_rows(bronze_df, source).where(~any_null(source.key))


def clean_rows(bronze_df: DataFrame, source: Source) -> DataFrame:
    """Return the deduplicated keyed rows. Distinct rows that share a key are all kept."""
    return cast_and_drop_null_keys(bronze_df, source).distinct()


def count_row_copies(bronze_df: DataFrame, source: Source) -> DataFrame:
    """Return each distinct typed row with its count in `_copies`, materialized so Bronze is cast only once."""
    typed_df = typed_rows(bronze_df, source)
    return materialize(
        typed_df.groupBy(*map(column, typed_df.columns)).agg(
            F.count("*").alias("_copies")
        ),
        "typed-rows",
    )


def clean_rows_from_counts(counts_df: DataFrame, source: Source) -> DataFrame:
    """Derive the clean rows from the output of `count_row_copies`."""
    return counts_df.where(~any_null(source.key)).drop("_copies")


def _rejection_candidates(
    text: DataFrame, counts_df: DataFrame, source: Source
) -> DataFrame:
    """Return rows matching a null-key or duplicate row on the key, integer columns and first two measures.

    This is a usually small superset of the rejected rows. The hashes are materialized so that Spark
    knows their size and broadcasts them only if they are small enough.
    """
    hash_cols = [
        name
        for name in text.columns
        if name in (*source.key, *source.whole_numbers, *source.numbers[:2])
    ]
    typed_exprs = {name: column(name) for name in hash_cols} | cast_expressions(
        hash_cols, source
    )
    invalid_df = counts_df.where((F.col("_copies") > 1) | any_null(source.key))
    hash_counts = invalid_df.groupBy(
        F.xxhash64(*map(column, hash_cols)).alias("_hash")
    ).agg(F.sum("_copies").alias("size"))
    candidates = materialize(hash_counts, "suspects")
    hashed_df = text.withColumn("_hash", F.xxhash64(*typed_exprs.values()))
    hot_keys = hot_keys_from_counts(candidates, ["_hash"], "size")
    return salted_join(
        hashed_df, candidates.select("_hash"), ["_hash"], "inner", left_hot=hot_keys
    ).drop("_hash")


def rejected_rows(
    bronze_df: DataFrame, source: Source, counts_df: DataFrame | None = None
) -> DataFrame:
    """Return the rows dropped by `clean_rows`, with the `reason`, `original` values and number of `copies`.

    Exact duplicates are aggregated first, so the window sees only the distinct raw variants of each
    typed row. The variant that sorts first counts as kept, making the result independent of input order.
    """
    raw_df = drop_lineage(bronze_df)
    data_cols = [column(name) for name in raw_df.columns]
    counts_df = count_row_copies(bronze_df, source) if counts_df is None else counts_df
    variants = (
        _rejection_candidates(raw_df, counts_df, source)
        .groupBy(*data_cols)
        .agg(F.count("*").alias("_copies"))
    )
    typed_df = variants.withColumns(
        {"_original": F.struct(*data_cols), **cast_expressions(raw_df.columns, source)}
    )
    has_null_key = any_null(source.key)
    # Null-key rows are often identical after casting and are never kept, so each gets its own window partition.
    dedup_window = Window.partitionBy(
        *data_cols, F.when(has_null_key, F.xxhash64("_original"))
    ).orderBy("_original")
    is_kept = ~has_null_key & (F.row_number().over(dedup_window) == 1)
    return typed_df.select(
        F.when(has_null_key, NULL_KEY).otherwise(DUPLICATE).alias("reason"),
        F.col("_original").alias("original"),
        (F.col("_copies") - is_kept.cast("int")).alias("copies"),
    ).where("copies > 0")
