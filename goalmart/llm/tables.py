"""Helpers for joining results to documents with minimal shuffling of document text."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from goalmart.functions.columns import total
from goalmart.operators.joins import NO_HOT_KEYS, salted_join, find_hot_keys
from goalmart.scratch import Workspace, materialize

BROADCAST_THRESHOLD_KEY = "spark.goalmart.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20
# Per-row hash table overhead, excluding the row's values.
_ROW_BYTES = 64


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = "_" + name
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing existing columns with the same names."""
    temp_name = unique_column_name(rows, "_result")
    with_struct = rows.withColumn(temp_name, struct_col)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def temp_column_names(rows: DataFrame) -> list[str]:
    """Return temporary names for the input columns that do not collide with any operator's columns."""
    return [f"_column_{i}" for i in range(len(rows.columns))]


def apply_row_selector(
    docs: DataFrame,
    input_cols: Sequence[str],
    selector: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `selector` to filter or repeat documents based on `input_cols`, returning only the original columns."""
    temp_names = temp_column_names(docs)
    return (
        selector(docs.select("*", *input_cols).toDF(*temp_names, *input_cols))
        .select(*temp_names)
        .toDF(*docs.columns)
    )


class LookupTable:
    """A materialized lookup table with `keys` as its join keys.

    The table is broadcast only if its measured size is within `spark.goalmart.broadcastBytes`. Otherwise both
    sides are shuffled, and hot keys are salted to handle skew.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        label: str,
        scratch: Workspace | None = None,
    ):
        observation = Observation()
        size_bytes = total(F.octet_length(F.to_json(F.struct(*rows.columns))))
        observed = rows.observe(
            observation, F.count("*").alias("count"), size_bytes.alias("size")
        )
        broadcast_threshold = int(
            rows.sparkSession.conf.get(
                BROADCAST_THRESHOLD_KEY, str(_DEFAULT_BROADCAST_BYTES)
            )
        )
        self.keys = list(keys)
        self.rows = (
            scratch.store(observed, label) if scratch else materialize(observed, label)
        )
        self.count: int = observation.get["count"]
        self.is_small: bool = (
            observation.get["size"] + self.count * _ROW_BYTES <= broadcast_threshold
        )

    def join(
        self, rows: DataFrame, how: str = "inner", may_be_skewed: bool = True
    ) -> DataFrame:
        """Join `rows`, which must contain the key columns, to this table with an `inner` or `left` join."""
        if self.is_small:
            return rows.join(F.broadcast(self.rows), self.keys, how)
        hot_keys = find_hot_keys(rows, self.keys) if may_be_skewed else NO_HOT_KEYS
        # Use a shuffle hash join with the narrow table as the build side to avoid sorting document text.
        return salted_join(
            rows, self.rows.hint("shuffle_hash"), self.keys, how, left_hot=hot_keys
        )

    def attach(
        self,
        docs: DataFrame,
        keys: Sequence[Column],
        may_be_skewed: bool = True,
        **new_cols: Column,
    ) -> DataFrame:
        """Left join on `keys` and add columns computed from the lookup row, whose values are null if unmatched.

        The documents may have any column names; those also named in `new_cols` are replaced.
        """
        temp_names = temp_column_names(docs)
        keyed = docs.select("*", *keys).toDF(*temp_names, *self.keys)
        joined = self.join(keyed, "left", may_be_skewed)
        name_pairs = zip(temp_names, docs.columns, strict=True)
        passthrough_cols = {
            temp_name: name
            for temp_name, name in name_pairs
            if name.lower() not in new_cols
        }
        return joined.select(*passthrough_cols, *new_cols.values()).toDF(
            *passthrough_cols.values(), *new_cols
        )
