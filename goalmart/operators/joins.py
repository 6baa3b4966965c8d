"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmart.functions.columns import any_null, column, record
from goalmart.operators.frames import union_all
from goalmart.operators.ordered import previous_value, scan, range_partition
from goalmart.operators.sketches import approx_frequent_items
from goalmart.session import get_parallelism

# Salt buckets are hashed to tasks, so keep each well below a task's share of the rows, but never tiny.
_SALT_BUCKETS_PER_TASK = 4
_MIN_SALT_BUCKET_ROWS = 1000

# Any key beyond this limit holds under 0.25% of the rows and is joined without salting.
_MAX_HOT_KEYS = 400


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*map(column, keys))


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, as a mapping from key hash to number of salt buckets."""

    pieces: Mapping[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def pieces_of(self, keys: Sequence[str]) -> Column:
        """Return the number of salt buckets for the row's key, which is 1 unless the key is hot."""
        bucket_counts = F.create_map(
            *(F.lit(part) for entry in self.pieces.items() for part in entry)
        )
        return F.ifnull(F.try_element_at(bucket_counts, _key_hash(keys)), F.lit(1))


NO_HOT_KEYS = HotKeys()


def _plan_salt_buckets(
    spark: SparkSession, top_keys: Iterable[tuple[int, int, int]]
) -> HotKeys:
    """Select hot keys and their bucket counts from (key hash, key row count, total row count) tuples."""
    max_buckets = _SALT_BUCKETS_PER_TASK * get_parallelism(spark)
    bucket_counts = {
        key: size // max(total // max_buckets, _MIN_SALT_BUCKET_ROWS)
        for key, size, total in top_keys
    }
    return HotKeys({key: count for key, count in bucket_counts.items() if count > 1})


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the keys that hold at least half the average number of rows per task.

    Scans the key columns once into a fixed-size frequent-items sketch, without shuffling any rows.
    """
    return _plan_salt_buckets(
        rows.sparkSession,
        approx_frequent_items(rows, _key_hash(keys), _MAX_HOT_KEYS).collect(),
    )


def hot_keys_from_counts(
    counts_df: DataFrame, keys: Sequence[str], count_col: str
) -> HotKeys:
    """Find hot keys like `find_hot_keys`, given one row per key with its row count in `count_col`."""
    top_keys = (
        counts_df.select(_key_hash(keys), count_col)
        .orderBy(F.desc(count_col))
        .take(_MAX_HOT_KEYS)
    )
    total = sum(size for _, size in top_keys)
    return _plan_salt_buckets(
        counts_df.sparkSession, [(key, size, total) for key, size in top_keys]
    )


def _salt_join_inputs(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Spread each hot key's `skewed_df` rows over its salt buckets and replicate its `other_df` rows to each."""
    num_buckets = hot_keys.pieces_of(keys)
    hashable_cols = [
        name
        for name, dtype in skewed_df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    # The partition ID separates duplicate rows. Unlike a random salt, it is stable across task retries.
    row_hash = F.xxhash64(*map(column, hashable_cols), F.spark_partition_id())
    return (
        skewed_df.withColumn(
            salt_col,
            F.when(
                num_buckets > 1, F.pmod(row_hash, num_buckets).cast("int")
            ).otherwise(0),
        ),
        other_df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))),
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    left_hot: HotKeys = NO_HOT_KEYS,
    right_hot: HotKeys = NO_HOT_KEYS,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Perform a `left` or `inner` join, salting the hot keys of either side to spread them across tasks.

    Without hot keys this is a plain join. Non-key columns present on both sides get the `suffixes`.
    Every key in `right_hot` must occur in `right`, which holds if `find_hot_keys` found it there.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a {how} join cannot be salted")
    overlapping_cols = [
        name for name in left.columns if name in right.columns and name not in keys
    ]
    if overlapping_cols:
        left = left.withColumnsRenamed(
            {name: name + suffixes[0] for name in overlapping_cols}
        )
        right = right.withColumnsRenamed(
            {name: name + suffixes[1] for name in overlapping_cols}
        )
    salt_cols = []
    if left_hot:
        salt_cols.append("_left_salt")
        left, right = _salt_join_inputs(left, right, keys, left_hot, salt_cols[-1])
    if right_hot:
        salt_cols.append("_right_salt")
        right, left = _salt_join_inputs(
            right.withColumn("_is_matched", F.lit(True)),
            left,
            keys,
            right_hot,
            salt_cols[-1],
        )
    joined_df = left.join(right, [*keys, *salt_cols], how)
    if right_hot:
        # A replicated left row may land in an empty salt bucket, which does not make the row unmatched.
        is_unmatched = (F.col("_right_salt") == 0) & (
            (right_hot.pieces_of(keys) == 1) | any_null(keys)
        )
        joined_df = joined_df.where(F.isnotnull("_is_matched") | is_unmatched)
    return joined_df.drop(*salt_cols, "_is_matched")


def null_safe_anti_join(
    rows: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Return the rows with no null-safe key match in `other_df`. `hot_keys` are the hot keys of `rows`."""
    other_df = other_df.select(*map(column, keys))
    join_cols = list(keys)
    if hot_keys:
        join_cols.append("_salt")
        rows, other_df = _salt_join_inputs(rows, other_df, keys, hot_keys, "_salt")
    join_key = F.struct(*map(column, join_cols))
    return rows.join(
        other_df.select(join_key.alias("_taken")),
        join_key == F.col("_taken"),
        "left_anti",
    ).drop("_salt")


def key_presence(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Return one row per non-null `key` on either side, with its `left_rows` and `right_rows` counts.

    Filter the result to get the intersection, either set difference or orphaned keys. Rows are
    partially aggregated before the single shuffle.
    """
    combined_df = union_all(
        df.select(column(key).alias("key"), F.lit(is_left).alias("is_left"))
        for df, key, is_left in ((left, left_key, True), (right, right_key, False))
    )
    return (
        combined_df.where("key IS NOT NULL")
        .groupBy("key")
        .agg(
            F.count_if("is_left").alias("left_rows"),
            F.count_if(~F.col("is_left")).alias("right_rows"),
        )
    )


def asof_join(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    flag_col: str,
    **value_cols: str,
) -> DataFrame:
    """Join each non-update row to the `value_cols` of its key's latest update at or before its time.

    `flag_col` marks the updates; ties on time go to the update with the greatest `value_cols`.
    All rows are sorted into one timeline, so no row pairs are generated and a key may span any number of tasks.
    """
    is_update = F.col(flag_col)
    output_cols = [name for name in rows.columns if name != flag_col]
    update = record(**{name: F.col(source) for name, source in value_cols.items()})
    timeline = rows.withColumns(
        {
            "_is_probe": ~is_update,
            "_update": F.when(is_update & ~any_null([*keys, time_col]), update),
        }
    )
    # Also sort by the remaining columns, so many rows with the same timestamp can be split across partitions.
    other_cols = [name for name in output_cols if name not in (*keys, time_col)]
    partitioned_df = range_partition(
        timeline,
        [
            *keys,
            time_col,
            "_is_probe",
            *dict.fromkeys([*value_cols.values(), *other_cols]),
        ],
    )
    return (
        scan(partitioned_df, keys, _match=previous_value("_update"))
        .where("_is_probe")
        .select(*output_cols, "_match.*")
    )
