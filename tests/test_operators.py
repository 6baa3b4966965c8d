"""Tests for the generic operators against brute-force results, with groups spanning many partitions."""

import random
import statistics
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from goalmart.errors import JobError
from goalmart.literacy import MUNICIPAL_RESULTS, RATE
from goalmart.operators import quantiles
from goalmart.operators.cleaning import clean_rows, rejected_rows, typed_rows
from goalmart.operators.frames import gathered, create_small_df
from goalmart.operators.joins import (
    asof_join,
    salted_join,
    find_hot_keys,
    null_safe_anti_join,
)
from goalmart.operators.lineage import add_lineage
from goalmart.operators.ordered import (
    group_total,
    next_value,
    position,
    previous_value,
    running_total,
    scan,
    range_partition,
)
from goalmart.operators.reshape import distinct_years
from tests.comparing import assert_rows, collect_sorted_rows
from tests.samples import result, session_settings, make_string_df

SKEWED_GROUP_KEYS = ["hot"] * 6 + ["a", "b", None]


def test_scans_carry_state_across_partitions(spark, many_slices):
    rng = random.Random(3)
    rows = [
        (rng.choice(SKEWED_GROUP_KEYS), time, time if rng.random() < 0.03 else None)
        for time in range(400)
    ]
    partitioned_df = range_partition(
        create_small_df(spark, rows, "key string, time bigint, mark bigint"),
        ["key", "time"],
    )
    assert partitioned_df.where("key = 'hot'").select("_slice").distinct().count() >= 5

    expected = []
    for key in set(SKEWED_GROUP_KEYS):
        times = [time for group, time, _ in rows if group == key]
        markers = [
            marker for group, _, marker in rows if group == key and marker is not None
        ]
        for row_number, (time, running_sum) in enumerate(
            zip(times, accumulate(times), strict=True), 1
        ):
            previous_marker = max(
                (marker for marker in markers if marker < time), default=None
            )
            next_marker = min(
                (marker for marker in markers if marker > time), default=None
            )
            expected.append(
                (
                    key,
                    time,
                    row_number,
                    running_sum,
                    sum(times),
                    previous_marker,
                    next_marker,
                )
            )
    scans = {
        "place": position(),
        "so_far": running_total(F.col("time")),
        "whole": group_total(F.col("time")),
        "before": previous_value("mark"),
        "after": next_value("mark"),
    }
    assert_rows(
        scan(partitioned_df, ["key"], **scans).select("key", "time", *scans), expected
    )


def test_order_statistics_are_exact(spark, many_slices):
    rng = random.Random(4)
    rows = [
        (rng.choice(SKEWED_GROUP_KEYS), rng.choice([None, 7.0, rng.uniform(0, 100)]))
        for _ in range(500)
    ]
    df = create_small_df(
        spark, [*rows, ("single", 0.0), ("void", None)], "key string, x double"
    )
    tail_quantiles = (quantiles.quantile(0.1), quantiles.quantile(0.99))
    ranks_df = quantiles.value_ranks(df, ["key"], "x")
    actual_df = ranks_df.groupBy("key").agg(
        *tail_quantiles, quantiles.mean(), quantiles.sample_stddev(), quantiles.gini()
    )
    expected = [("single", 0.0, 0.0, 0.0, None, None)]
    for key in set(SKEWED_GROUP_KEYS):
        xs = [x for group, x in rows if group == key and x is not None]
        gini = sum(abs(a - b) for a in xs for b in xs) / (2 * len(xs) * sum(xs))
        expected.append(
            (
                key,
                *np.quantile(xs, [0.1, 0.99]).tolist(),
                statistics.mean(xs),
                statistics.stdev(xs),
                gini,
            )
        )
    assert_rows(actual_df, expected)


def test_asof_join_matches_latest_row_at_or_before_timestamp(spark, many_slices):
    rng = random.Random(5)
    probes = [
        (rng.choice(SKEWED_GROUP_KEYS), rng.choice([30, rng.randrange(60)]), row_id)
        for row_id in range(300)
    ]
    updates = sorted(
        {
            ("hot", 30),
            *((rng.choice(SKEWED_GROUP_KEYS), rng.randrange(60)) for _ in range(12)),
        },
        key=repr,
    )
    rows = [(*probe, False) for probe in probes] + [
        (*update, None, True) for update in updates
    ]
    timeline_df = create_small_df(
        spark, rows, "key string, time int, place int, is_update boolean"
    )
    actual_df = asof_join(timeline_df, ["key"], "time", "is_update", since="time")
    expected = [
        (
            key,
            time,
            row_id,
            max(
                (
                    ts
                    for update_key, ts in updates
                    if key and update_key == key and ts <= time
                ),
                default=None,
            ),
        )
        for key, time, row_id in probes
    ]
    assert_rows(actual_df, expected)


def test_join_keeps_unmatched_rows_and_suffixes_conflicting_columns(spark):
    left_df = create_small_df(
        spark, [("a", 1), ("a", 1), ("b", 2), (None, 3)], "key string, value int"
    )
    right_df = create_small_df(
        spark, [("a", 7), ("a", 8), ("c", 9), (None, 0)], "key string, value int"
    )
    joined_df = salted_join(left_df, right_df, ["key"])
    assert joined_df.columns == ["key", "value_x", "value_y"]
    assert_rows(
        joined_df, [("a", 1, 7), ("a", 1, 8)] * 2 + [("b", 2, None), (None, 3, None)]
    )


def _largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(spark, how):
    # Hot keys: 0 on the left, 1 on the right as exact duplicates, and 2 and null on both sides.
    left_key = "CASE WHEN id < 4000 THEN 0 WHEN id < 6000 THEN 2 WHEN id >= 9000 THEN id - 8999 END AS key"
    right_key = "CASE WHEN id < 9000 THEN 1 WHEN id < 11000 THEN 2 WHEN id >= 14000 THEN id * 2 - 28000 END AS key"
    left_df = spark.range(9100, numPartitions=2).selectExpr(left_key, "id % 7 AS a")
    right_df = spark.range(14_020, numPartitions=2).selectExpr(
        right_key, "if(id < 9000, 0, id % 5) AS b"
    )
    hot_keys = {
        "left_hot": find_hot_keys(left_df, ["key"]),
        "right_hot": find_hot_keys(right_df, ["key"]),
    }
    assert [len(side.pieces) for side in hot_keys.values()] == [3, 3]

    def count_occurrences(df):
        return df.groupBy("key", "a", "b").count()

    assert collect_sorted_rows(
        count_occurrences(salted_join(left_df, right_df, ["key"], how, **hot_keys))
    ) == collect_sorted_rows(count_occurrences(left_df.join(right_df, "key", how)))


@pytest.mark.parametrize("hot_side", ["left_hot", "right_hot"])
def test_salting_spreads_hot_key_on_either_side_across_partitions(
    spark, shuffled_joins, hot_side
):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "id AS a"
    )
    uniform_df = spark.range(0, 30_000, 10).selectExpr("id AS key", "id AS b")
    join_inputs = (
        (skewed_df, uniform_df) if hot_side == "left_hot" else (uniform_df, skewed_df)
    )
    salted_df = salted_join(
        *join_inputs, ["key"], **{hot_side: find_hot_keys(skewed_df, ["key"])}
    )
    assert salted_df.count() == 30_000
    assert (
        _largest_task_share(salted_df)
        < 0.3
        < 0.9
        < _largest_task_share(salted_join(*join_inputs, ["key"]))
    )


def test_ranking_single_large_group_keeps_partitions_balanced(spark, many_slices):
    ranked_df = scan(
        range_partition(spark.range(20_000), [F.desc("id")]), place=position()
    )
    assert _largest_task_share(ranked_df.where("place = 20000 - id")) < 0.2
    assert ranked_df.where("place = 20000 - id").count() == 20_000


def test_many_duplicates_are_quarantined_as_one_row(spark, shuffled_joins):
    skewed_df = spark.range(30_000).selectExpr(
        "'2024' AS ano", "string(if(id % 3 = 0, 0, id)) AS id_municipio"
    )
    assert_rows(
        rejected_rows(skewed_df, MUNICIPAL_RESULTS).select(
            "original.id_municipio", "copies"
        ),
        [("0", 9999)],
    )


def test_finds_no_hot_keys_in_uniform_or_empty_input(spark):
    assert not find_hot_keys(
        spark.range(100_000).selectExpr("id % 1000 AS key"), ["key"]
    )
    assert not find_hot_keys(spark.range(0), ["id"])


@pytest.mark.parametrize(("taken", "left_over"), [([None, 10], 2999), ([10], 29_999)])
def test_anti_join_keeps_or_removes_all_rows_of_hot_key(spark, taken, left_over):
    df = spark.range(30_000).selectExpr("if(id % 10 > 0, NULL, id) AS key", "id")
    excluded_keys_df = create_small_df(spark, [(key,) for key in taken], "key bigint")
    assert (
        null_safe_anti_join(
            df, excluded_keys_df, ["key"], find_hot_keys(df, ["key"])
        ).count()
        == left_over
    )


def test_anti_join_matches_null_keys(spark):
    df = create_small_df(spark, [(1, None), (1, 2), (None, 1)], "a int, b int")
    assert_rows(
        null_safe_anti_join(
            df, create_small_df(spark, [(1, None)], "a int, b int"), ["a", "b"]
        ),
        [(1, 2), (None, 1)],
    )


def test_distinct_years_raises_above_pivot_limit(spark):
    with session_settings(spark, {"spark.sql.pivotMaxValues": "3"}), pytest.raises(
        JobError
    ):
        distinct_years(spark.range(4).selectExpr("id AS ano"))


def test_casting_skips_missing_columns_and_preserves_unknown_columns(spark):
    bronze_df = add_lineage(
        create_small_df(spark, [("2024.0", "007")], "ano string, note string"),
        F.lit("a.csv"),
    )
    typed_df = typed_rows(bronze_df, MUNICIPAL_RESULTS)
    assert typed_df.dtypes == [("ano", "bigint"), ("note", "string")]
    assert_rows(typed_df, [(2024, "007")])


def test_every_row_is_either_clean_or_rejected_with_raw_values(spark):
    rows = [result("1", 2024, "70")] * 3 + [
        result("1", 2024, "7e1"),
        result("1", 2024, "70", media_portugues=1),
    ]
    raw_df = make_string_df(
        spark,
        MUNICIPAL_RESULTS,
        [*rows, result(None, 2024, "5"), result("1", "2024.5", "6")],
    )
    assert clean_rows(raw_df, MUNICIPAL_RESULTS).count() == 2
    assert_rows(
        rejected_rows(raw_df, MUNICIPAL_RESULTS).select(
            "reason", f"original.{RATE}", "copies"
        ),
        [
            ("duplicate", "70", 2),
            ("duplicate", "7e1", 1),
            ("null_key", "5", 1),
            ("null_key", "6", 1),
        ],
    )


def test_coalescing_preserves_rows_and_keeps_partition_count_for_large_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(0, 1000, 1, 4 * cores)
    assert gathered(df).rdd.getNumPartitions() == cores
    assert sorted(gathered(df).collect()) == df.collect()
    assert gathered(df, input_rows=10**9).rdd.getNumPartitions() == 4 * cores
