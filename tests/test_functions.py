"""Tests for scalar functions. The malformed input strings are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from fractions import Fraction

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from goalmart.functions import scoring
from goalmart.functions.columns import any_null, column, null_count
from goalmart.functions.decimals import exact_mean, percent
from goalmart.functions.parsing import (
    parse_iso_timestamp,
    number,
    standardize_spelling,
    whole_number,
)
from goalmart.functions.probability import normal_cdf
from goalmart.functions.utc import iso_utc, period_start, utc_date
from goalmart.operators.cleaning import nullify_markers
from goalmart.operators.frames import create_small_df
from tests.samples import evaluate_expression


def assert_evaluates_to(
    spark, expression: Column, expected: dict, dtype: str = "string"
) -> None:
    assert (
        dict(
            zip(
                expected,
                evaluate_expression(spark, expression, list(expected), dtype),
                strict=True,
            )
        )
        == expected
    )


def test_column_helpers_handle_special_characters_in_names(spark):
    names = [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "line\nbreak",
        "100%\\%",
        "ação 😀",
        "a.`b`",
        "\\u0041",
        ":name ?",
    ]
    df = spark.range(1).select(*(F.lit(name).alias(name) for name in names))
    assert list(df.select(*map(column, names)).first()) == names
    assert df.select(null_count(names), any_null(names)).first() == (0, False)


def test_number_is_stricter_than_a_cast(spark):
    valid = {
        "1e3": 1000.0,
        " +7.50 ": 7.5,
        ".5": 0.5,
        "5.": 5.0,
        "-0.1E-1": -0.01,
        "007": 7.0,
    }
    invalid = [
        "abc",
        "1,5",
        "NaN",
        "inf",
        "Infinity",
        "1d",
        "1f",
        "0x1p3",
        "61%",
        "",
        ".",
        "1e",
        "1e999",
    ]
    invalid += ["1\n", "\t1", "٣"]
    assert_evaluates_to(
        spark, number(F.col("x")), valid | dict.fromkeys([*invalid, None])
    )


def test_whole_number_accepts_integral_values_in_any_notation(spark):
    valid = {
        "2024.0": 2024,
        " 02 ": 2,
        "2.024e3": 2024,
        "-3.": -3,
        ".0": 0,
        "9223372036854775807": 2**63 - 1,
    }
    invalid = [
        "2.5",
        "2024.0000000000000000001",
        "1e-30",
        "9223372036854775808",
        "1e19",
        "1e999",
        "Pública",
        "2024/2",
    ]
    valid |= {"9007199254740993e0": 9007199254740993, "20240e-1": 2024, "0e999": 0}
    invalid += ["9.223372036854775808e18", "2.0240000000000000001e3"]
    assert_evaluates_to(spark, whole_number(F.col("x")), valid | dict.fromkeys(invalid))


def test_null_markers_require_exact_match(spark):
    expected = {"NA": None, "": None, "#N/A N/A": None, "na": "na", " NA": " NA"}
    df = create_small_df(
        spark, [(text, text) for text in expected], "kept string, x string"
    )
    assert dict(nullify_markers(df, ["x"]).collect()) == expected
    assert nullify_markers(df, ["x"], markers=[]).collect() == df.collect()


def test_parse_iso_timestamp_requires_valid_datetime_with_offset(spark):
    valid = {
        "1970-01-01T00:00:01Z": 10**6,
        "1969-12-31T21:00:00.5-03:00": 500_000,
        "1970-01-01T18:00:00+18:00": 0,
    }
    invalid = [
        "2025-02-29T00:00:00Z",
        "2025-01-01T24:00:00Z",
        "2025-01-01T00:00:60Z",
        "2025-01-01T00:00:00",
        "2025-01-01 00:00:00Z",
        "2025-01-01T00:00:00+18:01",
        "2025-01-01T00:00:00+05:60",
        "2025-01-01T00:00:00.1234567Z",
        "2025-01-01T00:00:00Z\n",
    ]
    assert_evaluates_to(
        spark,
        F.unix_micros(parse_iso_timestamp(F.col("x"))),
        valid | dict.fromkeys(invalid),
    )


def test_date_functions_use_utc_regardless_of_session_timezone(spark):
    expected_dates = {
        "2026-01-01T00:10:00Z": date(2026, 1, 1),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
    }
    assert_evaluates_to(spark, utc_date("x"), expected_dates, "timestamp")
    assert_evaluates_to(
        spark,
        F.unix_seconds(period_start("x", 3600)),
        {"1970-01-01T01:59:59Z": 3600},
        "timestamp",
    )
    assert (
        iso_utc(datetime(2026, 1, 1, 21, tzinfo=timezone(timedelta(hours=-3))))
        == "2026-01-02T00:00:00.000000+00:00"
    )


def test_standardize_spelling_ignores_case_accents_and_surrounding_spaces(spark):
    matched = dict.fromkeys(["Pública", "PUBLICA ", "Pública", " pùblíçã"], "Pública")
    unmatched = dict.fromkeys(["Pú blica", "3", "", None])
    assert_evaluates_to(
        spark, standardize_spelling(F.col("x"), ["Pública"]), matched | unmatched
    )


def test_gap_rounds_decimal_representation_half_to_even(spark):
    expected = {
        0.125: 0.12,
        0.545: 0.54,
        0.575: 0.58,
        1.015: 1.02,
        -0.004: 0.0,
        61.22500000000001: 61.23,
        1e300: 1e300,
    }
    assert_evaluates_to(spark, scoring.gap(F.col("x"), F.lit(0.0)), expected, "double")


def test_means_gaps_and_ratios_match_exact_arithmetic(spark):
    rng = random.Random(7)
    groups = [
        [rng.randrange(1, 400) * 5 for _ in range(2 * rng.choice([1, 2, 3, 6]))]
        for _ in range(20_000)
    ]
    rows = [
        (key, a / 1000, b / 1000)
        for key, pairs in enumerate(groups)
        for a, b in zip(pairs[::2], pairs[1::2])
    ]
    df = create_small_df(spark, rows, "key int, a double, b double")
    a = exact_mean(F.col("a"))
    b = exact_mean(F.col("b"))
    actual_df = df.groupBy("key").agg(
        a,
        scoring.gap(a, b),
        scoring.attainment(a, b),
        scoring.percent_change(b, a),
        scoring.meets_target(a, b),
    )
    for row in actual_df.collect():
        x, y = (
            Fraction(sum(values), 1000 * len(values))
            for values in (groups[row.key][::2], groups[row.key][1::2])
        )
        expected = (
            x,
            round(x - y, 2),
            round(100 * x / y, 1),
            round(100 * (x - y) / y, 1),
        )
        assert row[1:] == (*map(float, expected), x >= y)


@pytest.mark.parametrize(
    ("values", "mean"),
    [([1e300, 50.0], 5e299), ([1e-30, 3e-30], 2e-30), ([0.1, 0.2, -0.3], 0)],
)
def test_mean_handles_extreme_magnitudes(spark, values, mean):
    df = create_small_df(spark, [(value,) for value in values], "x double")
    assert df.agg(exact_mean(F.col("x"))).first()[0] == pytest.approx(
        mean, rel=1e-12, abs=0
    )


def test_mean_of_identical_values_is_exact(spark):
    assert (
        create_small_df(spark, [(0.1,)] * 3, "x double")
        .agg(exact_mean(F.col("x")))
        .first()[0]
        == 0.1
    )


@pytest.mark.parametrize(("whole", "partitions"), [(61, 7), (750, 3)])
def test_mean_stays_exact_over_forty_million_rows(spark, whole, partitions):
    df = spark.range(0, 40_000_000, 1, partitions).selectExpr(
        f"if(id % 2 = 0, {whole}.23D, {whole}.24D) AS x"
    )
    assert df.agg(exact_mean(F.col("x"))).first()[0] == float(f"{whole}.235")


def test_mean_of_large_values_rounds_half_to_even(spark):
    lower_cents = [
        base + step for base in (5 * 10**7, 7 * 10**9) for step in range(200)
    ]
    df = create_small_df(
        spark,
        [(low, (low + step) / 100) for low in lower_cents for step in (0, 1)],
        "cents long, x double",
    )
    actual_df = df.groupBy("cents").agg(F.bround(exact_mean(F.col("x")), 2))
    assert dict(actual_df.collect()) == {
        cents: (cents + cents % 2) / 100 for cents in lower_cents
    }


def test_gap_rounding_uses_full_input_precision(spark):
    expected = {
        61.225: 5.0,
        61.22500000000001: 5.01,
        61.235: 5.02,
        61.23499999999999: 5.01,
    }
    assert_evaluates_to(
        spark, scoring.gap(F.col("x"), F.lit(56.22)), expected, "double"
    )


def test_division_by_zero_returns_null(spark):
    assert_evaluates_to(
        spark,
        scoring.attainment(F.lit(5.0), F.col("x")),
        {0.0: None, 8.0: 62.5, None: None},
        "double",
    )
    assert_evaluates_to(
        spark, percent(F.lit(1), F.col("x")), {0: None, 400: 0.2, 2000: 0.0}, "bigint"
    )


def test_performance_class_uses_rounded_gap(spark):
    expected = {
        5.0: scoring.ABOVE_TARGET,
        4.996: scoring.ABOVE_TARGET,
        0.0: scoring.ON_TARGET,
        -0.004: scoring.ON_TARGET,
        -5.0: scoring.BELOW_TARGET,
        -5.01: scoring.FAR_BELOW_TARGET,
        None: scoring.NO_TARGET,
    }
    assert_evaluates_to(
        spark,
        scoring.performance_class(scoring.gap(F.col("x"), F.lit(0.0))),
        expected,
        "double",
    )


def test_trend_labels_null_change_as_stable_unless_overridden(spark):
    labels = {1.0: "Melhorou", -1.0: "Piorou", 0.0: "Estável", None: "Estável"}
    assert_evaluates_to(spark, scoring.trend(F.col("x")), labels, "double")
    assert_evaluates_to(
        spark,
        scoring.trend(F.col("x"), null_label=None),
        {0.0: "Estável", None: None},
        "double",
    )


def test_target_for_year_is_null_for_unmapped_years(spark):
    df = create_small_df(
        spark,
        [(year, 60.0, 80.0) for year in (2023, 2024, 2030)],
        "ano bigint, a double, b double",
    )
    targets_df = df.select(scoring.target_for_year(columns={2024: "a", 2030: "b"}))
    assert [row[0] for row in targets_df.collect()] == [None, 60.0, 80.0]


def test_normal_cdf_approximates_reference_values(spark):
    actual = evaluate_expression(
        spark, normal_cdf(F.col("x")), [-1000.0, -1.96, 0.0, 1.0, 1000.0], "double"
    )
    assert actual == pytest.approx([0, 0.025, 0.5, 0.8413, 1], abs=2e-4)
