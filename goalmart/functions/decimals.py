"""Means, differences and rounding that match exact decimal arithmetic.

With double sums, a mean such as 61.235 (from 61.23 and 61.24) can be slightly too high or too low depending
on row order, which can change a rounded value, class or rank. These functions remove that floating-point error.
They take and return doubles, interpreted as their shortest decimal representation, and are exact for values
with up to nine decimal places. Only sums are kept as DECIMAL, which is much cheaper than DECIMAL columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BILLION = 1e9

# Floating-point error is well below the tenth decimal place, or the fifteenth significant digit for large values.
_TRUSTED_PLACES, _TRUSTED_DIGITS = 10, 15

# Below this magnitude, scaling a double gives the same fixed-point value as a DECIMAL cast and is much faster.
_EXACT_SCALING_LIMIT = 1e6


def _to_decimal(value: Column) -> Column:
    return value.try_cast("decimal(27, 9)")


def _to_fixed_point(value: Column) -> Column:
    scaled_double = F.rint(value * _BILLION).cast("bigint").cast("decimal(27, 0)")
    scaled_decimal = (_to_decimal(value) * 10**9).cast("decimal(27, 0)")
    return F.when(F.abs(value) < _EXACT_SCALING_LIMIT, scaled_double).otherwise(
        scaled_decimal
    )


def _fixed_point_residual(value: Column) -> Column:
    quantized = F.when(
        F.abs(value) < _EXACT_SCALING_LIMIT, F.rint(value * _BILLION) / _BILLION
    )
    return value - F.coalesce(quantized, _to_decimal(value).cast("double"), F.lit(0.0))


def _fits_fixed_point(value: Column) -> Column:
    return F.rint(value * _BILLION) / _BILLION == value


def exact_mean(value: Column) -> Column:
    """Return the double nearest to the mean of a group's non-null values, regardless of row order.

    Fixed-point values (units of 1e-9) sum exactly for any group size and are divided once, so equal means
    give equal doubles. Residuals beyond the fixed-point range or precision are averaged separately.
    """
    fixed_point_sum = F.zeroifnull(F.sum(_to_fixed_point(value)))
    count = F.count(value)
    # Double division is correctly rounded as long as the sum is exactly representable as a double.
    double_mean = F.try_divide(fixed_point_sum.cast("bigint"), count * _BILLION)
    decimal_mean = F.concat(
        F.try_divide(fixed_point_sum, count).cast("string"), F.lit("e-9")
    ).cast("double")
    return F.when(F.abs(fixed_point_sum) < 2**53, double_mean).otherwise(
        decimal_mean
    ) + F.avg(_fixed_point_residual(value))


def remove_float_error(value: Column) -> Column:
    """Round off the floating-point error accumulated over a few arithmetic operations."""
    magnitude = F.abs(value)
    reduced_scale = F.pow(
        10, F.greatest(F.rint(_TRUSTED_DIGITS - 0.5 - F.log10(magnitude)), F.lit(0.0))
    )
    scale = F.when(
        magnitude < 10 ** (_TRUSTED_DIGITS - _TRUSTED_PLACES), 10.0**_TRUSTED_PLACES
    ).otherwise(reduced_scale)
    return F.rint(value * scale) / scale


def round_half_even(value: Column, places: int) -> Column:
    """Round a computed value half to even. For a stored value or an `exact_mean`, Spark's `bround` is enough."""
    return F.bround(remove_float_error(value), places)


def difference(left: Column, right: Column) -> Column:
    """Return `left - right` without floating-point error, for stored values or `exact_mean` results.

    The difference can fit in nine decimal places if both operands do, or if neither does (e.g. thirds).
    If it fits when only one operand does, rounding dropped significant digits, so DECIMAL is used instead.
    """
    rounded_diff = remove_float_error(left - right)
    lost_precision = (
        _fits_fixed_point(left) != _fits_fixed_point(right)
    ) & _fits_fixed_point(rounded_diff)
    decimal_diff = left.try_cast("decimal(30, 20)") - right.try_cast("decimal(30, 20)")
    return F.ifnull(F.when(lost_precision, decimal_diff.cast("double")), rounded_diff)


def percent(numerator: Column, denominator: Column, places: int = 1) -> Column:
    """Return the ratio as a percentage rounded half to even, or null if `denominator` is zero."""
    return round_half_even(F.try_divide(numerator, denominator) * 100, places)
