"""Probability functions that Spark SQL does not provide."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF to within 0.0002 (Page, Applied Statistics 26, 1977)."""
    return 1.0 / (1.0 + F.exp(-1.5976 * z - 0.070566 * F.pow(z, 3)))


def chance_below(threshold: Column, mean: Column, stddev: Column) -> Column:
    """Return the probability that a normal variable is below `threshold`. The result is 0 or 1 if `stddev` is zero."""
    degenerate_probability = (mean < threshold).cast("double")
    return F.when(stddev == 0, degenerate_probability).otherwise(
        normal_cdf(F.try_divide(threshold - mean, stddev))
    )
