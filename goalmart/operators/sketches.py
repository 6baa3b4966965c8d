"""Approximate aggregations using fixed-size sketches built per partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalmart.session import get_parallelism

_TRACKED_PER_VALUE = 25


def approx_frequent_items(df: DataFrame, value: Column, k: int) -> DataFrame:
    """Return up to `k` rows, each with a frequent `item`, its estimated `count` and the exact `total` row count.

    Counts are never underestimated, and any overestimate is less than a fifth of `total / k`.
    """
    # Coalescing bounds the number of sketches that one task must merge.
    items = df.select(value.alias("item")).coalesce(get_parallelism(df.sparkSession))
    sketch = F.call_function(
        "approx_top_k", F.col("item"), F.lit(k), F.lit(k * _TRACKED_PER_VALUE)
    )
    return items.agg(sketch.alias("commonest"), F.count("*").alias("total")).select(
        F.inline("commonest"), "total"
    )
