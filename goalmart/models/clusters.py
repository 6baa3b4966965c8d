"""Clustering of municipalities by literacy, income, rurality and spending.

Runs Lloyd's k-means on standardised features. Unlike MLlib's random initialisation, it starts from equal-sized
literacy rate buckets. The result is deterministic and, since no iteration can increase the inertia, at least
as compact as those buckets. Each iteration is a single aggregation that returns one row per cluster.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalmart.errors import JobError
from goalmart.functions.columns import record, sum_of
from goalmart.functions.parsing import finite_or_null
from goalmart.literacy import REPORT_YEAR
from goalmart.operators.ordered import position, scan, range_partition
from goalmart.operators.reshape import filter_by_year
from goalmart.operators.yearly import plausible_rates

PROFILE_FEATURES = ("renda_per_capita", "pct_rural", "gasto_por_aluno")
FEATURES = ("rate", *PROFILE_FEATURES)

_SCALED_FEATURES = tuple(f"scaled_{name}" for name in FEATURES)
_MAX_ITERATIONS = 200

# Squared distances up to this value are floating-point error in the centroid, not a distinct point.
_DISTANCE_EPSILON = 1e-20

type Centres = Mapping[int, Sequence[float]]


def _nearest_centroid(centroids: Centres) -> Column:
    """Return a struct of the squared `distance` to the row's nearest centroid and that centroid's `label`."""
    feature_cols = [F.col(name) for name in _SCALED_FEATURES]

    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum_of(
            F.pow(column - coordinate, 2)
            for column, coordinate in zip(feature_cols, centroid, strict=True)
        )

    candidates = (
        record(distance=squared_distance(coords), label=F.lit(label))
        for label, coords in centroids.items()
    )
    return F.array_min(F.array(*candidates))


def _centroid() -> Column:
    return F.array(*map(F.avg, _SCALED_FEATURES)).alias("centre")


def _run_kmeans(
    points: DataFrame, centroids: Centres, k: int, tolerance: float
) -> tuple[Column, Centres]:
    """Iterate until at most a `tolerance` fraction of rows change cluster. Return the label column and centroids."""
    label, means = F.lit(-1), {}
    for _ in range(_MAX_ITERATIONS):
        nearest = _nearest_centroid(centroids)
        assigned_df = points.withColumns({"nearest": nearest, "before": label})
        cluster_stats = (
            assigned_df.groupBy("nearest.label")
            .agg(
                _centroid(),
                F.count("*").alias("size"),
                F.count_if(F.col("nearest.label") != F.col("before")).alias("moved"),
                F.max("nearest.distance").alias("reach"),
            )
            .collect()
        )
        new_means = {row.label: row.centre for row in cluster_stats}
        empty_clusters = set(range(k)).difference(new_means)
        can_split = (
            bool(empty_clusters)
            and max(row.reach for row in cluster_stats) > _DISTANCE_EPSILON
        )
        has_converged = sum(row.moved for row in cluster_stats) <= tolerance * sum(
            row.size for row in cluster_stats
        )
        if has_converged and new_means.keys() == means.keys() and not can_split:
            return label, means
        label = nearest["label"]
        means = new_means
        centroids = dict(new_means)
        if can_split:
            # Reseed an empty cluster with the point furthest from its nearest centroid.
            centroids[min(empty_clusters)] = (
                assigned_df.orderBy(F.desc("nearest.distance"), *_SCALED_FEATURES)
                .select(*_SCALED_FEATURES)
                .first()
            )
    raise JobError(f"the groups did not settle in {_MAX_ITERATIONS} steps")


def _standardise_features(df: DataFrame) -> tuple[DataFrame, int]:
    """Add a z-score column for each feature (0 if constant). Return the DataFrame and its row count."""
    stat_exprs = (
        F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
        for name in FEATURES
    )
    row_count, *stats = df.agg(F.count("*"), *stat_exprs).first()
    scaled_cols = {
        scaled_name: F.zeroifnull(
            finite_or_null(F.try_divide(F.col(name) - F.lit(mean), F.lit(stddev)))
        )
        for scaled_name, name, (mean, stddev) in zip(
            _SCALED_FEATURES, FEATURES, stats, strict=True
        )
    }
    return df.withColumns(scaled_cols), row_count


def cluster_municipalities(
    results: DataFrame,
    register: DataFrame,
    year: int = REPORT_YEAR,
    k: int = 5,
    tolerance: float = 0.02,
) -> DataFrame:
    """Return features and `cluster_no` (from 1, by ascending mean rate) for municipalities with a complete profile."""
    profiles = register.select(
        "id_municipio",
        *(finite_or_null(F.col(name)).alias(name) for name in PROFILE_FEATURES),
    )
    features = plausible_rates(filter_by_year(results, year), ["id_municipio"]).join(
        profiles.dropna(), "id_municipio"
    )
    points, row_count = _standardise_features(
        range_partition(features, ["rate", "id_municipio"])
    )
    if not row_count:
        return points.select(
            *features.columns, F.lit(None).cast("bigint").alias("cluster_no")
        )

    rate_buckets = scan(points, rank=position()).groupBy(
        F.floor((F.col("rank") - 1) * k / row_count)
    )
    label, centroids = _run_kmeans(
        points, dict(rate_buckets.agg(_centroid()).collect()), k, tolerance
    )
    labels_by_rate = F.lit(sorted(centroids, key=centroids.get))
    return points.select(
        *features.columns, F.array_position(labels_by_rate, label).alias("cluster_no")
    )


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and unscaled feature means."""
    means = (F.avg(name).alias(f"mean_{name}") for name in FEATURES)
    return clustered.groupBy("cluster_no").agg(F.count("*").alias("municipios"), *means)
