"""Clustering of devices by data quality fault profile, so that one fix can be applied per cluster."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymend.functions.columns import all_of, sum_if
from daymend.functions.counters import DEFAULT_LIMIT, fails_limit
from daymend.operators.dedup import count_duplicates
from daymend.schemas import COUNTERS
from daymend.sources.scratch import materialize

SHARE_COLUMNS = ("failing_share", "silent_share", "copy_share")

Point = Sequence[float]


def compute_fault_profiles(
    readings_df: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the fractions of each device's rows that fail the limit, have no counters, and are duplicates."""
    total_rows = F.sum("copies")
    all_counters_null = all_of(F.col(counter).isNull() for counter in COUNTERS)
    fault_counts = (
        sum_if(fails_limit(limit), "copies"),
        sum_if(all_counters_null, "copies"),
        total_rows - F.count("*"),
    )
    return (
        count_duplicates(readings_df.filter(F.col("device_id").isNotNull()))
        .groupBy("device_id")
        .agg(
            *(
                (count / total_rows).alias(name)
                for name, count in zip(SHARE_COLUMNS, fault_counts)
            )
        )
    )


def cluster_devices_by_fault(
    readings_df: DataFrame, n_clusters: int = 4, n_init: int = 3
) -> DataFrame:
    """Return :func:`compute_fault_profiles` with a ``group_no`` from the best of ``n_init`` k-means runs.

    There are fewer than ``n_clusters`` clusters only if there are fewer distinct profiles.
    """
    profiles_df = materialize(compute_fault_profiles(readings_df), "profiles")
    points_df = materialize(profiles_df.groupBy(*SHARE_COLUMNS).count(), "points")
    centroids = [
        tuple(point)
        for point in points_df.select(*SHARE_COLUMNS)
        .orderBy(*SHARE_COLUMNS)
        .take(n_clusters + 1)
    ]
    if len(centroids) > n_clusters:
        centroids = _fit_centroids(points_df, n_clusters, n_init)
    return profiles_df.withColumn(
        "group_no", _nearest_centroid(centroids or [(0.0,) * len(SHARE_COLUMNS)])
    )


def _fit_centroids(points_df: DataFrame, n_clusters: int, n_init: int) -> list[Point]:
    features_df = points_df.withColumn(
        "features", array_to_vector(F.array(*SHARE_COLUMNS))
    )
    models = [
        KMeans(k=n_clusters, weightCol="count", tol=1e-9, maxIter=300, seed=seed).fit(
            features_df
        )
        for seed in range(n_init)
    ]
    # Prefer the run with the most non-empty clusters, then the lowest training cost.
    best_model = min(
        models,
        key=lambda model: (
            -sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        ),
    )
    return sorted(tuple(centroid.tolist()) for centroid in best_model.clusterCenters())


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    def squared_distance(centroid: Point) -> Column:
        return sum(
            (F.col(name) - value) ** 2 for name, value in zip(SHARE_COLUMNS, centroid)
        )

    candidates = (
        F.struct(squared_distance(centroid).alias("distance"), F.lit(i).alias("group"))
        for i, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates))["group"]
