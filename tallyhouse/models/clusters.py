"""Customer segmentation with k-means, as an alternative to fixed score thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.matrix import double_sql
from tallyhouse.runtime import materialize

# Frequency and monetary value are long-tailed, so they are log-transformed. Infinite monetary values are clipped.
_FEATURE_EXPRS = (
    "double(recency_days)",
    "log1p(frequency)",
    "log1p(least(greatest(monetary, 0), 1e300))",
)

# K-means converges once no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.005


def cluster_customers(
    customers: DataFrame, n_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add ``cluster`` to customers that have all three RFM metrics. Cluster 0 has the lowest spend.

    Uses fewer than ``n_clusters`` clusters only if there are fewer distinct feature vectors.
    """
    scaled_df = _with_scaled_features(customers.filter("recency_days IS NOT NULL"))
    if scaled_df is None:
        return customers.limit(0).withColumn("cluster", F.lit(0))
    points = materialize(
        scaled_df.groupBy("point").agg(F.count("*").alias("customers"))
    )
    centroids = [row.point for row in points.take(n_clusters + 1)]
    if len(centroids) > n_clusters:
        kmeans = KMeans(
            weightCol="customers",
            k=n_clusters,
            seed=seed,
            maxIter=100,
            tol=_CONVERGENCE_TOLERANCE,
        )
        model = kmeans.fit(
            points.withColumn("features", array_to_vector(F.col("point")))
        )
        centroids = _reseed_empty_clusters(
            points,
            [centroid.tolist() for centroid in model.clusterCenters()],
            n_clusters,
        )
    return _assign_clusters(
        scaled_df, sorted(centroids, key=lambda centroid: centroid[::-1])
    ).drop("point", "distance")


def _with_scaled_features(customers: DataFrame) -> DataFrame | None:
    """Add the standardized feature vector as ``point``. Return None if there are no customers."""
    stats = customers.selectExpr(
        *[
            f"struct(avg({c}), stddev_pop({c}), min({c}) < max({c}))"
            for c in _FEATURE_EXPRS
        ]
    )
    stats = stats.first()
    if stats[0][0] is None:
        return None
    scaled = [
        (
            f"({feature_expr} - {double_sql(mean)}) / {double_sql(stddev)}"
            if has_variance
            else "0D"
        )
        for feature_expr, (mean, stddev, has_variance) in zip(_FEATURE_EXPRS, stats)
    ]
    return customers.withColumn("point", F.expr(f"array({', '.join(scaled)})"))


def _assign_clusters(
    points: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add the index of the nearest centroid as ``cluster``, and the squared ``distance`` to it."""
    distance_exprs = [
        " + ".join(
            f"pow(point[{i}] - {double_sql(x)}, 2)" for i, x in enumerate(centroid)
        )
        for centroid in centroids
    ]
    distances = F.expr(f"array({', '.join(distance_exprs)})")
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return points.withColumns(
        {"cluster": nearest.cast("int"), "distance": F.array_min(distances)}
    )


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[list[float]], n_clusters: int
) -> list[list[float]]:
    """Reseed each cluster that k-means left empty or missing with the point farthest from its nearest centroid."""
    while True:
        farthest_by_cluster = (
            _assign_clusters(points, centroids)
            .groupBy("cluster")
            .agg(F.max(F.struct("distance", "point")))
            .collect()
        )
        centroids = [centroids[cluster] for cluster, _ in sorted(farthest_by_cluster)]
        distance, farthest = max(candidate for _, candidate in farthest_by_cluster)
        if len(centroids) >= n_clusters or distance == 0:
            return centroids
        centroids.append(farthest)
