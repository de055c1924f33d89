"""K-means clustering (Lloyd, 1982) with reproducible initialisation and no empty clusters.

MLlib's random initialisation depends on input partitioning, and it may return empty clusters.
Here the initial clusters are k quantile buckets of the feature sum. Each iteration is a single
aggregation, and only the k centroids are collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, avg, col, get, lit

from rootzone.errors import DataQualityError

Centroid = tuple[float, ...]

# Squared distances below this are floating-point error: the point coincides with its centroid.
_SAME_POINT_TOLERANCE = 1e-18


def fit_centroids(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    tolerance: float = 0.04,
    max_iterations: int = 500,
) -> list[Centroid]:
    """Return ``k`` centroids in ascending order, or one per distinct point if there are fewer.

    Each centroid is within ``tolerance``, in every feature, of the mean of its assigned points.
    Points with a null or infinite feature are ignored. ``points`` should be cheap to rescan.
    """
    feature_sum = sum(map(col, features))
    points = points.filter(F.abs(feature_sum) < float("inf"))
    quantiles = points.select(feature_sum.alias("total")).approxQuantile(
        "total", [i / k for i in range(1, k + 1)], 0.001
    )
    if not quantiles:
        return []
    centroids = sorted(
        _compute_cluster_means(
            points, features, sum((feature_sum > q).cast("int") for q in quantiles)
        )
    )
    for _ in range(max_iterations):
        distances_df = points.withColumn("_distances", _distances(features, centroids))
        means = _compute_cluster_means(
            distances_df, features, _nearest_centroid_index()
        )
        if len(means) < k and (
            farthest_point := _find_farthest_point(points, features, means)
        ):
            means.append(farthest_point)
        elif (
            len(means) == len(centroids)
            and _max_centroid_shift(centroids, means) <= tolerance
        ):
            return centroids
        centroids = sorted(means)
    raise DataQualityError(
        f"The clusters did not settle within {max_iterations} passes"
    )


def assign_clusters(
    points: DataFrame, features: Sequence[str], centroids: Sequence[Centroid]
) -> DataFrame:
    """Add the nearest centroid's index as ``cluster`` and its coordinate array as ``centre``."""
    centroid_array = lit([list(centroid) for centroid in centroids]).cast(
        "array<array<double>>"
    )
    return (
        points.withColumn("_distances", _distances(features, centroids))
        .withColumn("cluster", _nearest_centroid_index())
        .withColumn("centre", get(centroid_array, "cluster"))
        .drop("_distances")
    )


def _distances(features: Sequence[str], centroids: Sequence[Centroid]) -> Column:
    columns = [col(name) for name in features]

    def squared_distance(centroid: Centroid) -> Column:
        diffs = [
            column - coordinate
            for column, coordinate in zip(columns, centroid, strict=True)
        ]
        return sum(diff * diff for diff in diffs)

    return array(*map(squared_distance, centroids)).cast("array<double>")


def _nearest_centroid_index() -> Column:
    return (array_position("_distances", array_min("_distances")) - 1).cast("int")


def _compute_cluster_means(
    points: DataFrame, features: Sequence[str], cluster: Column
) -> list[Centroid]:
    """Return the mean of each non-empty cluster, ordered by cluster index."""
    means = points.groupBy(cluster.alias("cluster")).agg(*map(avg, features)).collect()
    return [tuple(row[1:]) for row in sorted(means)]


def _find_farthest_point(
    points: DataFrame, features: Sequence[str], centroids: list[Centroid]
) -> Centroid | None:
    distance = array_min(_distances(features, centroids))
    row = (
        points.filter(distance > _SAME_POINT_TOLERANCE)
        .orderBy(distance.desc(), *features)
        .first()
    )
    return tuple(row[name] for name in features) if row else None


def _max_centroid_shift(
    old_centroids: Sequence[Centroid], new_centroids: Sequence[Centroid]
) -> float:
    pairs = zip(old_centroids, new_centroids, strict=True)
    return max(abs(a - b) for old, new in pairs for a, b in zip(old, new, strict=True))
