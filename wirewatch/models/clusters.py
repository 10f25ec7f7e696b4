"""K-means clustering of connections on the log-scaled model features."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    desc,
    expr,
    floor,
    get,
    lit,
)

from wirewatch.functions.numbers import log_scale
from wirewatch.models.training import DEFAULT_SEED
from wirewatch.operators.frames import evaluate_once
from wirewatch.schemas import MODEL_FEATURES
from wirewatch.session import run_concurrently
from wirewatch.sources.scratch import materialize

Centroid = list[float]

_NUM_INITS = 4
_CELL_WIDTH = 0.1
_MAX_ITERATIONS = 300


def cluster_connections(
    df: DataFrame, k: int = 8, tolerance: float = 0.01, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each distinct feature vector with its ``connections`` count, ``cluster`` and centroid.

    Duplicate rows are aggregated into one weighted point, so they add no clustering cost. No
    cluster is empty, and each centroid is within ``tolerance`` of the mean of its rows.
    """
    points = materialize(
        df.groupBy(*MODEL_FEATURES)
        .agg(count("*").alias("connections"))
        .withColumn("point", array(*(log_scale(col(name)) for name in MODEL_FEATURES)))
    )
    centroids = _take_distinct_points(points, k + 1)
    if len(centroids) > k:
        centroids = refine_centroids(
            points, _fit_initial_centroids(points, k, tolerance, seed), k, tolerance
        )

    centroids = sorted(centroids) or [[0.0] * len(MODEL_FEATURES)]
    centroid_columns = (
        get(lit([centroid[axis] for centroid in centroids]), "cluster").alias(
            f"centre_{name}"
        )
        for axis, name in enumerate(MODEL_FEATURES)
    )
    return _assign_clusters(points, centroids).select(
        *MODEL_FEATURES, "connections", "cluster", *centroid_columns
    )


def _fit_initial_centroids(
    points: DataFrame, k: int, tolerance: float, seed: int
) -> list[Centroid]:
    """Fit k-means with several seeds to avoid poor local optima, and keep the lowest-cost result.

    The fits run on the means of small grid cells, whose number does not grow with traffic volume.
    """
    cells = materialize(
        points.groupBy(*(floor(coord / _CELL_WIDTH) for coord in _coordinate_columns()))
        .agg(
            _weighted_mean_point().alias("point"), F.sum("connections").alias("weight")
        )
        .select("point", "weight")
    )
    if len(distinct_points := _take_distinct_points(cells, k + 1)) <= k:
        return distinct_points

    def fit_kmeans(init_seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=k,
            weightCol="weight",
            tol=tolerance,
            maxIter=_MAX_ITERATIONS,
            seed=init_seed,
        )
        return kmeans.fit(cells.withColumn("features", array_to_vector(col("point"))))

    models = run_concurrently(
        points.sparkSession, fit_kmeans, range(seed, seed + _NUM_INITS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def refine_centroids(
    points: DataFrame, centroids: list[Centroid], k: int, tolerance: float
) -> list[Centroid]:
    """Run Lloyd's algorithm until it converges with ``k`` non-empty clusters.

    A missing or empty cluster is reinitialized at the point farthest from its nearest centroid.
    Usually the first iteration only confirms that the centroids have converged.
    """
    for _ in range(_MAX_ITERATIONS):
        means = dict(
            _assign_clusters(points, centroids)
            .groupBy("cluster")
            .agg(_weighted_mean_point())
            .collect()
        )
        max_shift = max(
            math.dist(centroids[cluster], mean) for cluster, mean in means.items()
        )
        if len(means) == k and max_shift <= tolerance:
            return centroids
        centroids = list(means.values())
        if len(centroids) < k:
            centroids.append(
                _assign_clusters(points, centroids)
                .orderBy(desc("distance"))
                .first()
                .point
            )
    raise RuntimeError(f"k-means did not settle in {_MAX_ITERATIONS} steps")


def _take_distinct_points(points: DataFrame, limit: int) -> list[Centroid]:
    return [row.point for row in points.select("point").distinct().take(limit)]


def _coordinate_columns() -> list[Column]:
    return [col("point")[axis] for axis in range(len(MODEL_FEATURES))]


def _weighted_mean_point() -> Column:
    weight = col("connections")
    return array(
        *(F.sum(coord * weight) / F.sum(weight) for coord in _coordinate_columns())
    )


def _assign_clusters(points: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add the index of the nearest centroid as ``cluster``, and the squared ``distance`` to it."""
    distance_exprs = (
        " + ".join(
            f"pow(point[{axis}] - {value!r}D, 2)" for axis, value in enumerate(centroid)
        )
        for centroid in centroids
    )
    with_distances = evaluate_once(points, distances=array(*map(expr, distance_exprs)))
    min_distance = array_min("distances")
    cluster = array_position("distances", min_distance).cast("int") - 1
    return with_distances.withColumns({"cluster": cluster, "distance": min_distance})
