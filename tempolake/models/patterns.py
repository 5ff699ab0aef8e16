"""Unsupervised models: climate zone clustering and principal component analysis."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    get,
    lit,
    stddev_pop,
    struct,
    when,
)

from tempolake.functions.numbers import finite, is_valid_measurement
from tempolake.schema import (
    AIR_TEMP,
    DEW_POINT,
    WIND_GUST,
    HUMIDITY,
    PRESSURE,
    WIND_SPEED,
)
from tempolake.sources.scratch import materialize
from tempolake.sources.tables import read_silver, create_local_df

log = logging.getLogger(__name__)

MAIN_METRICS = (AIR_TEMP, DEW_POINT, HUMIDITY, PRESSURE, WIND_SPEED, WIND_GUST)

# K-means has converged once at most this fraction of stations is closer to another cluster's mean than to their own.
MAX_MISASSIGNED_FRACTION = 0.01
# Target upper bound for inertia (within-cluster sum of squares) as a fraction of the total sum of squares.
MAX_INERTIA_RATIO = 0.6


class _Clustering(NamedTuple):
    scatter: float
    centres: list[list[float]]
    lowest_ids: list[int]
    farthest: list[float]


def _find_nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the squared distance (`square`) and index (`number`) of the centroid nearest to each row's `point`."""
    distance_exprs = (
        " + ".join(
            f"pow(point[{axis}] - ({coord!r}D), 2)"
            for axis, coord in enumerate(centroid)
        )
        for centroid in centroids
    )
    candidates = ", ".join(
        f"struct({expr} AS square, {index} AS number)"
        for index, expr in enumerate(distance_exprs)
    )
    return F.expr(f"array_min(array({candidates}))")


def _run_kmeans(
    points: DataFrame, centroids: list[list[float]], num_clusters: int
) -> _Clustering:
    """Run Lloyd's algorithm until convergence, reinitialising empty clusters at the farthest point."""
    while True:
        means = array(*(avg(col("point")[axis]) for axis in range(len(centroids[0]))))
        assignments = points.select("*", _find_nearest_centroid(centroids).alias("own"))
        clusters = (
            assignments.groupBy("own.number")
            .agg(
                means.alias("mean"),
                F.min("station_id").alias("lowest_id"),
                F.sum("own.square").alias("scatter"),
                F.max(struct("own.square", "point")).alias("farthest"),
            )
            .collect()
        )
        clusters.sort()
        (max_sq_distance, farthest_point), new_centroids = max(
            cluster.farthest for cluster in clusters
        ), [cluster.mean for cluster in clusters]
        if len(clusters) < num_clusters and max_sq_distance > 0:
            centroids = [
                *(centroids[cluster.number] for cluster in clusters),
                farthest_point,
            ]
            continue
        is_misassigned = _find_nearest_centroid(new_centroids)["number"] != col(
            "own.number"
        )
        if (
            len(clusters) == len(centroids)
            and assignments.agg(avg(is_misassigned.cast("int"))).first()[0]
            <= MAX_MISASSIGNED_FRACTION
        ):
            return _Clustering(
                sum(cluster.scatter for cluster in clusters),
                centroids,
                [cluster.lowest_id for cluster in clusters],
                farthest_point,
            )
        centroids = new_centroids


def _run_kmeans_with_relocation(
    points: DataFrame, num_clusters: int, total_sum_of_squares: float
) -> _Clustering:
    """Run k-means, then relocate centroids until inertia meets `MAX_INERTIA_RATIO` or stops improving.

    Each iteration tries moving every centroid to the farthest point and keeps the best result.
    """
    model = KMeans(k=num_clusters, seed=1, maxIter=100).fit(
        points.select(array_to_vector(col("point")).alias("features"))
    )
    best = _run_kmeans(
        points, [centroid.tolist() for centroid in model.clusterCenters()], num_clusters
    )
    while best.scatter > MAX_INERTIA_RATIO * total_sum_of_squares:
        centroid_subsets = itertools.combinations(best.centres, len(best.centres) - 1)
        candidate = min(
            _run_kmeans(points, [*subset, best.farthest], num_clusters)
            for subset in centroid_subsets
        )
        if candidate.scatter >= best.scatter * (1 - 1e-6):
            log.warning(
                "No move makes the zones tight; %.2f of the scatter is left",
                best.scatter / total_sum_of_squares,
            )
            break
        best = candidate
    return best


def cluster_into_zones(silver: DataFrame, num_zones: int = 4) -> DataFrame:
    """Compute each station's climate features and assign its zone by k-means on their standardised values.

    Zones are numbered in order of their lowest station id. No zone is empty if there are at least
    `num_zones` distinct feature vectors.
    """
    features = {
        "mean_temperature": avg(finite(AIR_TEMP)),
        "temperature_sd": stddev_pop(finite(AIR_TEMP)),
        "mean_humidity": avg(finite(HUMIDITY)),
    }
    climates = silver.groupBy("station_id").agg(
        *(feature.alias(name) for name, feature in features.items())
    )
    climates = materialize(climates.dropna(), "station-climates")
    moments = (struct(avg(name), stddev_pop(name)) for name in features)
    station_count, distinct_count, *feature_stats = climates.agg(
        count("*"), count_distinct(*features), *moments
    ).first()
    if distinct_count < 2:
        return climates.withColumn("climate_zone", lit(1))

    standardised = [
        (col(name) - mean) / stddev if stddev > 1e-9 else lit(0.0)
        for name, (mean, stddev) in zip(features, feature_stats, strict=True)
    ]
    points = climates.withColumn("point", array(*standardised))
    clustering = _run_kmeans_with_relocation(
        points,
        num_zones,
        station_count * sum(stddev > 1e-9 for _, stddev in feature_stats),
    )
    zone_by_cluster = lit(
        [
            sorted(clustering.lowest_ids).index(lowest_id) + 1
            for lowest_id in clustering.lowest_ids
        ]
    )
    return points.select(
        *climates.columns,
        get(
            zone_by_cluster, _find_nearest_centroid(clustering.centres)["number"]
        ).alias("climate_zone"),
    )


def compute_correlation_matrix(
    rows: DataFrame, columns: Sequence[str]
) -> np.ndarray | None:
    """Compute Pearson correlations over complete rows in one pass. Return None if any is undefined."""
    pairs = list(itertools.combinations_with_replacement(columns, 2))
    pair_covariances = (
        rows.dropna(subset=list(columns))
        .selectExpr(*(f"covar_pop({a}, {b})" for a, b in pairs))
        .first()
    )
    covariance = np.zeros((len(columns), len(columns)))
    covariance[np.triu_indices(len(columns))] = np.array(pair_covariances, dtype=float)
    stddevs = np.sqrt(np.diag(covariance))
    if not (np.isfinite(covariance).all() and stddevs.all()):
        return None
    return (covariance + np.triu(covariance, 1).T) / np.outer(stddevs, stddevs)


def compute_principal_components(
    silver: DataFrame, metrics: Sequence[str] = MAIN_METRICS, num_components: int = 3
) -> DataFrame:
    """Return the leading eigenvectors of the metrics' correlation matrix, signed so the dominant loading is positive."""
    measurements = silver.select(
        *(when(is_valid_measurement(name), col(name)).alias(name) for name in metrics)
    )
    correlations = compute_correlation_matrix(measurements, metrics)
    rows = []
    if correlations is not None:
        eigenvalues, eigenvectors = np.linalg.eigh(correlations)
        for component in range(1, num_components + 1):
            eigenvector, variance_ratio = eigenvectors[:, -component], eigenvalues[
                -component
            ] / len(metrics)
            loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
            rows += [
                (component, metric, loading, variance_ratio)
                for metric, loading in zip(metrics, loadings, strict=True)
            ]
    return create_local_df(
        silver.sparkSession,
        rows,
        "component int, metric string, loading double, variance_share double",
    )


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four climate zones by mean temperature, temperature variability and humidity."""
    return cluster_into_zones(read_silver(spark, data_dir))


def weather_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three principal components of the main hourly metrics to show which vary together."""
    return compute_principal_components(read_silver(spark, data_dir))
