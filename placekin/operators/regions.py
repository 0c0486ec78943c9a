"""Geographic region clustering with spherical k-means."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.functions.geo import chord_length, latitude_of, longitude_of, unit_vector
from placekin.functions.literals import double_array
from placekin.operators.joins import lookup_join
from placekin.operators.staging import stage

# Training has converged once every centre is within this distance of its pages' mean direction.
CONVERGENCE_TOLERANCE_KM = 10.0

TRAINING_STEPS = 300
SEED = 1


def cluster_places(places: DataFrame, num_clusters: int) -> DataFrame:
    """Cluster geotagged (page, lat, lng) rows into (page, cluster_id, centre_lat, centre_lng).

    No cluster is empty, so there are fewer than `num_clusters` only if there are fewer distinct
    points. Each page is assigned to its nearest centre, and a cluster's ID is its lowest page ID.
    """
    normalized = places.selectExpr("page", "lat", "pmod(double(lng), 360) as lng")
    points = stage(normalized.select("page", *unit_vector()))
    centres = _refine_centres(points, _train(points, num_clusters), num_clusters)
    assignments = stage(_assign_clusters(points, centres).select("page", "region"))
    cluster_ids = assignments.groupBy("region").agg(F.expr("min(page) as cluster_id"))
    x, y, z = (f"{double_array(axis)}[region]" for axis in centres.T)
    centre_cols = {"centre_lat": latitude_of(x, y, z), "centre_lng": longitude_of(x, y)}
    return lookup_join(
        assignments, cluster_ids.withColumns(centre_cols), "region"
    ).drop("region")


def _train(points: DataFrame, num_clusters: int) -> np.ndarray:
    distinct_points = points.select("x", "y", "z").distinct().take(num_clusters + 1)
    if len(distinct_points) <= num_clusters or num_clusters == 1:
        return np.array(distinct_points[:num_clusters]).reshape(-1, 3)
    kmeans = KMeans(
        k=num_clusters,
        distanceMeasure="cosine",
        tol=chord_length(CONVERGENCE_TOLERANCE_KM / 2) ** 2 / 2,
        maxIter=TRAINING_STEPS,
        seed=SEED,
    )
    features = points.select(
        array_to_vector(F.expr("array(x, y, z)")).alias("features")
    )
    return np.array(kmeans.fit(features).clusterCenters())


def _refine_centres(
    points: DataFrame, centres: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Run Lloyd's algorithm from the trained centres until convergence, reseeding empty clusters."""
    while True:
        cluster_stats = (
            _assign_clusters(points, centres)
            .groupBy("region")
            .agg(
                F.expr("array(sum(x), sum(y), sum(z)) as total"),
                F.expr("max(struct(gap, x, y, z)) as outlier"),
            )
        )
        clusters = cluster_stats.collect()
        centres = centres[[cluster.region for cluster in clusters]]
        sums = np.array([cluster.total for cluster in clusters]).reshape(-1, 3)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        means = np.divide(sums, norms, out=centres.copy(), where=norms > 0)
        outliers = sorted((cluster.outlier for cluster in clusters), reverse=True)
        seeds = [
            point for squared_distance, *point in outliers if squared_distance > 0
        ][: num_clusters - len(clusters)]
        if not seeds and np.all(
            np.linalg.norm(means - centres, axis=1)
            <= chord_length(CONVERGENCE_TOLERANCE_KM)
        ):
            return centres
        centres = np.vstack([means, *seeds])


def _assign_clusters(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the nearest centre's index as `region` and the squared chord distance to it as `gap`."""
    centres_expr = (
        f"cast(array({', '.join(map(double_array, centres))}) as array<array<double>>)"
    )
    squared_distance = " + ".join(
        f"pow({axis} - centre[{i}], 2)" for i, axis in enumerate("xyz")
    )
    nearest = f"array_min(transform({centres_expr}, (centre, at) -> struct({squared_distance} as gap, at as region)))"
    return points.selectExpr("*", f"inline(array({nearest}))")
