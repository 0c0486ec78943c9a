"""Spherical geometry test helpers for arrays of (lat, lng) in degrees."""

import numpy as np


def places_table(spark, points):
    rows = [(page, float(lat), float(lng)) for page, (lat, lng) in enumerate(points, 1)]
    return spark.createDataFrame(rows, "page int, lat float, lng float")


def unit_vectors(points) -> np.ndarray:
    lat, lng = np.radians(np.asarray(points, float)).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]
    )


def distances_km(points, other_points) -> np.ndarray:
    """Return the pairwise great-circle distances in km between two sets of points."""
    chords = np.linalg.norm(
        unit_vectors(points)[:, None] - unit_vectors(other_points), axis=2
    )
    return 2 * 6373 * np.arcsin(np.minimum(chords / 2, 1))
