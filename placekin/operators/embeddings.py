"""Dense page embeddings whose dot products approximate the cosine similarity of sparse vectors.

The optimal embeddings are the leading eigenvectors of the similarity matrix, scaled by the square
roots of their eigenvalues. Subspace iteration finds them without materializing that matrix:
multiplying by it takes two sparse products, from pages to users and back.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.operators.joins import lookup_join
from placekin.operators.staging import stage
from placekin.operators.tall_matrix import gram_matrix, times

# Stop iterating when the relative gain in the explained sum of squares is at most this value.
MIN_GAIN = 0.01

# Directions whose squared norm is below this fraction of the largest are treated as rounding noise.
NOISE = 1e-14


def compute_embeddings(matrix: DataFrame, dimensions: int) -> DataFrame:
    """Return (page, embedding) from materialized (page, user_key, unit), L2-normalized per page."""
    width = 2 * dimensions
    basis = _initialize_vectors(matrix, width)
    explained = 0.0
    _, transform = _orthonormalise(basis, width)
    while True:
        user_vectors = _sparse_matmul(
            matrix, times(basis, transform), "page", "user_key", width
        )
        basis = stage(_sparse_matmul(matrix, user_vectors, "user_key", "page", width))
        eigenvalues, transform = _orthonormalise(basis, width)
        prev_explained = explained
        explained = np.sum(eigenvalues[:dimensions] ** 2)
        if explained <= prev_explained * (1 + MIN_GAIN):
            projection = (transform * np.sqrt(eigenvalues))[:, :dimensions]
            return times(basis, projection).withColumnRenamed("vector", "embedding")


def _initialize_vectors(matrix: DataFrame, width: int) -> DataFrame:
    """Assign a component to each top user by squared norm; all other users add a little noise."""
    squared_norms = matrix.groupBy("user_key").agg(F.expr("sum(unit * unit) as energy"))
    top_users = [
        row.user_key
        for row in squared_norms.orderBy(F.desc("energy"), "user_key").take(width)
    ]
    contributions = matrix.withColumn(
        "leaders", F.lit(top_users).cast("array<string>")
    ).selectExpr(
        "page",
        "array_position(leaders, user_key) as nth",
        f"if(nth > 0, nth - 1, pmod(hash(user_key), {width})) as component",
        "unit * if(nth > 0, 1, sign(xxhash64(user_key)) * 1e-3) as value",
    )
    sums_sql = ", ".join(f"sum(if(component = {i}, value, 0))" for i in range(width))
    return stage(
        contributions.groupBy("page").agg(F.expr(f"array({sums_sql}) as vector"))
    )


def _sparse_matmul(
    matrix: DataFrame, vectors: DataFrame, join_key: str, group_key: str, width: int
) -> DataFrame:
    sums_sql = ", ".join(f"sum(unit * vector[{i}])" for i in range(width))
    return (
        lookup_join(matrix, vectors, join_key)
        .groupBy(group_key)
        .agg(F.expr(f"array({sums_sql}) as vector"))
    )


def _orthonormalise(basis: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the singular values of `basis`, descending, and the matrix that orthonormalizes it."""
    eigenvalues, eigenvectors = (
        np.flip(part, -1) for part in np.linalg.eigh(gram_matrix(basis, width))
    )
    norms = np.sqrt(np.where(eigenvalues > NOISE * eigenvalues[0], eigenvalues, 0))
    return norms, np.divide(
        eigenvectors, norms, out=np.zeros_like(eigenvectors), where=norms > 0
    )
