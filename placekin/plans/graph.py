"""Graph analyses with pages as vertices and published neighbor lists as edges."""

from pyspark.sql import DataFrame, SparkSession

from placekin.operators.graph import (
    connected_components,
    propagate_labels,
    shortest_paths,
)
from placekin.operators.neighbors import find_mutual_pairs
from placekin.operators.pagerank import pagerank
from placekin.params import DEFAULTS, FAR, NEAR, Params
from placekin.plans.snapshot import EditMatrix


def similarity_components(
    spark: SparkSession, folder: str, params: Params = DEFAULTS
) -> DataFrame:
    """Find the connected components of the mutual-neighbor graph."""
    matrix = EditMatrix.read(spark, folder, params)
    edges = _mutual_links(matrix)
    return connected_components(matrix.page_ids, edges)


def similarity_communities(
    spark: SparkSession, folder: str, params: Params = DEFAULTS, steps: int = 10
) -> DataFrame:
    """Detect communities of pages with shared editors by label propagation, for map colouring."""
    matrix = EditMatrix.read(spark, folder, params)
    edges = _mutual_links(matrix)
    return propagate_labels(matrix.page_ids, edges, steps)


def similarity_pagerank(
    spark: SparkSession, folder: str, params: Params = DEFAULTS
) -> DataFrame:
    """Compute PageRank over the near lists, weighting edges by similarity score."""
    matrix = EditMatrix.read(spark, folder, params)
    edges = matrix.lists(NEAR)
    return pagerank(matrix.page_ids, edges)


def similarity_hops(
    spark: SparkSession, folder: str, params: Params = DEFAULTS, start: int = 1
) -> DataFrame:
    """Compute minimum hop counts over both lists from `start` (default: the most edited page)."""
    matrix = EditMatrix.read(spark, folder, params)
    edges = matrix.lists(NEAR, FAR)
    return shortest_paths(matrix.page_ids, edges, start)


def _mutual_links(matrix: EditMatrix) -> DataFrame:
    return find_mutual_pairs(matrix.lists(NEAR)).selectExpr(
        "page_a as page", "page_b as neighbor"
    )
