"""Page similarity based on shared editors."""

from pyspark.sql import DataFrame, SparkSession

from placekin.functions.literals import double
from placekin.functions.rounding import RATIO_DECIMALS, quantize_sql
from placekin.operators.joins import lookup_join
from placekin.operators.neighbors import (
    enrich_pairs,
    find_similar_pairs,
    find_neighbors_with_pruning,
)
from placekin.operators.tiles import Grid, PageVectors
from placekin.params import DEFAULTS, FAR, NEAR, Params
from placekin.plans.snapshot import EditMatrix

# Candidate generation lowers the threshold by this margin; the exact threshold is applied after.
ROUNDING_MARGIN = 10.0**-RATIO_DECIMALS

ORDERED_IDS = (
    "least(rpageid_a, rpageid_b) as rpageid_a",
    "greatest(rpageid_a, rpageid_b) as rpageid_b",
)


def similar_pages(
    spark: SparkSession, folder: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return the 20 most similar pages for each geotagged page, based on shared editors."""
    return EditMatrix.read(spark, folder, params).lists(NEAR).drop("variant")


def similar_far_pages(
    spark: SparkSession, folder: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return each page's 20 most similar pages, excluding those known to be within 500 km."""
    return EditMatrix.read(spark, folder, params).lists(FAR).drop("variant")


def approx_similar_pages(
    spark: SparkSession, folder: str, params: Params = DEFAULTS, champions: int = 128
) -> DataFrame:
    """Compute `similar_pages` with exact scores, pruning pairs that cannot reach the top k.

    Each user's `champions` highest-weighted pages only bound the search; no neighbor is missed.
    """
    vectors = EditMatrix.read(spark, folder, params).vectors()
    return find_neighbors_with_pruning(vectors, params.neighbors, champions)


def cosine_pairs(
    spark: SparkSession, folder: str, params: Params = DEFAULTS, min_cosine: float = 0.5
) -> DataFrame:
    """Return all page pairs whose exact cosine similarity is at least `min_cosine`."""
    matrix = EditMatrix.read(spark, folder, params)
    cosine_sql, threshold_sql = (
        quantize_sql(expr, RATIO_DECIMALS) for expr in ("cosine", double(min_cosine))
    )
    pairs = find_similar_pairs(matrix.vectors(), min_cosine - ROUNDING_MARGIN).filter(
        f"{cosine_sql} >= {threshold_sql}"
    )
    return enrich_pairs(pairs, matrix.page_ids, "rpageid").selectExpr(
        *ORDERED_IDS, "cosine"
    )


def approx_editor_overlap(
    spark: SparkSession, folder: str, min_jaccard: float = 0.25, min_users: int = 5
) -> DataFrame:
    """Return page pairs whose editor sets have a Jaccard index of at least `min_jaccard`.

    Sets with a Jaccard index of j have a cosine of at least 2j / (1 + j). Generating candidates
    with that bound prunes as well as hashing would, with no false negatives.
    """
    matrix = EditMatrix.read(spark, folder)
    pages = matrix.page_ids.filter(f"users >= {min_users}")
    page_editors = lookup_join(
        matrix.cells, pages.select("rpageid", "page", "users"), "rpageid"
    )
    normalized_cells = page_editors.selectExpr(
        "user_key", "page", "1 / sqrt(users) as unit"
    )
    vectors = PageVectors(normalized_cells, Grid.fit(spark, matrix.shape))
    candidates = find_similar_pairs(
        vectors, 2 * min_jaccard / (1 + min_jaccard) - ROUNDING_MARGIN
    )
    return (
        enrich_pairs(candidates, pages, "rpageid", "users")
        .selectExpr("*", "rint(cosine * sqrt(users_a) * sqrt(users_b)) as shared")
        .selectExpr(*ORDERED_IDS, "shared / (users_a + users_b - shared) as jaccard")
        .filter(f"jaccard >= {double(min_jaccard)}")
    )
