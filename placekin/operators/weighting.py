"""Weights of the page-by-user matrix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.functions.weights import bell_weight, is_nonzero_weight
from placekin.operators.joins import broadcast_if_small, lookup_join
from placekin.operators.staging import stage_table
from placekin.operators.tiles import Grid, MatrixShape, PageVectors
from placekin.params import Params


def with_document_frequency(cells: DataFrame) -> DataFrame:
    """Add `df`, the number of pages that the cell's user edited."""
    return lookup_join(
        cells, cells.groupBy("user_key").agg(F.expr("count(*) as df")), "user_key"
    )


def with_numbered_users(cells: DataFrame) -> DataFrame:
    """Like `with_document_frequency`, but also replace `user_key` with a numeric surrogate key.

    Numeric keys are much cheaper to shuffle than names, but are valid only within the result.
    """
    users = cells.groupBy("user_key").agg(F.expr("count(*) as df"))
    user_ids = stage_table(users.withColumn("_number", F.monotonically_increasing_id()))
    return lookup_join(cells, user_ids, "user_key").selectExpr(
        "_number as user_key", "* except (user_key, _number)"
    )


def with_weights(cells: DataFrame, params: Params) -> DataFrame:
    """Add `weight`, computed from `edits` and `df`, without filtering out negligible weights."""
    weight = bell_weight("edits", "df", params.bell_centre, params.bell_divisor)
    return cells.withColumn("weight", weight)


def inverse_lengths(weights: DataFrame, key: str) -> DataFrame:
    """Return the inverse L2 norm of each page's weights, omitting pages with a norm of 0."""
    squared_norms = weights.groupBy(key).agg(F.expr("sum(weight * weight) as squares"))
    return squared_norms.filter("squares > 0").selectExpr(
        key, "1 / sqrt(squares) as inverse_magnitude"
    )


def page_vectors(
    weights: DataFrame, pages: DataFrame, key: str, shape: MatrixShape
) -> PageVectors:
    """Build vectors from cells that can link two pages, adding `unit` and the columns of `pages`.

    Negligible weights and those of single-page users contribute only to the page's norm.
    """
    page_norms = broadcast_if_small(
        inverse_lengths(weights, key).join(pages, key), shape.pages
    )
    linking_cells = (
        weights.filter("df > 1")
        .filter(is_nonzero_weight("weight"))
        .selectExpr(key, "user_key", "weight")
    )
    cells = lookup_join(linking_cells, page_norms, key).selectExpr(
        "* except (inverse_magnitude)", "weight * inverse_magnitude as unit"
    )
    return PageVectors(cells, Grid.fit(weights.sparkSession, shape))
