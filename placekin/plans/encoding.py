"""Two ways to quantise a score to one byte: equal-frequency bins and logarithmic codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekin.functions.codes import decode_score, edge_code, encode_score
from placekin.operators.percentiles import (
    edge_table,
    exact_edges,
    quantise,
    approximate_edges,
)
from placekin.operators.staging import stage
from placekin.params import DEFAULTS, FAR, NEAR, Params
from placekin.plans.snapshot import EditMatrix


def score_percentiles(
    spark: SparkSession, folder: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return the exact edges of 256 equal-frequency bins of neighbor scores, each with its code."""
    neighbors = stage(EditMatrix.read(spark, folder, params).lists(NEAR))
    edges = edge_table(spark, exact_edges(neighbors))
    return edges.withColumn("edge_code", edge_code("edge", params.code_base))


def approx_score_percentiles(
    spark: SparkSession, folder: str, params: Params = DEFAULTS
) -> DataFrame:
    """Approximate the bin edges with a sketch, for when there are too many scores to sort."""
    return approximate_edges(EditMatrix.read(spark, folder, params).lists(NEAR))


def quantise_scores(
    spark: SparkSession, folder: str, params: Params = DEFAULTS
) -> DataFrame:
    """Replace each neighbor score with the upper edge of its bin."""
    neighbors = stage(EditMatrix.read(spark, folder, params).lists(NEAR))
    binned = quantise(neighbors, exact_edges(neighbors))
    return binned.select("page", "rank", "neighbor", "bin", "quantised")


def log_codes(spark: SparkSession, folder: str, params: Params = DEFAULTS) -> DataFrame:
    """Return the near and far lists in long format, with logarithmic codes and packed cells."""
    return EditMatrix.read(spark, folder, params).codes(NEAR, FAR)


def encoding_error(
    spark: SparkSession, folder: str, params: Params = DEFAULTS
) -> DataFrame:
    """Report the number of levels used and the relative decoding error for each encoding."""
    neighbors = stage(EditMatrix.read(spark, folder, params).lists(NEAR))
    encodings = "stack(2, 'percentile', bin, quantised, 'log', int(code), estimate)"
    errors = (
        quantise(neighbors, exact_edges(neighbors))
        .withColumn("code", encode_score("score", params.code_base))
        .withColumn("estimate", decode_score("code", params.code_base))
        .selectExpr("score", f"{encodings} as (encoding, level, decoded)")
        .withColumn("error", F.expr("abs(decoded - score) / score"))
    )
    return errors.groupBy("encoding").agg(
        F.expr("count(*) as scores"),
        F.expr("int(count(distinct level)) as levels"),
        F.expr("avg(error) as mean_error"),
        F.expr("max(error) as max_error"),
    )
