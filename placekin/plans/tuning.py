"""Metrics and parameter sweeps for tuning the distance threshold and the user weighting."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekin.operators.neighbors import (
    aggregate_scores_by_distance,
    find_top_neighbors,
    with_distance,
)
from placekin.params import DEFAULTS, Params
from placekin.plans.snapshot import EditMatrix

BANDS_KM = (0, 10, 50, 100, 250, 500, 1000, 2500, 5000, 10000)
LIMITS_KM = (0, 100, 250, 500, 1000, 2500)
BELL_CENTRES = (128, 2048)
BELL_DIVISORS = (700_000, 7_000_000)


def similarity_by_distance(
    spark: SparkSession,
    folder: str,
    params: Params = DEFAULTS,
    bands_km: Sequence[int] = BANDS_KM,
) -> DataFrame:
    """Aggregate similarity of all co-edited pairs by distance band; band -1 is unknown distance."""
    vectors = EditMatrix.read(spark, folder, params).vectors(located=True)
    return aggregate_scores_by_distance(vectors, bands_km)


def far_distance_sweep(
    spark: SparkSession,
    folder: str,
    params: Params = DEFAULTS,
    min_kms: Sequence[int] = LIMITS_KM,
) -> DataFrame:
    """Measure far neighbor list size and quality for several minimum distances in one shuffle."""
    matrix = EditMatrix.read(spark, folder, params)
    neighbors = find_top_neighbors(
        matrix.vectors(located=True), params.neighbors, min_kms, placed=True
    )
    neighbors_with_distance = with_distance(neighbors, matrix.places)
    all_thresholds = spark.range(1).select(
        F.explode(F.lit(list(min_kms))).alias("min_km")
    )
    return (
        neighbors_with_distance.selectExpr(
            "int(min_km) as min_km", "rank", "score", "km"
        )
        .unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("min_km")
        .agg(
            F.expr("count(rank) as list_rows"),
            F.expr("count_if(rank = 1) as listed_pages"),
            F.expr(f"count_if(rank = {params.neighbors}) as full_pages"),
            F.expr("avg(score) as mean_score"),
            F.expr("avg(km) as mean_km"),
        )
    )


def bell_sweep(
    spark: SparkSession,
    folder: str,
    params: Params = DEFAULTS,
    centres: Sequence[int] = BELL_CENTRES,
    divisors: Sequence[int] = BELL_DIVISORS,
) -> DataFrame:
    """Measure overlap with the published neighbor lists for each bell curve centre and divisor."""
    matrix = EditMatrix.read(spark, folder, params)
    param_grid = list(product(centres, divisors))
    configs = list(
        dict.fromkeys([(params.bell_centre, params.bell_divisor), *param_grid])
    )

    def compute_neighbors(config_index: int) -> DataFrame:
        centre, divisor = configs[config_index]
        vectors = matrix.vectors(
            params=replace(params, bell_centre=centre, bell_divisor=divisor)
        )
        return find_top_neighbors(vectors, params.neighbors).selectExpr(
            "*", f"{config_index} as bell"
        )

    # One row per pair, with its rank under each config; index 0 is the published baseline.
    ranks_sql = ", ".join(
        f"min(rank) filter (where bell = {i})" for i in range(len(configs))
    )
    pairs = (
        reduce(DataFrame.union, map(compute_neighbors, range(len(configs))))
        .groupBy("page", "neighbor")
        .agg(F.expr(f"array({ranks_sql}) as ranks"))
    )
    summaries_sql = ", ".join(
        _bell_summary_sql(*config, f"ranks[{configs.index(config)}]")
        for config in param_grid
    )
    return pairs.selectExpr(f"array({summaries_sql}) as summaries").selectExpr(
        "inline(summaries)"
    )


def _bell_summary_sql(centre: int, divisor: int, rank_sql: str) -> str:
    return f"""struct(
        {centre} as centre,
        {divisor} as divisor,
        count({rank_sql}) as list_rows,
        count({rank_sql}, ranks[0]) as same_pairs,
        count_if({rank_sql} = 1 and ranks[0] = 1) as same_best)"""
