"""Approximate aggregations over the full, unpruned history, using fixed-size mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekin.functions.users import user_key
from placekin.sources.tables import read_table

# 2^14 HLL registers give a standard error of 0.8%. Small sets stay sparse and are counted exactly.
LOG_REGISTERS = 14

# Counters per potential heavy hitter; keeps the sketch error below a fifth of the threshold.
COUNTERS_PER_CANDIDATE = 20


def approx_page_users(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each page's edit count and approximate distinct user count in one shuffle."""
    revisions = read_table(spark, folder, "revisions").filter("rpageid is not null")
    return (
        revisions.select("rpageid", user_key())
        .groupBy("rpageid")
        .agg(
            F.expr("count(*) as edits"),
            F.expr(f"{_approx_distinct_sql('user_key')} as approx_users"),
        )
    )


def approx_heavy_users(
    spark: SparkSession, folder: str, min_share: float = 0.002
) -> DataFrame:
    """Find users, including bots, with at least `min_share` of revisions, and estimate page counts.

    A frequent-items sketch selects the candidates, so the other users are never shuffled. A second
    scan counts the candidates' edits exactly.
    """
    edits = read_table(spark, folder, "revisions").select("rpageid", user_key())
    max_heavy_users = int(1 / min_share) + 1
    top_users_sql = f"approx_top_k(user_key, {2 * max_heavy_users}, {COUNTERS_PER_CANDIDATE * max_heavy_users}).item"
    # The sketch returns a fixed number of users, so they are safe to broadcast.
    candidates = edits.selectExpr(
        "count(*) as total", f"{top_users_sql} as users"
    ).selectExpr(
        "explode(users) as user_key", f"ceil(total * {min_share}BD) as min_edits"
    )
    return (
        edits.join(F.broadcast(candidates), "user_key")
        .groupBy("user_key", "min_edits")
        .agg(
            F.expr("count(*) as approx_edits"),
            F.expr(f"{_approx_distinct_sql('rpageid')} as approx_pages"),
        )
        .filter("approx_edits >= min_edits")
        .drop("min_edits")
    )


def _approx_distinct_sql(column: str) -> str:
    # The sketch ignores empty strings, so prefix every value to make it non-empty.
    return (
        f"hll_sketch_estimate(hll_sketch_agg(concat('#', {column}), {LOG_REGISTERS}))"
    )
