"""Profiling reports on the inputs and the page-by-user matrix, to check before a similarity run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekin.functions.codes import MAX_PACKED_PAGE
from placekin.functions.users import user_key
from placekin.functions.weights import is_nonzero_weight
from placekin.operators.history import compute_marginals
from placekin.operators.ranking import number_rows
from placekin.operators.weighting import (
    inverse_lengths,
    with_weights,
    with_document_frequency,
)
from placekin.params import DEFAULTS, Params
from placekin.plans.snapshot import EditMatrix, Snapshot

# Emit each row twice, keyed by page and by user, so that both aggregations share one shuffle.
PAGE_AND_USER = "stack(2, true, rpageid, false, user_key) as (is_page, key)"


def namespace_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows, pages and users per namespace before and after pruning."""
    snapshot = Snapshot.read(spark, folder)
    flagged = snapshot.geotagged_ids.mark(snapshot.revisions, "geotagged").select(
        "*", user_key()
    )
    counts_by_key = (
        flagged.selectExpr("rpagens", "geotagged", PAGE_AND_USER)
        .groupBy("rpagens", "is_page", "key")
        .agg(F.expr("count(*) as total"), F.expr("count_if(geotagged) as kept"))
    )
    return counts_by_key.groupBy("rpagens").agg(
        F.expr("sum(if(is_page, total, 0)) as all_rows"),
        F.expr("count_if(is_page and key is not null) as all_pages"),
        F.expr("count_if(not is_page) as all_users"),
        F.expr("sum(if(is_page, kept, 0)) as kept_rows"),
        F.expr("count_if(is_page and kept > 0) as kept_pages"),
        F.expr("count_if(not is_page and kept > 0) as kept_users"),
    )


def input_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of the revision and coordinate constraints that a rebuild relies on."""
    snapshot = Snapshot.read(spark, folder)
    revisions = snapshot.revisions
    coords = snapshot.coords
    is_missing = "(lat is null or lng is null or isnan(lat) or isnan(lng))"
    page_presence = (
        coords.selectExpr("id", "true as is_article")
        .union(revisions.selectExpr("rpageid", "false"))
        .groupBy("id")
        .agg(
            F.expr("bool_or(is_article) as article"),
            F.expr("bool_or(not is_article) as edited"),
        )
    )
    revision_violations = _count_violations(
        revisions.select("rid", "rpageid", user_key()),
        revision_without_page="count_if(rpageid is null)",
        revision_without_user="count_if(user_key = '//')",
        repeated_revision="count(*) - count(distinct rid)",
    )
    coord_violations = _count_violations(
        coords,
        repeated_article="count(*) - count(distinct id)",
        missing_coordinate=f"count_if({is_missing})",
        coordinate_out_of_range=f"count_if(not {is_missing} and (abs(lat) > 90 or abs(lng) > 180))",
    )
    cross_table_violations = _count_violations(
        page_presence.filter("article"),
        article_without_revision="count_if(not edited)",
        unpackable_page=f"greatest(count_if(edited) - {MAX_PACKED_PAGE}, 0)",
    )
    return revision_violations.union(coord_violations).union(cross_table_violations)


def page_marginals(spark: SparkSession, folder: str) -> DataFrame:
    """Count edits and distinct users per page."""
    return compute_marginals(Snapshot.read(spark, folder).cells, "rpageid", "users")


def user_marginals(spark: SparkSession, folder: str) -> DataFrame:
    """Count edits and distinct pages (document frequency) per user."""
    return compute_marginals(Snapshot.read(spark, folder).cells, "user_key", "df")


def matrix_totals(
    spark: SparkSession, folder: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return one row with matrix shape, cell counts before and after weighting, and pair terms."""
    marginals = (
        _load_weights(spark, folder, params)
        .withColumn("kept", is_nonzero_weight("weight"))
        .selectExpr("edits", "kept", PAGE_AND_USER)
        .groupBy("is_page", "key")
        .agg(
            *map(
                F.expr,
                ["sum(edits) as edits", "count(*) as cells", "count_if(kept) as kept"],
            )
        )
    )
    return marginals.selectExpr(
        "coalesce(sum(edits) filter (where is_page), 0) as total_edits",
        "count_if(is_page) as total_pages",
        "count_if(not is_page) as total_users",
        "count_if(is_page) + 1 as matrix_rows",
        "count_if(not is_page) + 1 as matrix_columns",
        "coalesce(sum(cells) filter (where is_page), 0) as raw_cells",
        "coalesce(sum(kept) filter (where is_page), 0) as kept_cells",
        "coalesce(sum(kept * (kept - 1)) filter (where not is_page), 0) as pair_terms",
    )


def inverse_df_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's inverse document frequency, ranked ascending, to tune the weighting."""
    cells = EditMatrix.read(spark, folder).cells
    page_count = cells.select("rpageid").distinct().count()
    curve = _rank_by_cell_count(cells, "user_key")
    return curve.selectExpr("pos", f"{page_count}L / cells as inverse_df")


def inverse_users_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reciprocal of each page's user count, ranked ascending."""
    curve = _rank_by_cell_count(Snapshot.read(spark, folder).cells, "rpageid")
    return curve.selectExpr("pos", "1 / cells as inverse_users")


def bell_weights(
    spark: SparkSession, folder: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return cell weights, excluding bots that edit so many pages that their weight is zero."""
    weights = _load_weights(spark, folder, params).filter(is_nonzero_weight("weight"))
    return weights.select("rpageid", "user_key", "edits", "df", "weight")


def inverse_magnitudes(
    spark: SparkSession, folder: str, params: Params = DEFAULTS
) -> DataFrame:
    """Return the inverse norm of each page's weight vector, which normalises it as a neighbor."""
    return inverse_lengths(_load_weights(spark, folder, params), "rpageid")


def _load_weights(spark: SparkSession, folder: str, params: Params) -> DataFrame:
    return with_weights(
        with_document_frequency(EditMatrix.read(spark, folder).cells), params
    )


def _count_violations(df: DataFrame, **checks: str) -> DataFrame:
    counts = df.selectExpr(
        *(f"{count_expr} as {name}" for name, count_expr in checks.items())
    )
    return counts.unpivot([], list(checks), "check_name", "violations")


def _rank_by_cell_count(cells: DataFrame, key: str) -> DataFrame:
    # Most keys have one cell, so also sort by the key to avoid partition skew.
    cell_counts = cells.groupBy(key).agg(F.expr("count(*) as cells"))
    return number_rows(cell_counts, [F.desc("cells"), key], "pos", start=0)
