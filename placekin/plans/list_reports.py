"""Reports that summarise and explain the lists of similar pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekin.functions.literals import double
from placekin.functions.rounding import RATIO_DECIMALS, quantize_sql
from placekin.operators.joins import lookup_join
from placekin.operators.neighbors import (
    enrich_pairs,
    find_mutual_pairs,
    find_top_neighbors,
    with_distance,
)
from placekin.operators.ranking import top_with_count
from placekin.operators.staging import run_concurrently, stage
from placekin.operators.tiles import PageVectors
from placekin.params import DEFAULTS, FAR, NEAR, Params
from placekin.plans.snapshot import EditMatrix, Snapshot


def neighbor_distances(
    spark: SparkSession, folder: str, params: Params = DEFAULTS
) -> DataFrame:
    """Compute the geographic distance from each page to each of its most similar pages."""
    matrix = EditMatrix.read(spark, folder, params)
    is_far = f"coalesce(km >= {double(params.far_km)}, true) as is_far"
    distances = with_distance(matrix.lists(NEAR), matrix.places)
    return distances.selectExpr("page", "rank", "neighbor", "km", is_far)


def near_far_overlap(
    spark: SparkSession, folder: str, params: Params = DEFAULTS
) -> DataFrame:
    """Compare each page's near and far lists to measure the effect of the distance threshold."""
    matrix = EditMatrix.read(spark, folder, params)
    overlap_stats = (
        matrix.lists(NEAR, FAR)
        .groupBy("page")
        .agg(
            F.expr(f"count_if(variant = '{NEAR}') as near_count"),
            F.expr(f"count_if(variant = '{FAR}') as far_count"),
            F.expr("count(*) - size(collect_set(neighbor)) as shared"),
            F.expr(
                f"max(score) filter (where variant = '{NEAR}' and rank = 1) as near_best"
            ),
            F.expr(
                f"max(score) filter (where variant = '{FAR}' and rank = 1) as far_best"
            ),
        )
    )
    return matrix.page_ids.join(overlap_stats, "page", "left").selectExpr(
        "page",
        *_zero_if_missing("near_count", "far_count", "shared"),
        "far_best / near_best as best_ratio",
    )


def mutual_far_pairs(
    spark: SparkSession, folder: str, params: Params = DEFAULTS
) -> DataFrame:
    """Find pairs of distant pages that appear in each other's far lists."""
    matrix = EditMatrix.read(spark, folder, params)
    mutual_pairs = find_mutual_pairs(matrix.lists(FAR))
    return with_distance(
        mutual_pairs, matrix.pages, "title", ends=("page_a", "page_b")
    ).select("page_a", "page_b", "rank_ab", "rank_ba", "title_a", "title_b", "km")


def neighbor_hubs(
    spark: SparkSession, folder: str, params: Params = DEFAULTS
) -> DataFrame:
    """Compute each page's in-degree per list variant to find hubs and unreferenced pages."""
    matrix = EditMatrix.read(spark, folder, params)
    inbound_links = matrix.lists(NEAR, FAR).selectExpr(
        "variant", "neighbor as page", "rank"
    )
    all_pages = matrix.page_ids.selectExpr(
        "page", f"explode(array('{NEAR}', '{FAR}')) variant"
    )
    return (
        inbound_links.unionByName(all_pages, allowMissingColumns=True)
        .groupBy("variant", "page")
        .agg(
            F.expr("count(rank) as listed"),
            F.expr("count_if(rank = 1) as listed_first"),
            F.expr("avg(rank) as mean_rank"),
        )
    )


def explain_far_match(
    spark: SparkSession, folder: str, params: Params = DEFAULTS, users: int = 3
) -> DataFrame:
    """Return the top contributing users and their score shares for each page's best far match."""
    vectors = EditMatrix.read(spark, folder, params).vectors(located=True)
    cells = stage(
        vectors.cells.select("user_key", "page", "weight", "unit", "lat", "lng")
    )
    best_matches = find_top_neighbors(
        PageVectors(cells, vectors.grid), 1, [params.far_km]
    )
    shares = (
        lookup_join(cells.select("user_key", "page", "weight"), best_matches, "page")
        .join(
            cells.selectExpr("page as neighbor", "user_key", "unit"),
            ["neighbor", "user_key"],
        )
        .selectExpr("page", "neighbor", "user_key", "weight * unit / score as share")
    )
    order_by = f"{quantize_sql('share', RATIO_DECIMALS)} desc, user_key"
    return top_with_count(
        stage(shares), "page", order_by, users, "shared_users"
    ).selectExpr(
        "page", "rank as place", "neighbor", "user_key", "share", "shared_users"
    )


def snapshot_neighbor_churn(
    spark: SparkSession,
    folder: str,
    params: Params = DEFAULTS,
    before: str = "2024-02-01",
) -> DataFrame:
    """Count neighbors kept, added and dropped per page versus a run on edits before a cutoff."""
    snapshot = Snapshot.read(spark, folder)
    cells = snapshot.cells_around(before)
    previous_cells = cells.filter("earlier > 0").selectExpr(
        "rpageid", "user_key", "earlier as edits"
    )
    current = EditMatrix(cells.drop("earlier", "later"), snapshot.coords, params)
    previous = EditMatrix(previous_cells, snapshot.coords, params)
    new_lists, old_lists = run_concurrently(
        spark, lambda: current.lists(NEAR), lambda: previous.lists(NEAR)
    )

    # Every previous page is also in the current run, so the old lists can be mapped to current ids.
    page_ids = current.page_ids.join(
        previous.page_ids.selectExpr("rpageid", "page as earlier_page"),
        "rpageid",
        "left",
    )
    id_mapping = page_ids.selectExpr("earlier_page as page", "page as now")
    old_lists = enrich_pairs(old_lists, id_mapping, "now").selectExpr(
        "now_a as page", "now_b as old"
    )
    changes = (
        new_lists.selectExpr("page", "neighbor as new")
        .unionByName(old_lists, allowMissingColumns=True)
        .groupBy("page")
        .agg(F.expr("collect_list(new) as new"), F.expr("collect_list(old) as old"))
        .selectExpr(
            "page",
            "size(array_intersect(new, old)) as kept",
            "size(array_except(new, old)) as added",
            "size(array_except(old, new)) as dropped",
        )
    )
    return page_ids.join(changes, "page", "left").selectExpr(
        "rpageid", "page", "earlier_page", *_zero_if_missing("kept", "added", "dropped")
    )


def _zero_if_missing(*count_columns: str) -> list[str]:
    return [f"int(coalesce({name}, 0)) as {name}" for name in count_columns]
