"""Derive dense page IDs, dense user IDs and edit counts from the full revision history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.functions.geo import clamp_latitude
from placekin.functions.users import user_key
from placekin.operators.joins import KeySet, lookup_join
from placekin.operators.ranking import number_rows


def geotagged_ids(coords: DataFrame) -> KeySet:
    """Return the `rpageid` values that have a coordinate record."""
    return KeySet(coords.selectExpr("id as rpageid"), "rpageid")


def count_pages(edits: DataFrame) -> DataFrame:
    """Count edits per page, returning (rpageid, edits)."""
    return edits.groupBy("rpageid").agg(F.expr("count(*) as edits"))


def count_cells(edits: DataFrame) -> DataFrame:
    """Return the sparse page-by-user matrix of edit counts as (rpageid, user_key, edits)."""
    return edits.groupBy("rpageid", user_key()).agg(F.expr("count(*) as edits"))


def compute_marginals(cells: DataFrame, key: str, count_col: str) -> DataFrame:
    """Return total edits and the number of matrix cells (as `count_col`) per page or user."""
    return cells.groupBy(key).agg(
        F.expr("sum(edits) as edits"), F.expr(f"count(*) as {count_col}")
    )


def assign_dense_ids(
    totals: DataFrame, key: str, id_col: str, start: int = 1, by: str = "edits"
) -> DataFrame:
    """Assign sequential IDs by descending total, then by key. ID 0 is reserved for "none"."""
    numbered = number_rows(totals, [F.desc(by), key], "_number", start)
    return numbered.selectExpr("* except (_number)", f"int(_number) as {id_col}")


def with_page_number(
    df: DataFrame, page_ids: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `page`, the dense ID for each row's `rpageid`."""
    return lookup_join(df, page_ids.select("rpageid", "page"), "rpageid", how)


def deduplicate_coordinates(coords: DataFrame) -> DataFrame:
    """Keep the first coordinate record per id, ordered by title, lat and lng with nulls last."""
    min_record_sql = (
        "min(struct(title is null, title, lat is null, lat, lng is null, lng)) as kept"
    )
    deduplicated = coords.groupBy("id").agg(F.expr(min_record_sql))
    return deduplicated.selectExpr("id", "kept.title", "kept.lat", "kept.lng")


def page_table(coords: DataFrame, page_ids: DataFrame) -> DataFrame:
    """Join page IDs to their titles and map coordinates (cast to float, with latitude clamped)."""
    locations = deduplicate_coordinates(coords).withColumn("lat", clamp_latitude("lat"))
    map_coords = locations.selectExpr(
        "id as rpageid", "title", "float(lat) as lat", "float(lng) as lng"
    )
    return page_ids.join(map_coords, "rpageid")
