"""Extract article coordinates from revisions with a namespace (`rpagens`) and markup (`rtext`)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.functions.markup import extract_first_coordinate, strip_comments

IS_ARTICLE = "rpagens = '0'"


def with_coordinate(saves: DataFrame) -> DataFrame:
    """Replace `rtext` with lat and lng, which are null unless the row is a geotagged article."""
    stripped = saves.withColumn(
        "rtext", strip_comments(f"if({IS_ARTICLE}, rtext, null)")
    )
    # Use a generator so extraction runs once per row instead of again in each downstream filter.
    coordinate = F.inline_outer(F.array(extract_first_coordinate("rtext")))
    return stripped.select("*", coordinate).drop("rtext")


def coordinate_records(saves: DataFrame) -> DataFrame:
    """Return (rid, id, title, lat, lng) for each article with a valid coordinate template."""
    geotagged = with_coordinate(saves.filter(IS_ARTICLE)).filter("lat is not null")
    return geotagged.selectExpr("rid", "rpageid as id", "rtitle as title", "lat", "lng")


def get_latest_coordinates(saves: DataFrame) -> DataFrame:
    """Return (id, rid, title, lat, lng) for each page's highest `rid`, in batch or streaming mode.

    Coordinates are extracted before the shuffle to avoid shuffling markup or keeping it in state.
    """
    parsed = with_coordinate(saves.filter("rpageid is not null"))
    latest = F.expr("max_by(struct(rid, rtitle as title, lat, lng), rid) as latest")
    return parsed.groupBy(F.expr("rpageid as id")).agg(latest).select("id", "latest.*")
