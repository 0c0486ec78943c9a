"""Geographic reports on page locations, neighbor links and user edit activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekin.functions.geo import (
    GRID_COLUMNS,
    GRID_ROWS,
    distance_km,
    grid_cell,
    has_coordinates,
)
from placekin.functions.literals import double
from placekin.operators.joins import lookup_join
from placekin.operators.nearest import find_nearest_neighbors
from placekin.operators.neighbors import enrich_pairs
from placekin.operators.staging import stage
from placekin.params import DEFAULTS, FAR, Params
from placekin.plans.snapshot import EditMatrix, Snapshot


def nearest_pages(
    spark: SparkSession, folder: str, params: Params = DEFAULTS
) -> DataFrame:
    """Find each geotagged page's nearest pages by distance, as a baseline for similarity lists."""
    places = (
        Snapshot.read(spark, folder)
        .pages.filter(has_coordinates())
        .select("page", "lat", "lng")
    )
    return find_nearest_neighbors(stage(places), params.neighbors)


def geo_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    """Return page count, edit count and most edited page per cell of a five-degree world grid."""
    all_grid_cells = spark.range(GRID_ROWS * GRID_COLUMNS, numPartitions=1).selectExpr(
        f"int(id div {GRID_COLUMNS}) as cell_y", f"int(id % {GRID_COLUMNS}) as cell_x"
    )
    return (
        _with_grid_cell(Snapshot.read(spark, folder).pages)
        .unionByName(all_grid_cells, allowMissingColumns=True)
        .groupBy("cell_y", "cell_x")
        .agg(
            F.expr("count(page) as page_count"),
            F.expr("coalesce(sum(edits), 0) as edits"),
            F.expr("min(page) as top_page"),
        )
    )


def far_link_flows(
    spark: SparkSession, folder: str, params: Params = DEFAULTS
) -> DataFrame:
    """Aggregate far links by source and target grid cell to show which regions share editors."""
    matrix = EditMatrix.read(spark, folder, params)
    links = enrich_pairs(
        matrix.lists(FAR), _with_grid_cell(matrix.places), "cell_y", "cell_x"
    )
    group_keys = (
        "cell_y_a as from_y",
        "cell_x_a as from_x",
        "cell_y_b as to_y",
        "cell_x_b as to_x",
    )
    return links.groupBy(*map(F.expr, group_keys)).agg(
        F.expr("count(*) as links"),
        F.expr("count_if(rank = 1) as first_links"),
        F.expr("avg(score) as mean_score"),
    )


def user_footprint(
    spark: SparkSession, folder: str, params: Params = DEFAULTS
) -> DataFrame:
    """Find each user's most edited geotagged page and summarise their edits' distances from it."""
    matrix = EditMatrix.read(spark, folder, params)
    places = matrix.places.filter(has_coordinates())
    cells = stage(lookup_join(matrix.cells, places, "rpageid").drop("rpageid"))
    home_pages = cells.groupBy("user_key").agg(
        F.expr("min(struct(-edits, page, lat, lng)) as home")
    )
    return (
        lookup_join(cells, home_pages, "user_key")
        .withColumn("km", distance_km("home.lat", "home.lng", "lat", "lng"))
        .groupBy("user_key")
        .agg(
            F.expr("sum(edits) as edits"),
            F.expr("min(home.page) as home_page"),
            F.expr("max(km) as max_km"),
            F.expr(
                f"sum(if(km >= {double(params.far_km)}, edits, 0)) / sum(edits) as far_share"
            ),
        )
    )


def _with_grid_cell(pages: DataFrame) -> DataFrame:
    return pages.filter(has_coordinates()).select("*", *grid_cell())
