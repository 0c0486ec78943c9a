"""Predict a page's location from the locations of similar pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.functions.geo import (
    chord_length,
    distance_km,
    grid_cell,
    has_coordinates,
    latitude_of,
    longitude_of,
    squared_chord_sql,
    unit_vector,
)
from placekin.functions.literals import double
from placekin.operators.joins import broadcast_if_small, lookup_join
from placekin.operators.ranking import top_per_group

# Scores span many orders of magnitude, so vote weights are dampened to let several agreeing
# neighbors outweigh a single strong one. The densest grid cell votes with a fixed score.
VOTE_EXPONENT = 0.25
DENSEST_CELL_SCORE = 0.01

# Coordinate entry errors, mapped to the latitude and longitude expressions that correct them.
COORDINATE_FIXES = {
    "north_south": ("-lat", "lng"),
    "east_west": ("lat", "-lng"),
    "both_signs": ("-lat", "-lng"),
    "swapped": ("lng", "lat"),
}


def predict_locations(
    pages: DataFrame, neighbors: DataFrame, within_km: float
) -> DataFrame:
    """Add `guess_lat` and `guess_lng`, predicted without the page's own location, and `error_km`.

    Each geotagged neighbor votes for all of the page's candidates within `within_km`, and the one
    with the highest weighted vote is selected. The densest grid cell is an additional candidate.
    """
    locations = pages.filter(has_coordinates()).select(
        "page", *unit_vector(), *grid_cell()
    )
    neighbor_locations = lookup_join(
        neighbors, locations.withColumnRenamed("page", "neighbor"), "neighbor"
    )
    candidates = neighbor_locations.unionByName(
        _densest_cell_fallback(pages, locations), allowMissingColumns=True
    )
    return (
        pages.join(_select_top_voted(candidates, within_km), "page", "left")
        .fillna(0, ["x", "y", "z"])
        .withColumns({"guess_lat": latitude_of(), "guess_lng": longitude_of()})
        .withColumn("error_km", distance_km("guess_lat", "guess_lng", "lat", "lng"))
        .drop("x", "y", "z")
    )


def detect_coordinate_errors(
    pages: DataFrame, neighbors: DataFrame, within_km: float
) -> DataFrame:
    """Return pages that are near many more of their similar pages after a coordinate correction.

    Adds the error type (`slip`), `fixed_lat`, `fixed_lng` and the number of similar pages nearby
    (`supporters`). The original coordinate is favored with twice the weight and twice the radius.
    A latitude outside [-90, 90] is invalid, so in that case a swap needs no supporters.
    """
    variants = {"none": ("lat", "lng"), **COORDINATE_FIXES}
    fixes_sql = ", ".join(
        f"'{error_type}', {lat}, {lng}" for error_type, (lat, lng) in variants.items()
    )
    tiebreaker = f"array_position(array{tuple(variants)}, slip)"
    locations = pages.selectExpr(
        "page as neighbor", "lat as entry_lat", "lng as entry_lng"
    )
    bias_factor = "if(slip = 'none', 2, 1)"
    support_counts = (
        pages.filter(has_coordinates())
        .join(lookup_join(neighbors, locations, "neighbor"), "page", "left")
        .selectExpr(
            "*", f"stack({len(variants)}, {fixes_sql}) as (slip, fixed_lat, fixed_lng)"
        )
        .filter("abs(fixed_lat) <= 90")
        .withColumn(
            "km", distance_km("entry_lat", "entry_lng", "fixed_lat", "fixed_lng")
        )
        .groupBy("page", "slip", "fixed_lat", "fixed_lng")
        .agg(
            F.expr(f"count_if(km < {bias_factor} * {double(within_km)}) as supporters")
        )
    )
    best = top_per_group(
        support_counts, "page", f"{bias_factor} * supporters desc, {tiebreaker}", 1
    )
    return pages.join(best.filter("slip != 'none'").drop("rank"), "page")


def _densest_cell_fallback(pages: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the centroid of the densest grid cell as each page's lowest-ranked candidate.

    Odd page IDs use the cell computed from even IDs and vice versa, to avoid target leakage.
    """
    cells = locations.groupBy(F.expr("1 - page % 2 as parity"), "cell_y", "cell_x").agg(
        F.expr("count(*) as pages"),
        *(F.expr(f"float(avg({axis})) as {axis}") for axis in "xyz"),
    )
    densest = top_per_group(cells, "parity", "pages desc, cell_y, cell_x", 1).drop(
        "rank"
    )
    return pages.selectExpr(
        "page",
        "page % 2 as parity",
        "int(null) as rank",
        f"{double(DENSEST_CELL_SCORE)} as score",
    ).join(broadcast_if_small(densest, at_most=2), "parity")


def _select_top_voted(candidates: DataFrame, within_km: float) -> DataFrame:
    """Return (page, x, y, z) of each page's top-voted candidate. Assumes short candidate lists."""
    vote_totals = (
        candidates.withColumn("vote", F.expr(f"pow(score, {double(VOTE_EXPONENT)})"))
        .groupBy("page")
        .agg(F.expr("sort_array(collect_list(struct(rank, vote, x, y, z))) as entries"))
        .selectExpr("*", "explode(entries) as place")
        .selectExpr("page", "place", "explode(entries) as voter")
        .filter(
            f"{squared_chord_sql('voter.', 'place.')} < {double(chord_length(within_km) ** 2)}"
        )
        .groupBy("page", F.expr("place.rank as listed"))
        .agg(
            F.expr("sum(voter.vote) as votes"),
            *(F.expr(f"first(place.{axis}) as {axis}") for axis in "xyz"),
        )
    )
    best = top_per_group(vote_totals, "page", "float(votes) desc, listed nulls last", 1)
    return best.select("page", "x", "y", "z")
