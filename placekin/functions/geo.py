"""Spherical geometry helpers. Angles are in degrees and distances in kilometres."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from placekin.functions.literals import double

# Earth radius used for distances, and the maximum latitude the map can render.
EARTH_RADIUS_KM = 6373.0
MAX_LATITUDE = 89.999

GRID_DEGREES = 5
GRID_ROWS = 180 // GRID_DEGREES
GRID_COLUMNS = 360 // GRID_DEGREES


def clamp_latitude(lat: str) -> Column:
    """Clamp a latitude to +/- MAX_LATITUDE, leaving null and NaN unchanged."""
    limit = double(MAX_LATITUDE)
    return F.expr(
        f"if(abs({lat}) > {limit} and not isnan({lat}), sign({lat}) * {limit}, {lat})"
    )


def has_coordinates(lat: str = "lat", lng: str = "lng") -> Column:
    """Return whether both coordinates are finite. The result is never null."""
    return F.expr(f"coalesce({_all_finite_sql(lat, lng)}, false)")


def distance_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine great-circle distance, or null unless all four inputs are finite."""
    lat_term, lng_term = (
        f"pow(sin((radians({end}) - radians({start})) / 2), 2)"
        for start, end in ((lat_a, lat_b), (lng_a, lng_b))
    )
    haversine = (
        f"{lat_term} + cos(radians({lat_a})) * cos(radians({lat_b})) * {lng_term}"
    )
    km = f"{double(2 * EARTH_RADIUS_KM)} * asin(sqrt(least(greatest({haversine}, 0D), 1D)))"
    return F.expr(f"if({_all_finite_sql(lat_a, lng_a, lat_b, lng_b)}, {km}, null)")


def grid_cell(lat: str = "lat", lng: str = "lng") -> list[Column]:
    """Return cell_y and cell_x for finite coordinates. Origin is south-west; longitudes wrap."""
    row = f"floor({lat} / {GRID_DEGREES}) + {GRID_ROWS // 2}"
    col = f"floor(double({lng}) % 360 / {GRID_DEGREES}) + {GRID_COLUMNS // 2}"
    return [
        F.expr(f"int({row}) cell_y"),
        F.expr(f"int(pmod({col}, {GRID_COLUMNS})) cell_x"),
    ]


def unit_vector(lat: str = "lat", lng: str = "lng") -> list[Column]:
    """Return the x, y and z columns on the unit sphere; null unless both inputs are finite."""
    axes = {
        "x": f"cos(radians({lat})) * cos(radians({lng}))",
        "y": f"cos(radians({lat})) * sin(radians({lng}))",
        "z": f"sin(radians({lat}))",
    }
    is_finite = _all_finite_sql(lat, lng)
    return [
        F.expr(f"if({is_finite}, {value}, null) as {axis}")
        for axis, value in axes.items()
    ]


def latitude_of(x: str = "x", y: str = "y", z: str = "z") -> Column:
    """Return the latitude of a Cartesian direction vector."""
    return F.expr(f"degrees(atan2({z}, hypot({x}, {y})))")


def longitude_of(x: str = "x", y: str = "y") -> Column:
    """Return the longitude of a Cartesian direction vector."""
    return F.expr(f"degrees(atan2({y}, {x}))")


def squared_chord_sql(prefix_a: str, prefix_b: str) -> str:
    """Build SQL for the squared chord distance between two vectors, given their column prefixes.

    This ranks pairs in the same order as great-circle distance without per-pair trigonometry.
    """
    deltas = [f"({prefix_a}{axis} - {prefix_b}{axis})" for axis in "xyz"]
    return "(" + " + ".join(f"{delta} * {delta}" for delta in deltas) + ")"


def chord_length(km: float) -> float:
    """Convert a great-circle distance to a chord length on the unit sphere.

    Beyond the antipodal distance the result keeps increasing, so it exceeds any actual chord.
    """
    angle = km / EARTH_RADIUS_KM
    return 2 * math.sin(angle / 2) if angle <= math.pi else angle


def _all_finite_sql(*values: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return " and ".join(f"abs({value}) < double('inf')" for value in values)
