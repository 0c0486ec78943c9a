"""Exact k-nearest-neighbor search on the sphere, using a single spatial join.

1. Pages with identical coordinates share one query, and only their lowest IDs can be neighbors.
2. Adjacent points on a Z-order curve give an upper bound on each query's search radius.
3. Each query is joined to the grid cubes its search ball overlaps, with cubes sized to its radius.
   Candidates are kept only in cubes that are queried, and dense cubes are split into blocks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placekin.functions.geo import distance_km, squared_chord_sql, unit_vector
from placekin.functions.literals import double_array
from placekin.functions.rounding import KM_DECIMALS, quantize_sql
from placekin.operators.joins import block_join, lookup_join
from placekin.operators.ranking import top_per_group
from placekin.operators.staging import stage

# Radii (unit-sphere chord lengths) are padded by a few millimeters to include ties after rounding.
RADIUS_MARGIN = 1e-9
DIAMETER = 2.0


def find_nearest_neighbors(locations: DataFrame, limit: int) -> DataFrame:
    """Return (page, rank, neighbor, km) for geotagged (page, lat, lng); ties go to the lower ID."""
    wanted = limit + 1
    points = top_per_group(locations, "lat, lng", "page", wanted).select(
        "*", *unit_vector()
    )
    z_ordered = points.orderBy(_z_order_index())
    schema = z_ordered.withColumn("radius", F.lit(0.0)).schema
    points = stage(z_ordered.mapInArrow(partial(_add_radius, wanted=wanted), schema))

    order_by = f"{quantize_sql('km', KM_DECIMALS)}, neighbor"
    neighbors_by_location = (
        top_per_group(_find_within_radius(points), "spot", order_by, wanted)
        .groupBy("spot", "lat", "lng")
        .agg(F.expr("sort_array(collect_list(struct(rank, neighbor, km))) as around"))
    )
    neighbors_sql = (
        f"slice(filter(around, entry -> entry.neighbor != page), 1, {limit})"
    )
    return (
        lookup_join(locations, neighbors_by_location, ["lat", "lng"])
        .selectExpr("page", f"posexplode({neighbors_sql}) as (pos, entry)")
        .selectExpr("page", "pos + 1 as rank", "entry.neighbor", "entry.km")
    )


def _z_order_index() -> Column:
    """Return the Z-order index. Parsing binary digits as base 4 spaces them for interleaving."""
    lat_bits, lng_bits = (
        f"bigint(conv(bin(floor({fraction} * (1 << 30))), 4, 10))"
        for fraction in ("(double(lat) + 90) / 360", "pmod(double(lng), 360) / 360")
    )
    return F.expr(f"{lat_bits} * 2 + {lng_bits}")


def _add_radius(
    batches: Iterator[pa.RecordBatch], wanted: int
) -> Iterator[pa.RecordBatch]:
    """Add `radius`, the chord length covering `wanted` rows in a row's window, including itself."""
    half_window = 2 * wanted
    preceding = padding = np.full((3, half_window), np.inf)
    for batch in batches:
        points = np.array([batch[axis].to_numpy() for axis in "xyz"])
        buffered = np.hstack([preceding, points])
        windows = sliding_window_view(
            np.hstack([buffered, padding]), 2 * half_window + 1, axis=1
        )
        squared_distances = ((windows - points[:, :, None]) ** 2).sum(axis=0)
        radius = np.sqrt(np.partition(squared_distances, wanted - 1)[:, wanted - 1])
        yield batch.append_column(
            "radius", pa.array(radius.clip(max=DIAMETER) + RADIUS_MARGIN)
        )
        preceding = buffered[:, -half_window:]


def _find_within_radius(points: DataFrame) -> DataFrame:
    """Return (spot, lat, lng, neighbor, km) for points in range of each location's first page."""
    # Cubes are at least as wide as the search ball, so it overlaps at most two along each axis.
    queries = points.filter("rank = 1").withColumn(
        "width", F.expr("pow(2, ceil(log2(2 * radius)))")
    )
    widths = queries.selectExpr("collect_set(width)").first()[0]
    for axis in "xyz":
        cube_range = f"sequence(floor(({axis} - radius) / width), floor(({axis} + radius) / width))"
        queries = queries.withColumn(f"cube_{axis}", F.expr(f"explode({cube_range})"))
    join_keys = ["cube_x", "cube_y", "cube_z", "width"]
    query_cubes = queries.selectExpr(
        *join_keys, "page as spot", "lat", "lng", *"xyz", "radius"
    )
    candidates = points.withColumn(
        "width", F.expr(f"explode({double_array(widths)})")
    ).selectExpr(
        *(f"floor({axis} / width) as cube_{axis}" for axis in "xyz"),
        "width",
        "struct(page, lat, lng, x, y, z) as site",
    )
    return (
        block_join(query_cubes, candidates, join_keys)
        .filter(f"{squared_chord_sql('', 'site.')} <= radius * radius")
        .withColumn("km", distance_km("lat", "lng", "site.lat", "site.lng"))
        .selectExpr("spot", "lat", "lng", "site.page as neighbor", "km")
    )
