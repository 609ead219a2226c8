"""Point expressions: storage format, WKT conversion and grid cell indexing.

Tables store a point as ``struct<lon, lat>`` in WGS-84 degrees. Operators work on *flat trips*,
which have the four ``schemas.ROUTE_COLUMNS`` instead, null where a point is missing.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions.logic import all_of, sum_of
from odograph.schemas import ENDPOINTS, ROUTE_COLUMNS

ROUTE_CELLS = ("origin_x", "origin_y", "destination_x", "destination_y")

# A 2D point in well-known text (WKT), longitude first.
_NUMBER_PATTERN = r"([+-]?(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?)"
_WKT_POINT_PATTERN = (
    rf"(?i)\A *(?:SRID=4326;)?POINT *\( *{_NUMBER_PATTERN} +{_NUMBER_PATTERN} *\) *\z"
)

# Shifts and masks that spread the low 15 bits four positions apart for Z-order interleaving.
_BIT_SPREAD = (
    (24, 0x000000FF000000FF),
    (12, 0x000F000F000F000F),
    (6, 0x0303030303030303),
    (3, 0x1111111111111111),
)
_Z_ORDER_STEPS = 2**15 - 1


def lon_lat(end: str) -> tuple[Column, Column]:
    """Return the coordinates of a flat trip's origin or destination."""
    return F.col(f"{end}_lon"), F.col(f"{end}_lat")


def stored_lon_lat(end: str) -> tuple[Column, Column]:
    """Return the unvalidated coordinates of a stored trip's origin or destination."""
    return F.col(f"{end}_coord.lon"), F.col(f"{end}_coord.lat")


def is_valid_lon_lat(lon: Column, lat: Column) -> Column:
    """Check that coordinates are in range. Null, NaN and out-of-range values give false or null."""
    return lon.between(-180, 180) & lat.between(-90, 90)


def has_point(end: str) -> Column:
    return F.col(f"{end}_lon").isNotNull()


def has_route() -> Column:
    """Check whether a flat trip has both an origin and a destination."""
    return all_of(has_point(end) for end in ENDPOINTS)


def flatten_points(trips: DataFrame) -> DataFrame:
    """Flatten point structs into lon/lat columns. Both columns are null for an invalid point."""
    flat_columns = {f"{end}_coord": _flatten_point(end) for end in ENDPOINTS}
    return trips.select(
        *(column for name in trips.columns for column in flat_columns.get(name, [name]))
    )


@cache
def _flatten_point(end: str) -> list[Column]:
    lon, lat = stored_lon_lat(end)
    is_valid = is_valid_lon_lat(lon, lat)
    return [
        F.when(is_valid, lon).alias(f"{end}_lon"),
        F.when(is_valid, lat).alias(f"{end}_lat"),
    ]


def nest_points(trips: DataFrame) -> DataFrame:
    """Nest lon/lat columns into point structs for storage."""
    points = {}
    for end in ENDPOINTS:
        lon, lat = lon_lat(end)
        point = F.struct(lon.alias("lon"), lat.alias("lat"))
        points[f"{end}_coord"] = F.when(has_point(end), point)
    return trips.withColumns(points).drop(*ROUTE_COLUMNS)


def parse_point(wkt: Column) -> tuple[Column, Column]:
    """Parse WKT ``POINT (lon lat)`` into coordinates. The longitude is null for other input."""
    lon = F.regexp_extract(wkt, _WKT_POINT_PATTERN, 1)
    lat = F.substring_index(F.rtrim(wkt, F.lit(" )")), " ", -1)
    return lon.try_cast("double"), lat.try_cast("double")


def format_point(lon: Column, lat: Column) -> Column:
    """Format as WKT ``POINT (lon lat)``, with enough precision for the doubles to round-trip."""
    return F.concat(
        F.lit("POINT ("), lon.cast("string"), F.lit(" "), lat.cast("string"), F.lit(")")
    )


def grid_cell_index(degrees: Column, cells_per_degree: float = 1) -> Column:
    """Return the grid cell index along one axis."""
    return F.floor(degrees * cells_per_degree).cast("int")


def origin_cell(cells_per_degree: int = 1) -> list[Column]:
    """Return the grid cell of a trip's origin, as ``cell_x`` and ``cell_y``."""
    lon, lat = lon_lat("origin")
    return [
        grid_cell_index(lon, cells_per_degree).alias("cell_x"),
        grid_cell_index(lat, cells_per_degree).alias("cell_y"),
    ]


def route_cells(cells_per_degree: int) -> list[Column]:
    """Return the grid cells of a trip's origin and destination, as the ``ROUTE_CELLS`` columns."""
    return [
        grid_cell_index(F.col(coordinate), cells_per_degree).alias(name)
        for coordinate, name in zip(ROUTE_COLUMNS, ROUTE_CELLS)
    ]


@cache
def route_curve() -> Column:
    """Compute a route's Z-order key, so that routes with nearby endpoints sort together."""
    spread_bits = []
    for dimension, name in enumerate(ROUTE_COLUMNS):
        span = 360 if name.endswith("lon") else 180
        degrees = F.coalesce(F.col(name), F.lit(0.0))
        bits = F.floor((degrees / span + 0.5) * _Z_ORDER_STEPS)
        for shift, mask in _BIT_SPREAD:
            bits = (bits * (1 + 2**shift)).bitwiseAND(mask)
        spread_bits.append(F.shiftleft(bits, len(ROUTE_COLUMNS) - 1 - dimension))
    return sum_of(spread_bits)
