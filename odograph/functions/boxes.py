"""Geographic bounding boxes.

A box spans the shorter arc between its two longitudes. Its sides are meridians. Its top and
bottom edges are great-circle arcs between the corners, so they curve towards the nearer pole.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keeps boundary points inside the box despite floating-point error. Roughly 0.1 mm.
_TOLERANCE_DEGREES = 1e-9
_AMBIGUOUS_WIDTHS = (0, 180, 360)


class Box(NamedTuple):
    """A bounding box in degrees. The bounds on each axis may be given in either order."""

    min_lon: float
    min_lat: float
    max_lon: float
    max_lat: float

    @property
    def centre(self) -> tuple[float, float]:
        """The arithmetic midpoint of the bounds, not adjusted for antimeridian crossings."""
        return (self.min_lon + self.max_lon) / 2, (self.min_lat + self.max_lat) / 2

    def shape(self) -> BoxGeometry:
        """Build the box geometry from literal columns. Raises ``ValueError`` for invalid bounds."""
        if not (abs(self.min_lon) <= 180 and abs(self.max_lon) <= 180):
            raise ValueError(f"{self}: longitudes must lie within -180 and 180")
        if abs(self.max_lon - self.min_lon) in _AMBIGUOUS_WIDTHS:
            raise ValueError(f"{self}: longitudes must not differ by 0, 180 or 360")
        if (
            not (abs(self.min_lat) < 90 and abs(self.max_lat) < 90)
            or self.min_lat == self.max_lat
        ):
            raise ValueError(f"{self}: latitudes must differ and lie between the poles")
        return BoxGeometry.of(*(F.lit(float(bound)) for bound in self))


def is_valid_box() -> Column:
    """Check that a row's box bounds are in range and define an unambiguous, non-empty area."""
    min_lon, min_lat, max_lon, max_lat = map(F.col, Box._fields)
    return (
        (F.greatest(F.abs(min_lon), F.abs(max_lon)) <= 180)
        & ~F.abs(max_lon - min_lon).isin(*_AMBIGUOUS_WIDTHS)
        & (F.greatest(F.abs(min_lat), F.abs(max_lat)) < 90)
        & (min_lat != max_lat)
    )


class BoxGeometry(NamedTuple):
    """Geometry of a valid box, precomputed once per box for point-in-box tests.

    ``middle`` is the central meridian and exceeds 180 for some boxes crossing the antimeridian.
    ``south`` and ``north`` are the corner latitudes; the apexes are the edge midpoint latitudes.
    """

    middle: Column
    half_width: Column
    south: Column
    north: Column
    south_apex: Column
    north_apex: Column

    @classmethod
    def of(
        cls, min_lon: Column, min_lat: Column, max_lon: Column, max_lat: Column
    ) -> BoxGeometry:
        lon_diff = F.abs(max_lon - min_lon)
        central_lon = (min_lon + max_lon) / 2 + F.when(lon_diff > 180, 180).otherwise(0)
        half_width = F.least(lon_diff, 360 - lon_diff) / 2
        corner_lats = F.least(min_lat, max_lat), F.greatest(min_lat, max_lat)
        scale = 1 / F.cos(F.radians(half_width))
        apex_lats = (_scale_slope(latitude, scale) for latitude in corner_lats)
        return cls(central_lon, half_width, *corner_lats, *apex_lats)

    @classmethod
    def from_columns(cls) -> BoxGeometry:
        """Build the geometry from columns named after its fields."""
        return cls(*map(F.col, cls._fields))

    def lon_range(self) -> tuple[Column, Column]:
        """Return the west and east bounds. East exceeds 180 if the box crosses the antimeridian."""
        padded_half_width = self.half_width + _TOLERANCE_DEGREES
        return self.middle - padded_half_width, self.middle + padded_half_width

    def lat_range(self) -> tuple[Column, Column]:
        """Return the south and north bounds, accounting for edge curvature."""
        return (
            F.least(self.south, self.south_apex) - _TOLERANCE_DEGREES,
            F.greatest(self.north, self.north_apex) + _TOLERANCE_DEGREES,
        )

    def may_contain(self, lon: Column, lat: Column) -> Column:
        """Build a coarse prefilter from simple comparisons, for Parquet predicate pushdown."""
        west, east = self.lon_range()
        in_lon_range = (
            lon.between(west, east) | (lon <= east - 360) | (lon >= west + 360)
        )
        return in_lon_range & lat.between(*self.lat_range())

    def contains(self, lon: Column, lat: Column) -> Column:
        """Check whether a point is inside the box or on its boundary. False for a null point."""
        lon_offset = self._offset(lon)
        scale = F.cos(F.radians(lon_offset))
        above_bottom = (lat >= F.greatest(self.south, self.south_apex)) | (
            lat >= _scale_slope(self.south_apex, scale) - _TOLERANCE_DEGREES
        )
        below_top = (lat <= F.least(self.north, self.north_apex)) | (
            lat <= _scale_slope(self.north_apex, scale) + _TOLERANCE_DEGREES
        )
        return lon.isNotNull() & self._alongside(lon_offset) & above_bottom & below_top

    def rectangle_contains(self, lon: Column, lat: Column) -> Column:
        """Like ``contains``, but treat the top and bottom edges as lines of constant latitude."""
        in_lat_range = lat.between(self.south, self.north)
        return lon.isNotNull() & self._alongside(self._offset(lon)) & in_lat_range

    def _offset(self, lon: Column) -> Column:
        return 180 - F.abs(F.abs(lon - self.middle) % 360 - 180)

    def _alongside(self, lon_offset: Column) -> Column:
        return lon_offset <= self.half_width + _TOLERANCE_DEGREES


def _scale_slope(latitude: Column, factor: Column) -> Column:
    """Return the latitude whose tangent is ``factor * tan(latitude)``.

    Along a great circle, tan(latitude) is proportional to cos(longitude offset from the apex).
    """
    return F.degrees(F.atan(F.tan(F.radians(latitude)) * factor))
