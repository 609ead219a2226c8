"""A spatial grid index for matching routes within a radius at both origin and destination.

The globe is divided into latitude bands, and each band into as many roughly square cells as fit
(Gray, Nieto-Santisteban and Szalay, "The Zones Algorithm", 2006). Cells are wide enough that a
point's search window overlaps only the cells containing its four corners. A route's *home* is the
pair of its origin cell and destination cell.

The expressions are large and most jobs use them several times, so they are cached.
"""

from __future__ import annotations

import math
from functools import cache, cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from odograph.functions import earth
from odograph.functions.logic import all_of
from odograph.functions.points import lon_lat
from odograph.schemas import ENDPOINTS

END_AXES = {end: tuple(f"{end}_{axis}" for axis in "xyz") for end in ENDPOINTS}
AXES = (*END_AXES["origin"], *END_AXES["destination"])

# Wider cells reduce probe-side replication but produce more false-positive candidate pairs.
_RADII_PER_CELL = 4.1
_ROUNDING_MARGIN = 1.001


@cache
def positions(suffix: str = "") -> dict[str, Column]:
    """Compute the ECEF ``AXES`` of a route with both endpoints. Column names end in ``suffix``."""
    points = (
        [F.col(f"{end}_{axis}{suffix}") for axis in ("lon", "lat")] for end in ENDPOINTS
    )
    coords = (coord for point in points for coord in earth.to_ecef(*point))
    # Make these non-nullable, or Catalyst inlines each one into a null check before every join.
    return {
        axis + suffix: F.coalesce(coord, F.lit(0.0))
        for axis, coord in zip(AXES, coords)
    }


@cache
def squared_chord(end: str) -> Column:
    """Return the squared chord length between the ``_a`` and ``_b`` ECEF positions of ``end``."""
    return earth.squared_length(
        F.col(f"{axis}_a") - F.col(f"{axis}_b") for axis in END_AXES[end]
    )


@cache
def distances() -> dict[str, Column]:
    return {f"{end}_m": earth.chord_to_arc_m(squared_chord(end)) for end in ENDPOINTS}


class RouteGrid:
    """A spatial grid sized for a given search radius."""

    def __init__(self, radius_m: float):
        if not 0 < radius_m <= earth.MAX_CHORD_DISTANCE_M:
            limit = earth.MAX_CHORD_DISTANCE_M
            raise ValueError(
                f"the radius must be above 0 and at most {limit} m, not {radius_m}"
            )
        self.radius_m = float(radius_m)
        self.chord_m = earth.chord_m(radius_m)
        self._band_degrees = math.degrees(
            _RADII_PER_CELL * radius_m / earth.MIN_CURVATURE_RADIUS_M
        )

    @cached_property
    def home_cells(self) -> list[Column]:
        """The cell id of each endpoint."""
        return [self._cells(lat, [lon])[0] for lon, lat in map(lon_lat, ENDPOINTS)]

    @cached_property
    def cells_in_reach(self) -> list[Column]:
        """The cells to probe per endpoint, within the ``reach_m`` column (at most two radii)."""
        lat_delta = F.col("reach_m") * math.degrees(
            _ROUNDING_MARGIN / earth.MIN_CURVATURE_RADIUS_M
        )
        probe_cells = []
        for lon, lat in map(lon_lat, ENDPOINTS):
            lon_delta = lat_delta / _parallel_scale(F.abs(lat) + lat_delta)
            lon_bounds = [lon - lon_delta, lon + lon_delta]
            corner_cells = self._cells(lat - lat_delta, lon_bounds) + self._cells(
                lat + lat_delta, lon_bounds
            )
            probe_cells.append(F.array(*corner_cells))
        return probe_cells

    @cached_property
    def are_near(self) -> Column:
        """The exact distance predicate: two routes are within the radius at both endpoints."""
        return all_of(squared_chord(end) <= self.chord_m**2 for end in ENDPOINTS)

    def _cells(self, lat: Column, lons: list[Column]) -> list[Column]:
        band = F.rint(lat / self._band_degrees)
        # Size cells for the highest latitude of any search window that overlaps this band.
        lon_scale = _parallel_scale((F.abs(band) + 1.5) * self._band_degrees)
        n_cells = F.greatest(F.floor(lon_scale * (360 / self._band_degrees)), F.lit(1))
        return [
            F.xxhash64(
                band.cast("bigint"), F.pmod(F.floor(lon / 360 * n_cells + 0.5), n_cells)
            )
            for lon in lons
        ]


@cache
def route_grid(radius_m: float) -> RouteGrid:
    return RouteGrid(radius_m)


def _parallel_scale(lat: Column) -> Column:
    """Return a parallel's length relative to the equator, clamped above 0 at and past a pole."""
    return F.greatest(F.cos(F.radians(lat)), F.lit(1e-12))
