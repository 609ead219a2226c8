"""Geodesic distance calculations.

Short distances on the WGS-84 spheroid use the chord between Earth-centred (ECEF) positions.
Converted to arc length, it is within a micrometre of the geodesic at 1 km and about a centimetre
at 100 km. The chord needs no per-pair trigonometry and no special handling at the poles or the
antimeridian.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from odograph.functions.logic import sum_of
from odograph.functions.points import lon_lat

# WGS-84: equatorial radius, squared eccentricity and mean radius.
EQUATOR_RADIUS_M = 6378137.0
ECCENTRICITY_SQUARED = 6.69437999014e-3
MEAN_RADIUS_M = 6371008.8

# The radius of curvature is smallest along a meridian at the equator.
MIN_CURVATURE_RADIUS_M = EQUATOR_RADIUS_M * (1 - ECCENTRICITY_SQUARED)

MAX_CHORD_DISTANCE_M = 100_000


def unit_vector(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """Convert longitude and latitude to Cartesian coordinates on the unit sphere."""
    lon, lat = F.radians(lon), F.radians(lat)
    cos_lat = F.cos(lat)
    return cos_lat * F.cos(lon), cos_lat * F.sin(lon), F.sin(lat)


def to_ecef(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """Convert longitude and latitude to ECEF coordinates on the spheroid, in metres."""
    x, y, z = unit_vector(lon, lat)
    normal_radius = EQUATOR_RADIUS_M / F.sqrt(1 - ECCENTRICITY_SQUARED * z * z)
    return (
        normal_radius * x,
        normal_radius * y,
        normal_radius * (1 - ECCENTRICITY_SQUARED) * z,
    )


def squared_length(components: Iterable[Column]) -> Column:
    return sum_of(component * component for component in components)


def chord_m(arc_m: float) -> float:
    """Convert a surface distance to a chord length, in metres."""
    return 2 * MEAN_RADIUS_M * math.sin(arc_m / (2 * MEAN_RADIUS_M))


def chord_to_arc_m(squared_chord: Column) -> Column:
    """Convert a squared chord length to a surface distance in metres."""
    return 2 * MEAN_RADIUS_M * F.asin(F.sqrt(squared_chord) / (2 * MEAN_RADIUS_M))


def great_circle_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Return the haversine distance between any two points, using the mean Earth radius."""
    lat_term = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    return 2 * MEAN_RADIUS_M * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))


def trip_length_m() -> Column:
    """Return the great-circle distance between a flat trip's origin and destination."""
    return great_circle_m(*lon_lat("origin"), *lon_lat("destination"))
