"""Test distances, the route grid and bounding boxes against independent reference formulas."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from odograph.functions.boxes import Box, is_valid_box
from odograph.operators.areas import trips_in_box, trips_in_boxes
from odograph.operators.proximity import proximity_join, proximity_self_join
from odograph.schemas import QUERY_BOXES, TRIPS
from tests import awkward
from tests.support import (
    create_flat_trips_df,
    create_df,
    offset_point,
    collect_rows,
    make_trip,
)


def vincenty_distance_m(start, end):
    """Return the WGS-84 geodesic distance in metres using Vincenty's inverse formula (1975)."""
    semi_major = 6378137.0
    flattening = 1 / 298.257223563
    semi_minor = semi_major * (1 - flattening)
    u1, u2 = (
        math.atan((1 - flattening) * math.tan(math.radians(p[1]))) for p in (start, end)
    )
    s1 = math.sin(u1)
    c1 = math.cos(u1)
    s2 = math.sin(u2)
    c2 = math.cos(u2)
    lon = delta_lon = math.radians(end[0] - start[0])
    for _ in range(8):
        sin_sigma = math.hypot(c2 * math.sin(lon), c1 * s2 - s1 * c2 * math.cos(lon))
        if sin_sigma == 0:
            return 0.0
        cos_sigma = s1 * s2 + c1 * c2 * math.cos(lon)
        sigma = math.atan2(sin_sigma, cos_sigma)
        sin_alpha = c1 * c2 * math.sin(lon) / sin_sigma
        cos_sq_alpha = 1 - sin_alpha**2
        cos_2sigma_m = cos_sigma - 2 * s1 * s2 / cos_sq_alpha if cos_sq_alpha else 0
        c = flattening / 16 * cos_sq_alpha * (4 + flattening * (4 - 3 * cos_sq_alpha))
        second_order_term = cos_sigma * (2 * cos_2sigma_m**2 - 1)
        lon = delta_lon + (1 - c) * flattening * sin_alpha * (
            sigma + c * sin_sigma * (cos_2sigma_m + c * second_order_term)
        )
    u_sq = cos_sq_alpha * (semi_major**2 - semi_minor**2) / semi_minor**2
    a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    third_order_term = (
        b / 6 * cos_2sigma_m * (4 * sin_sigma**2 - 3) * (4 * cos_2sigma_m**2 - 3)
    )
    return (
        semi_minor
        * a
        * (
            sigma
            - b
            * sin_sigma
            * (cos_2sigma_m + b / 4 * (second_order_term - third_order_term))
        )
    )


@pytest.mark.parametrize("radius_m", [2.0, 1000.0, 100_000.0])
def test_proximity_join_returns_exact_pairs_within_geodesic_radius(spark, radius_m):
    rng = random.Random(5)

    def jitter(location):
        return offset_point(
            location, *(rng.uniform(-1.5, 1.5) * radius_m for _ in "xy")
        )

    random_locations = [
        (rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(20)
    ]
    polar_locations = [
        offset_point((20.0, 90.0), 0, -radius_m * steps) for steps in range(1, 20)
    ]
    locations = awkward.LOCATIONS + random_locations + polar_locations
    routes = [
        (jitter(location), jitter(location))
        for location in locations
        for _ in range(40)
    ]
    trips = create_flat_trips_df(
        spark, [make_trip(trip_id, *route) for trip_id, route in enumerate(routes)]
    )
    trips = trips.withColumn("place", F.floor(F.col("id") / 40))

    expected = {}
    for start in range(0, len(routes), 40):
        for a, b in combinations(range(start, start + 40), 2):
            distances = [
                vincenty_distance_m(p, q) for p, q in zip(routes[a], routes[b])
            ]
            if max(distances) <= radius_m:
                expected[a, b] = distances
    assert len(expected) > 1000

    columns = ["id_a", "id_b", "origin_m", "destination_m"]
    actual = collect_rows(
        proximity_self_join(trips, radius_m, ["place"]).select(*columns)
    )
    assert sorted(tuple(sorted(row[:2])) for row in actual) == sorted(expected)
    for *ids, origin_m, destination_m in actual:
        expected_distances = pytest.approx(
            expected[min(ids), max(ids)], abs=1e-5 if radius_m <= 1000 else 0.02
        )
        assert [origin_m, destination_m] == expected_distances
    assert proximity_join(trips, trips, radius_m, ["place"]).count() == 2 * len(
        expected
    ) + len(routes)


@pytest.mark.parametrize(
    "other, is_near",
    [
        ((0.00898, 0), True),
        ((0.00899, 0), False),
        ((0, 0.00904), True),
        ((0, 0.00905), False),
    ],
)
def test_distance_is_ellipsoidal_not_spherical(spark, other, is_near):
    trips = create_flat_trips_df(spark, [make_trip(1, (0.0, 0.0)), make_trip(2, other)])
    assert proximity_self_join(trips, 1000).count() == is_near


@pytest.mark.parametrize("radius_m", [0, -1, 100_001, math.nan])
def test_rejects_invalid_radius(spark, radius_m):
    with pytest.raises(ValueError):
        proximity_self_join(create_flat_trips_df(spark, [make_trip(1)]), radius_m)


def to_unit_vectors(lon, lat):
    lon, lat = np.radians(lon), np.radians(lat)
    return np.array([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


@pytest.mark.parametrize(
    "west, south, east, north",
    [(-120, -30, 50, 70), (150, 20, -100, 60), (176, -85, -177, -78)],
)
def test_box_containment_matches_half_space_intersection(
    spark, west, south, east, north
):
    rng = np.random.default_rng(6)
    lons = rng.uniform(-180, 180, 30_000)
    lats = rng.uniform(-90, 90, 30_000)
    corners = to_unit_vectors([west, east, east, west], [south, south, north, north]).T
    normals = np.cross(corners, np.roll(corners, -1, axis=0))
    expected_ids = np.flatnonzero(
        (normals @ to_unit_vectors(lons, lats) >= 0).all(axis=0)
    ).tolist()
    assert expected_ids

    rows = [
        make_trip(trip_id, None, point) for trip_id, point in enumerate(zip(lons, lats))
    ]
    reversed_bounds = Box(east, north, west, south)
    single_box_result = trips_in_box(create_df(spark, rows, TRIPS), reversed_bounds)
    boxes = create_df(spark, [(1, west, south, east, north)], QUERY_BOXES)
    for result in (
        single_box_result,
        trips_in_boxes(create_flat_trips_df(spark, rows), boxes),
    ):
        assert sorted(row.id for row in result.select("id").collect()) == expected_ids


def test_box_includes_boundary_and_excludes_points_just_outside(spark):
    boundary_points = [(10.0, 40.0), (12.0, 42.0), (10.0, 41.0)]
    outside_points = [(10.0 - 1e-7, 41.0), (12.0, 42.0 + 1e-7), (11.0, 40.0)]
    trips = create_df(
        spark,
        [
            make_trip(trip_id, p, None)
            for trip_id, p in enumerate(boundary_points + outside_points)
        ],
        TRIPS,
    )
    assert sorted(
        row.id for row in trips_in_box(trips, Box(10, 40, 12, 42)).collect()
    ) == [0, 1, 2]


def test_single_box_validation_matches_dataframe_validation(spark):
    boxes = create_df(spark, awkward.make_tables()["query_boxes"], QUERY_BOXES)
    for *bounds, is_valid in boxes.select(*Box._fields, is_valid_box()).collect():
        if is_valid:
            Box(*bounds).shape()
        else:
            with pytest.raises(ValueError):
                Box(*bounds).shape()
