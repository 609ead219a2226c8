"""Spatial queries for trips that start or end in bounding boxes.

Trips are joined to a table of boxes on a tile key. Each box is exploded into the tiles it covers
and each endpoint is mapped to its tile, so a trip is tested only against nearby boxes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions.boxes import Box, BoxGeometry, is_valid_box
from odograph.functions.clock import trip_week
from odograph.functions.logic import any_of
from odograph.functions.points import (
    flatten_points,
    has_point,
    has_route,
    lon_lat,
    is_valid_lon_lat,
    stored_lon_lat,
)
from odograph.operators import regions, weekly
from odograph.operators.joins import lookup_join
from odograph.operators.ordering import top_per_group
from odograph.schemas import ENDPOINTS

# Boxes up to _SMALL_BOX_DEGREES across use fine tiles. At either size a box covers under 400 tiles.
_FINE_TILE_DEGREES = 0.5
_COARSE_TILE_DEGREES = 10.0
_SMALL_BOX_DEGREES = 8


def trips_in_box(stored_trips: DataFrame, box: Box, planar: bool = False) -> DataFrame:
    """Return the trips with an endpoint in ``box``, with their points flattened.

    Adds ``origin_inside`` and ``destination_inside``. If ``planar``, the top and bottom of the box
    are parallels rather than great-circle arcs.
    """
    geometry = box.shape()
    contains = geometry.rectangle_contains if planar else geometry.contains
    points = {f"{endpoint}_inside": stored_lon_lat(endpoint) for endpoint in ENDPOINTS}
    candidates = stored_trips.filter(
        any_of(geometry.may_contain(*point) for point in points.values())
    )
    inside_flags = {
        name: is_valid_lon_lat(*point).eqNullSafe(True) & contains(*point)
        for name, point in points.items()
    }
    return flatten_points(
        candidates.withColumns(inside_flags).filter(any_of(map(F.col, inside_flags)))
    )


def weekly_box_report(
    stored_trips: DataFrame,
    box: Box,
    limit: int | None = 100,
    region_list: weekly.RegionListMode = weekly.RegionListMode.PER_TRIP,
    planar: bool = False,
) -> DataFrame:
    """Run ``weekly.build_weekly_report`` on the trips in ``box`` and add the box's centre."""
    report = weekly.build_weekly_report(
        trips_in_box(stored_trips, box, planar), ",", limit, region_list
    )
    lon, lat = box.centre
    return report.select(
        "regions",
        F.lit(lon).alias("bounding_box_longitude"),
        F.lit(lat).alias("bounding_box_latitude"),
        "week_start",
        "weekly_avg_trips",
    )


def trips_in_boxes(
    trips: DataFrame,
    boxes: DataFrame,
    contains: Callable[[BoxGeometry, Column, Column], Column] = BoxGeometry.contains,
) -> DataFrame:
    """Return one row per valid box and trip with an endpoint in it. ``trips`` may be streaming.

    Adds ``box_id``, the ``BoxGeometry`` columns, ``origin_inside`` and ``destination_inside``.
    """
    endpoint_tiles = [
        F.when(
            has_point(endpoint),
            F.struct(
                F.lit(endpoint == "origin").alias("by_origin"),
                _endpoint_tile_key(endpoint, tile_size).alias("tile"),
            ),
        )
        for endpoint in ENDPOINTS
        for tile_size in (_FINE_TILE_DEGREES, _COARSE_TILE_DEGREES)
    ]
    trip_tiles = trips.select("*", F.inline(F.array(*endpoint_tiles))).filter(
        F.col("tile").isNotNull()
    )
    geometry = BoxGeometry.from_columns()
    inside_flags = {
        f"{endpoint}_inside": contains(geometry, *lon_lat(endpoint))
        for endpoint in ENDPOINTS
    }
    candidates = lookup_join(trip_tiles, _box_tiles(boxes), ["tile"]).withColumns(
        inside_flags
    )

    # A trip with both endpoints inside matches the box twice. Deduplicate to the origin match.
    origin_inside, destination_inside = map(F.col, inside_flags)
    is_primary_match = F.when(origin_inside, F.col("by_origin")).otherwise(
        ~F.col("by_origin") & destination_inside
    )
    return candidates.filter(is_primary_match).drop("by_origin", "tile")


def fill_missing_boxes(
    results: DataFrame, boxes: DataFrame, *count_columns: str
) -> DataFrame:
    """Left join all valid boxes to ``results``, filling nulls in ``count_columns`` with 0."""
    valid_boxes = boxes.filter(is_valid_box()).select("box_id")
    return valid_boxes.join(results, "box_id", "left").fillna(0, list(count_columns))


def weekly_average_per_box(trips: DataFrame, boxes: DataFrame) -> DataFrame:
    averages = weekly.compute_weekly_average(trips_in_boxes(trips, boxes), ["box_id"])
    return fill_missing_boxes(averages, boxes, "trips", "weeks")


def weekly_trips_per_box(
    trips: DataFrame, boxes: DataFrame, limit: int = 100
) -> DataFrame:
    """Count trips and distinct regions per box and week, for each box's latest ``limit`` weeks."""
    region_counts = weekly.count_weekly_trips(
        trips_in_boxes(trips, boxes), "box_id", "region"
    )
    weekly_counts = region_counts.groupBy("box_id", "week_start").agg(
        F.sum("trips").alias("trips"), F.count("region").alias("region_count")
    )
    centres = boxes.select(
        "box_id",
        ((F.col("min_lon") + F.col("max_lon")) / 2).alias("centre_lon"),
        ((F.col("min_lat") + F.col("max_lat")) / 2).alias("centre_lat"),
    )
    latest_weeks = top_per_group(
        weekly_counts, ["box_id"], weekly.latest_week_first(), limit
    )
    return latest_weeks.join(centres, "box_id").select(
        "box_id", "week_start", "centre_lon", "centre_lat", "trips", "region_count"
    )


def compare_edges(trips: DataFrame, boxes: DataFrame) -> DataFrame:
    """Count the trips inside each box's geodesic boundary, its planar boundary, and both."""

    def either_contains(geometry: BoxGeometry, lon: Column, lat: Column) -> Column:
        return geometry.rectangle_contains(lon, lat) | geometry.contains(lon, lat)

    geometry = BoxGeometry.from_columns()
    matches = trips_in_boxes(trips, boxes, either_contains).select(
        "box_id",
        any_of(geometry.contains(*lon_lat(endpoint)) for endpoint in ENDPOINTS).alias(
            "geodesic"
        ),
        any_of(
            geometry.rectangle_contains(*lon_lat(endpoint)) for endpoint in ENDPOINTS
        ).alias("planar"),
    )
    geodesic = F.col("geodesic")
    planar = F.col("planar")
    conditions = {
        "geodesic_trips": geodesic,
        "planar_trips": planar,
        "both_trips": geodesic & planar,
    }
    counts = matches.groupBy("box_id").agg(
        *(F.count_if(cond).alias(name) for name, cond in conditions.items())
    )
    results = boxes.select("box_id", is_valid_box().alias("usable")).join(
        counts, "box_id", "left"
    )
    is_valid = F.col("usable")
    return results.withColumns(
        {name: F.when(is_valid, F.zeroifnull(name)) for name in conditions}
    )


def count_box_flows(trips: DataFrame, boxes: DataFrame) -> DataFrame:
    """Count trips per origin and destination box, in total and on average per week with trips.

    Where many boxes overlap, one trip matches a very large number of box pairs. Trips are therefore
    pre-aggregated by their origin and destination box sets before those are exploded into pairs.
    """
    matches = trips_in_boxes(
        weekly.filter_dated_trips(trips).filter(has_route()), boxes
    )
    box_columns = [f"{endpoint}_box_id" for endpoint in ENDPOINTS]
    box_sets = (
        F.sort_array(
            F.collect_list(F.when(F.col(f"{endpoint}_inside"), F.col("box_id")))
        ).alias(column)
        for endpoint, column in zip(ENDPOINTS, box_columns)
    )
    per_trip = matches.groupBy("id", trip_week()).agg(*box_sets)
    counts = per_trip.groupBy(*box_columns, "week_start").count()
    for column in box_columns:
        counts = counts.withColumn(column, F.explode(column))
    total = F.sum("count")
    return counts.groupBy(*box_columns).agg(
        total.alias("trips"),
        (total / F.count_distinct("week_start")).alias("weekly_average"),
    )


def busiest_regions_per_box(
    trips: DataFrame, boxes: DataFrame, n: int = 2
) -> DataFrame:
    """Return each box's top ``n`` non-null regions by trip count, with their latest trip in it."""
    matches = trips_in_boxes(trips.filter(F.col("region").isNotNull()), boxes)
    activity = regions.summarise_region_activity(matches, "box_id")
    ranked = top_per_group(
        activity, ["box_id"], regions.region_count_order(), n, rank="region_rank"
    )
    return ranked.select(
        "box_id", "region_rank", "region", "region_count", "datasource", "datetime"
    )


def _box_tiles(boxes: DataFrame) -> DataFrame:
    geometry_columns = BoxGeometry.of(*map(F.col, Box._fields))._asdict()
    geometry = BoxGeometry.from_columns()
    (west, east), (south, north) = geometry.lon_range(), geometry.lat_range()
    is_small = F.greatest(east - west, north - south) <= _SMALL_BOX_DEGREES
    tile_size = F.col("size")
    return (
        boxes.filter(is_valid_box())
        .withColumns(geometry_columns)
        .withColumn(
            "size", F.when(is_small, _FINE_TILE_DEGREES).otherwise(_COARSE_TILE_DEGREES)
        )
        .withColumn(
            "x",
            F.explode(F.sequence(F.floor(west / tile_size), F.floor(east / tile_size))),
        )
        .withColumn(
            "y",
            F.explode(
                F.sequence(F.floor(south / tile_size), F.floor(north / tile_size))
            ),
        )
        .select(
            "box_id",
            *geometry_columns,
            _tile_key(tile_size, F.col("x"), F.col("y")).alias("tile"),
        )
    )


def _endpoint_tile_key(endpoint: str, tile_size: float) -> Column:
    lon, lat = lon_lat(endpoint)
    return _tile_key(
        F.lit(tile_size), F.floor(lon / tile_size), F.floor(lat / tile_size)
    )


def _tile_key(tile_size: Column, x: Column, y: Column) -> Column:
    return F.xxhash64(tile_size, F.pmod(x, (360 / tile_size).cast("bigint")), y)
