"""Partition and cluster a trip table by location so that area queries can skip most of the data.

Trips whose points lie in one 30-degree zone are stored in that zone's partition. The few that cross
zones go to a catch-all partition, along with all trips appended later. Each partition is sorted by
a Z-order curve over both endpoints, which keeps the Parquet min/max statistics selective for both
origin and destination, so a single copy of the data serves lookups on either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph import schemas
from odograph.functions.boxes import Box
from odograph.functions.points import lon_lat, route_curve
from odograph.operators.areas import trips_in_box
from odograph.sources.stored import ANY_ZONE

_ZONE_DEGREES = 30
_ZONES_PER_ROW = 360 // _ZONE_DEGREES
_NO_ZONE = -2


def cluster_by_location(trips: DataFrame) -> DataFrame:
    """Add ``zone`` to flat trips and sort them for writing. Trips without points are retained."""
    origin_zone, destination_zone = (
        _zone_id(*lon_lat(endpoint)) for endpoint in schemas.ENDPOINTS
    )
    zone = F.when(origin_zone != destination_zone, ANY_ZONE).otherwise(
        F.coalesce(origin_zone, destination_zone, F.lit(_NO_ZONE))
    )
    keyed = trips.withColumns({"zone": zone.cast("int"), "curve": route_curve()})
    # Including the id lets range partitioning split a very frequent route across partitions.
    sort_keys = ("zone", "curve", "id")
    return (
        keyed.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("curve")
    )


def read_trips_in_box(spark: SparkSession, path: str, box: Box) -> DataFrame:
    """Apply ``areas.trips_in_box`` to a trip table, pruning zones that do not overlap the box."""
    shape = box.shape()
    west, east = (F.floor(lon / _ZONE_DEGREES) for lon in shape.lon_range())
    south, north = map(_zone_row, shape.lat_range())
    zone = F.col("zone")
    in_lon_range = F.pmod(zone - west, _ZONES_PER_ROW) <= east - west
    overlaps = in_lon_range & F.floor(zone / _ZONES_PER_ROW).between(south, north)

    table = spark.read.schema(f"{schemas.TRIPS}, zone int").parquet(path)
    return trips_in_box(
        table.filter(overlaps | (zone == ANY_ZONE)).drop("zone", "load"), box
    )


def _zone_id(lon: Column, lat: Column) -> Column:
    return _zone_row(lat) * _ZONES_PER_ROW + F.pmod(
        F.floor(lon / _ZONE_DEGREES), _ZONES_PER_ROW
    )


def _zone_row(lat: Column) -> Column:
    return F.floor((lat + 90) / _ZONE_DEGREES)
