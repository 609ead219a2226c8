"""Jobs that aggregate trips on a spatial grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odograph.operators import grids
from odograph.sources.scratch import resolve_output_folder
from odograph.sources.tables import read_trips, write_table


def trip_groups_by_cell_and_hour(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return an origin-destination matrix by grid cell and hour of day."""
    matrix = grids.build_origin_destination_matrix(read_trips(spark, data_dir))
    return write_table(
        matrix, f"{resolve_output_folder(spark, output_dir)}/origin_destination_matrix"
    )


def top_routes_per_region(
    spark: SparkSession, data_dir: str, *, top: int = 3
) -> DataFrame:
    """Find the most travelled routes in each region and their peak hours."""
    return grids.get_top_routes(read_trips(spark, data_dir), top)


def trip_density_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trip origins and destinations per grid cell at three resolutions."""
    return grids.build_density_tiles(read_trips(spark, data_dir))


def origin_hotspots(
    spark: SparkSession, data_dir: str, *, min_trips: int = 5
) -> DataFrame:
    """Find connected components of grid cells with a high density of trip origins."""
    return grids.find_hotspots(read_trips(spark, data_dir), min_trips)
