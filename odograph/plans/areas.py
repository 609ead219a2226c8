"""Jobs for bounding box queries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from odograph.functions.boxes import Box, is_valid_box
from odograph.operators import areas, weekly
from odograph.operators.weekly import RegionListMode
from odograph.plans import defaults
from odograph.sources.responses import write_response
from odograph.sources.scratch import resolve_output_folder
from odograph.sources.tables import read_table, read_trips, write_table

log = logging.getLogger(__name__)


def weekly_trips_in_box(
    spark: SparkSession,
    data_dir: str,
    *,
    box: Box = defaults.REPORT_BOX,
    planar: bool = False,
    limit: int = 100,
    region_list: RegionListMode = RegionListMode.PER_TRIP,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the latest weekly counts of trips that start or end in a box as a JSON response."""
    trips = read_table(spark, data_dir, "trips")
    report = areas.weekly_box_report(trips, box, limit, region_list, planar)
    path = f"{resolve_output_folder(spark, output_dir)}/weekly_trips_in_box"
    return write_response(report, weekly.latest_week_first(), path)


def weekly_average_in_box(
    spark: SparkSession,
    data_dir: str,
    *,
    box: Box = defaults.REPORT_BOX,
    planar: bool = False,
) -> DataFrame:
    """Return the average number of trips per week for one box."""
    trips = read_table(spark, data_dir, "trips")
    return weekly.compute_weekly_average(areas.trips_in_box(trips, box, planar))


def weekly_average_by_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average number of trips per week for each query box."""
    return areas.weekly_average_per_box(*_read_trips_and_boxes(spark, data_dir))


def weekly_trips_per_box(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 100,
    output_dir: str | None = None,
) -> DataFrame:
    """Count weekly trips for all query boxes at once, writing invalid boxes to a separate table."""
    trips, boxes = _read_trips_and_boxes(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/unusable_boxes"
    if invalid_count := write_table(boxes.filter(~is_valid_box()), path).count():
        log.warning(
            "%d boxes are unusable and get no answer; see %s", invalid_count, path
        )
    return areas.weekly_trips_per_box(trips, boxes, limit)


def box_counts_geodesic_and_planar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each box's trip count using great-circle edges and using a planar rectangle."""
    return areas.compare_edges(*_read_trips_and_boxes(spark, data_dir))


def box_to_box_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips for each origin-destination pair of query boxes, with a weekly average."""
    return areas.count_box_flows(*_read_trips_and_boxes(spark, data_dir))


def latest_datasource_per_box(
    spark: SparkSession, data_dir: str, *, top: int = 2
) -> DataFrame:
    """Find each query box's most common regions and their latest datasource."""
    return areas.busiest_regions_per_box(*_read_trips_and_boxes(spark, data_dir), top)


def _read_trips_and_boxes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_trips(spark, data_dir, spread=True), read_table(
        spark, data_dir, "query_boxes"
    )
