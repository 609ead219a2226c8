"""Jobs that report on regions and their datasources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from odograph.operators import regions as region_ops
from odograph.operators import weekly
from odograph.operators.weekly import RegionListMode
from odograph.plans import defaults
from odograph.sources.responses import write_response
from odograph.sources.scratch import resolve_output_folder
from odograph.sources.tables import read_table, read_trips


def weekly_trips_by_regions(
    spark: SparkSession,
    data_dir: str,
    *,
    regions: Sequence[str] = defaults.REPORT_REGIONS,
    region_list: RegionListMode = RegionListMode.PER_TRIP,
    output_dir: str | None = None,
) -> DataFrame:
    """Count trips per week across the given regions and write the result as a JSON response."""
    trips = region_ops.filter_by_regions(read_trips(spark, data_dir), regions)
    report = weekly.build_weekly_report(trips, region_list=region_list)
    path = f"{resolve_output_folder(spark, output_dir)}/weekly_trips_by_regions"
    return write_response(report, weekly.latest_week_first(), path)


def weekly_trips_all_regions(
    spark: SparkSession,
    data_dir: str,
    *,
    region_list: RegionListMode = RegionListMode.PER_TRIP,
) -> DataFrame:
    """Count trips per week across the whole table and list their regions."""
    return weekly.build_weekly_report(
        read_trips(spark, data_dir), region_list=region_list
    )


def weekly_trips_per_region_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly trips for every list in the ``region_lists`` table."""
    region_lists = read_table(spark, data_dir, "region_lists")
    return weekly.count_weekly_trips_per_list(read_trips(spark, data_dir), region_lists)


def weekly_average_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average number of trips per week for each region."""
    return weekly.compute_weekly_average(read_trips(spark, data_dir), ["region"])


def weekly_trend_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled weekly series per region, with week-over-week change and moving average."""
    return weekly.compute_weekly_trend(read_trips(spark, data_dir))


def hourly_profile_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's trip distribution by weekday and hour of day."""
    return weekly.compute_hourly_profile(read_trips(spark, data_dir))


def latest_datasource_of_top_regions(
    spark: SparkSession, data_dir: str, *, top: int = 2
) -> DataFrame:
    """Find the datasource of the latest trip in each of the most common regions."""
    return region_ops.get_top_region_activity(read_trips(spark, data_dir), top)


def latest_trip_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest trip and its datasource for each region."""
    return region_ops.get_latest_trips(read_trips(spark, data_dir))


def regions_for_datasource(
    spark: SparkSession, data_dir: str, *, datasource: str = defaults.DATASOURCE
) -> DataFrame:
    """List the regions in which a datasource has appeared, with trip counts."""
    return region_ops.get_datasource_regions(read_trips(spark, data_dir), datasource)


def region_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by trip count and compute their share of all trips."""
    return region_ops.rank_regions(read_trips(spark, data_dir))


def region_datasource_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each datasource's region and time coverage, with subtotals and a grand total."""
    return region_ops.summarise_coverage(read_trips(spark, data_dir))
