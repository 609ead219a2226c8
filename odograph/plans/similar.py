"""Jobs that find similar trips, whose origins and destinations both match within a radius."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.functions.clock import format_time, trip_hour
from odograph.operators import nearest, similarity
from odograph.operators.proximity import DEFAULT_RADIUS_M
from odograph.sources.responses import write_response
from odograph.sources.scratch import resolve_output_folder, checkpoint_result
from odograph.sources.tables import read_trips


def similar_trips(
    spark: SparkSession, data_dir: str, *, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Count similar pairs by region, date, hour and both trips' endpoints, largest count first."""
    trips = read_trips(spark, data_dir)
    # A global sort reads its input twice, so checkpoint to avoid recomputing the join.
    report = checkpoint_result(
        spark, lambda: similarity.build_pair_report(trips, radius_m)
    )
    return report.rows.orderBy(*similarity.report_order())


def similar_trips_top10(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_m: float = DEFAULT_RADIUS_M,
    limit: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the largest groups of similar pairs as a JSON response, and return them."""
    top_groups = similarity.build_top_pair_report(
        read_trips(spark, data_dir), limit, radius_m
    )
    path = f"{resolve_output_folder(spark, output_dir)}/similar_trips"
    response = write_response(top_groups, similarity.report_order(), path)
    midnight = F.col("date_of_event").cast("timestamp_ntz")
    return response.withColumn("date_of_event", format_time(midnight))


def similar_trip_pairs(
    spark: SparkSession, data_dir: str, *, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """List every ordered pair of similar trips with its origin and destination distances."""
    return similarity.find_ordered_pairs(
        read_trips(spark, data_dir, spread=True), radius_m
    )


def similar_trips_same_hour(
    spark: SparkSession, data_dir: str, *, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """List every ordered pair of similar trips with the same hour of day."""
    trips = read_trips(spark, data_dir, spread=True).select("*", trip_hour())
    pairs = similarity.find_ordered_pairs(trips, radius_m, on=["hour_of_day"])
    return pairs.select("id_a", "id_b", "hour_of_day")


def similar_trip_counts(
    spark: SparkSession, data_dir: str, *, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Count each trip's similar trips, those in the same hour of day, and their datasources."""
    return similarity.count_neighbours(read_trips(spark, data_dir), radius_m)


def nearest_similar_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    matches: int = 3,
    radius_m: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Find each trip's nearest neighbours among its similar trips, by total endpoint distance."""
    return nearest.find_nearest_trips(read_trips(spark, data_dir), matches, radius_m)


def cross_source_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_m: float = 100.0,
    tolerance_s: float = 300.0,
) -> DataFrame:
    """Find likely duplicate trips reported by two different datasources."""
    return similarity.find_cross_source_pairs(
        read_trips(spark, data_dir), radius_m, tolerance_s
    )
