"""Approximate jobs that accept a bounded error for a much lower compute cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from odograph.operators import estimates
from odograph.sources.scratch import resolve_output_folder
from odograph.sources.tables import read_table, read_trips, write_table


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly and cumulative number of distinct routes."""
    return estimates.distinct_routes_by_week(read_trips(spark, data_dir))


def approx_trip_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of trip length in each region."""
    return estimates.length_quantiles(read_trips(spark, data_dir))


def approx_similar_pair_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    radii_m: Sequence[int] = (250, 500, 1000, 2000, 5000),
    error: float = estimates.PAIR_COUNT_ERROR,
) -> DataFrame:
    """Estimate the number of similar pairs per radius, to help choose one before the full join.

    ``error`` is the target relative standard error. The larger it is, the fewer trips are joined.
    """
    return estimates.pair_counts_by_radius(
        read_trips(spark, data_dir, spread=True), radii_m, error
    )


def approx_box_trip_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    summary_routes: int = estimates.SUMMARY_ROUTES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a fixed-size route summary and estimate each box's trip count from that alone."""
    summary = estimates.summarise_routes(read_trips(spark, data_dir), summary_routes)
    saved_summary = write_table(
        summary, f"{resolve_output_folder(spark, output_dir)}/route_summary"
    )
    return estimates.estimate_box_counts(
        saved_summary, read_table(spark, data_dir, "query_boxes")
    )
