"""Jobs that monitor data quality in the feeds and the stored trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from odograph.operators import quality
from odograph.sources.tables import read_envelopes, read_trips


def message_faults_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all messages without storing them, and count the validation results per sender."""
    return quality.count_faults_by_sender(read_envelopes(spark, data_dir))


def delivery_lag_by_datasource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure delivery lag per datasource, to estimate when a week's data is complete."""
    return quality.compute_delivery_lags(read_envelopes(spark, data_dir))


def trip_quality_by_datasource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each datasource's trips for missing values, failed GPS fixes and duplicates."""
    return quality.profile_datasources(read_trips(spark, data_dir))


def datasource_silences(
    spark: SparkSession, data_dir: str, *, min_hours: float = 24
) -> DataFrame:
    """Find each datasource's reporting gaps longer than ``min_hours``."""
    return quality.find_reporting_gaps(read_trips(spark, data_dir), min_hours)


def region_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find region names that differ only in case or padding, which exact filters would miss."""
    return quality.find_spelling_variants(read_trips(spark, data_dir))


def misplaced_trips(
    spark: SparkSession, data_dir: str, *, max_km: float = 500.0
) -> DataFrame:
    """Find location outliers: trips that start far from their labelled region."""
    return quality.find_location_outliers(read_trips(spark, data_dir), max_km)
