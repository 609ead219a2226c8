"""Data quality checks for incoming feeds and stored trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odograph.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    timestamp_ntz_literal,
    seconds_between,
)
from odograph.functions.earth import great_circle_m
from odograph.functions.logic import any_of
from odograph.functions.messages import sent_time
from odograph.functions.points import has_point, lon_lat, origin_cell
from odograph.operators.ingest import FaultPolicy, validate_records
from odograph.operators.joins import lookup_join
from odograph.operators.ordering import top_per_group, with_running_totals
from odograph.schemas import ENDPOINTS, TRIP_VALUE_COLUMNS
from odograph.sources.scratch import save


def has_region() -> Column:
    """Return whether a trip's region is neither null nor empty."""
    return F.col("region").isNotNull() & (F.col("region") != "")


def count_faults_by_sender(envelopes: DataFrame) -> DataFrame:
    """Count messages and envelopes per sender and verdict, with the share of its messages."""
    records = validate_records(envelopes, FaultPolicy.RECORD, "attributes.sender_id")
    verdict = F.coalesce("fault", F.lit("valid")).alias("verdict")
    counts = records.groupBy("sender_id", verdict).agg(
        F.count("*").alias("messages"),
        F.count_distinct("envelope_id").alias("envelopes"),
    )
    sender_total = F.sum("messages").over(Window.partitionBy("sender_id"))
    return counts.withColumn("share", F.col("messages") / sender_total)


def compute_delivery_lags(envelopes: DataFrame) -> DataFrame:
    """Summarise the trip-to-send lag of valid messages per datasource, with exact quantiles."""
    records = validate_records(
        envelopes, FaultPolicy.RECORD, "attributes.sent_timestamp"
    )
    lag_s = seconds_between(F.col("datetime"), sent_time(F.col("sent_timestamp")))
    lags = records.filter("accepted").select("datasource", lag_s.alias("lag")).dropna()
    counts = lags.groupBy("datasource", "lag").count()
    lag, count = F.col("lag"), F.col("count")
    cumulative_counts = with_running_totals(
        counts, ["lag"], {"count": count}, by=["datasource"]
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("running_count") * 100 >= F.col("total_count") * percent, lag)
        )

    return cumulative_counts.groupBy("datasource").agg(
        F.sum(count).alias("messages"),
        _sum_if(lag < 0, count).alias("ahead"),
        _sum_if(lag > SECONDS_PER_DAY, count).alias("late"),
        percentile(50).alias("median_lag_s"),
        percentile(95).alias("p95_lag_s"),
        F.max(lag).alias("max_lag_s"),
    )


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate trips, keeping the lowest id and counting occurrences in ``copies``."""
    deduplicated = trips.groupBy(*TRIP_VALUE_COLUMNS).agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    return deduplicated.select("id", *TRIP_VALUE_COLUMNS, "copies")


def find_removed_duplicates(trips: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Map each ``id`` dropped by ``deduplicate_trips`` to the retained trip's ``kept_id``."""
    retained = deduplicated.filter(F.col("copies") > 1).select(
        F.col("id").alias("kept_id"), *TRIP_VALUE_COLUMNS
    )
    matched = lookup_join(trips, retained, TRIP_VALUE_COLUMNS)
    return matched.filter(F.col("id") != F.col("kept_id")).select("id", "kept_id")


def profile_datasources(trips: DataFrame) -> DataFrame:
    """Count trips with missing values, trips with a (0, 0) point and duplicates per datasource."""
    checks = {
        "no_origin": ~has_point("origin"),
        "no_destination": ~has_point("destination"),
        "no_time": F.col("datetime").isNull(),
        "no_region": ~has_region(),
        "zero_point": any_of(
            (lon == 0) & (lat == 0) for lon, lat in map(lon_lat, ENDPOINTS)
        ),
    }
    copies = F.col("copies")
    by_datasource = deduplicate_trips(trips).groupBy("datasource")
    return by_datasource.agg(
        F.sum(copies).alias("trips"),
        *(_sum_if(condition, copies).alias(name) for name, condition in checks.items()),
        F.sum(copies - 1).alias("repeats"),
    )


def find_reporting_gaps(trips: DataFrame, min_hours: float = 24) -> DataFrame:
    """Find gaps of more than ``min_hours`` between consecutive trips of a datasource.

    No such gap fits inside a time bucket of that length, so each bucket is reduced to its first and
    last timestamps, and the window runs over a datasource's buckets rather than its trips.
    """
    if min_hours <= 0:
        raise ValueError(f"a silence must be longer than 0 hours, not {min_hours}")
    threshold_s = min_hours * SECONDS_PER_HOUR
    time_bucket = F.floor(
        seconds_between(timestamp_ntz_literal("1970-01-01"), F.col("datetime"))
        / threshold_s
    )
    valid_trips = trips.dropna(subset=["datasource", "datetime"])
    bucket_bounds = valid_trips.groupBy("datasource", time_bucket).agg(
        F.min("datetime").alias("first"), F.max("datetime").alias("last")
    )
    previous_end = F.lag("last").over(Window.partitionBy("datasource").orderBy("first"))
    gaps = bucket_bounds.select(
        "datasource",
        previous_end.alias("silent_from"),
        F.col("first").alias("silent_until"),
    )
    gap_s = seconds_between(F.col("silent_from"), F.col("silent_until"))
    return gaps.filter(gap_s > threshold_s).withColumn(
        "silent_hours", gap_s / SECONDS_PER_HOUR
    )


def find_spelling_variants(trips: DataFrame) -> DataFrame:
    """Find region names differing only in case or padding, with their most common spelling."""
    trips_with_region = trips.filter(F.col("region").isNotNull())
    counts = trips_with_region.groupBy("region").agg(F.count("*").alias("trips"))
    spellings = save(counts.withColumn("folded", F.lower(F.trim("region")))).rows
    spelling_stats = spellings.groupBy("folded").agg(
        F.count("*").alias("spellings"),
        F.min_by("region", F.struct(-F.col("trips"), "region")).alias("main_spelling"),
        F.sum("trips").alias("total_trips"),
    )
    variants = lookup_join(
        spellings, spelling_stats.filter(F.col("spellings") > 1), ["folded"]
    )
    return variants.select("region", "trips", "main_spelling", "total_trips")


def find_location_outliers(trips: DataFrame, max_km: float = 500) -> DataFrame:
    """Find trips starting over ``max_km`` from their region's busiest one-degree origin cell."""
    valid_trips = trips.filter(has_region() & has_point("origin"))
    origins = valid_trips.select("id", "region", *lon_lat("origin"))
    cell_counts = origins.groupBy("region", *origin_cell()).count()
    top_cell_centres = top_per_group(
        cell_counts, ["region"], [F.desc("count"), "cell_x", "cell_y"], 1
    ).select(
        "region",
        (F.col("cell_x") + 0.5).alias("home_lon"),
        (F.col("cell_y") + 0.5).alias("home_lat"),
    )
    distance_km = (
        great_circle_m(*lon_lat("origin"), F.col("home_lon"), F.col("home_lat")) / 1000
    )
    with_distances = lookup_join(origins, top_cell_centres, ["region"]).select(
        "id", "region", "home_lon", "home_lat", distance_km.alias("distance_km")
    )
    return with_distances.filter(F.col("distance_km") > max_km)


def _sum_if(condition: Column, amount: Column) -> Column:
    return F.sum(F.when(condition, amount).otherwise(0))
