"""Weekly trip aggregations. Weeks start on Monday at 00:00.

Trips are aggregated to counts first. Window functions then run over the weeks of a single region
or region list, so the number of weeks bounds the size of each window partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odograph.functions.clock import add_weeks, trip_hour, trip_week, weeks_between
from odograph.operators.joins import lookup_join
from odograph.sources.scratch import save

MOVING_AVERAGE_WEEKS = 4


class RegionListMode(StrEnum):
    """How a weekly report lists the regions of each week's trips.

    ``PER_TRIP`` has one entry per trip. Strings are limited to 2 GB, so above roughly ten million
    trips per week use ``DISTINCT`` (one entry per region) or ``NONE``.
    """

    PER_TRIP = "per_trip"
    DISTINCT = "distinct"
    NONE = "none"


def latest_week_first() -> list[Column]:
    return [F.desc_nulls_first("week_start")]


def filter_dated_trips(trips: DataFrame) -> DataFrame:
    return trips.filter(F.col("datetime").isNotNull())


def count_weekly_trips(trips: DataFrame, *by: str) -> DataFrame:
    """Count trips grouped by ``by`` and ``week_start``, excluding those with a null timestamp."""
    return (
        filter_dated_trips(trips)
        .groupBy(*by, trip_week())
        .agg(F.count("*").alias("trips"))
    )


def build_weekly_report(
    trips: DataFrame,
    separator: str = ", ",
    limit: int | None = None,
    region_list: RegionListMode = RegionListMode.PER_TRIP,
) -> DataFrame:
    """Return each week's sorted ``regions`` and trip count (``weekly_avg_trips``), latest first.

    Undated trips form a null week, which sorts first and has a null count. Only per-region counts
    are shuffled. The selected weeks are repartitioned so their region lists are built in parallel.
    """
    region_list = RegionListMode(region_list)
    region = (
        F.lit(None).cast("string")
        if region_list is RegionListMode.NONE
        else F.col("region")
    )
    counts = trips.groupBy(trip_week(), region.alias("region")).count()
    if limit is not None:
        counts = save(counts).rows
        latest_weeks = (
            counts.select("week_start")
            .distinct()
            .orderBy(*latest_week_first())
            .limit(limit)
        )
        join_condition = F.col("week_start").eqNullSafe(F.col("kept"))
        counts = counts.join(
            F.broadcast(latest_weeks.toDF("kept")), join_condition, "semi"
        )
    region_count = F.when(F.col("region").isNotNull(), F.struct("region", "count"))
    weeks = counts.groupBy("week_start").agg(
        F.sort_array(F.collect_list(region_count)).alias("tallies"),
        F.sum("count").alias("trips"),
    )
    # The region lists are far larger than the shuffled counts, so these partitions must not be
    # coalesced by size.
    num_partitions = trips.sparkSession.sparkContext.defaultParallelism
    weeks = weeks.repartitionByRange(num_partitions, *latest_week_first())
    weeks = weeks.sortWithinPartitions(*latest_week_first())

    def format_entries(region_count: Column) -> Column:
        if region_list is not RegionListMode.PER_TRIP:
            return region_count["region"]
        repeats = (region_count["count"] - 1).cast("int")
        suffix = F.repeat(F.concat(F.lit(separator), region_count["region"]), repeats)
        return F.concat(region_count["region"], suffix)

    regions_text = F.array_join(F.transform("tallies", format_entries), separator)
    return weeks.select(
        F.when(F.size("tallies") > 0, regions_text).alias("regions"),
        "week_start",
        F.when(F.col("week_start").isNotNull(), F.col("trips")).alias(
            "weekly_avg_trips"
        ),
    )


def compute_weekly_average(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the count of dated ``trips``, non-empty ``weeks`` and their ratio per ``by`` group."""
    counts = trips.groupBy(*by, trip_week()).agg(F.count("datetime").alias("trips"))
    totals = counts.groupBy(*by).agg(
        F.zeroifnull(F.sum("trips")).alias("trips"),
        F.count("week_start").alias("weeks"),
    )
    return totals.withColumn("weekly_average", F.try_divide("trips", "weeks"))


def count_weekly_trips_per_list(trips: DataFrame, region_lists: DataFrame) -> DataFrame:
    """Count weekly trips per region list, with the matched regions and the list's average."""
    list_regions = region_lists.select(
        "list_id", F.explode(F.array_distinct("regions")).alias("region")
    )
    counts = lookup_join(
        count_weekly_trips(trips, "region"), list_regions.dropna(), ["region"]
    )
    weeks = counts.groupBy("list_id", "week_start").agg(
        F.array_join(F.sort_array(F.collect_list("region")), ", ").alias("regions"),
        F.sum("trips").alias("trips"),
    )
    return weeks.withColumn(
        "weekly_average", F.avg("trips").over(Window.partitionBy("list_id"))
    )


def compute_weekly_trend(trips: DataFrame) -> DataFrame:
    """Return gap-filled weekly counts per region, with week-over-week change and moving average."""
    counts = count_weekly_trips(trips.filter(F.col("region").isNotNull()), "region")
    region_window = Window.partitionBy("region").orderBy("week_start")
    week = F.col("week_start")
    week_offset = F.col("step")

    # Fill gaps by exploding each non-empty week into one row per week until the next non-empty one.
    span = F.coalesce(weeks_between(week, F.lead(week).over(region_window)), F.lit(1))
    week_offsets = F.explode(F.sequence(F.lit(0), F.col("span") - 1)).alias("step")
    exploded = counts.withColumn("span", span).select("*", week_offsets)
    filled = exploded.select(
        "region",
        add_weeks(week, week_offset).alias("week_start"),
        F.when(week_offset == 0, F.col("trips")).otherwise(0).alias("trips"),
    )
    moving_window = region_window.rowsBetween(
        1 - MOVING_AVERAGE_WEEKS, Window.currentRow
    )
    return filled.select(
        "*",
        (F.col("trips") - F.lag("trips").over(region_window)).alias("change"),
        F.avg("trips").over(moving_window).alias("moving_average"),
    )


def compute_hourly_profile(trips: DataFrame) -> DataFrame:
    """Count trips by region, weekday (1 is Monday) and hour.

    Each count is also given as a share of the region's trips and as an average per active week.
    """
    weekday = (F.weekday(F.col("datetime").cast("date")) + 1).alias("weekday")
    dated_trips = filter_dated_trips(trips).select(
        "region", weekday, trip_hour(), trip_week()
    )
    hour_keys = ["region", "weekday", "hour_of_day"]
    week_keys = ["region", "week_start"]
    counts = dated_trips.groupingSets([hour_keys, week_keys], *dated_trips.columns).agg(
        F.count("*").alias("trips")
    )

    region_window = Window.partitionBy("region")
    is_hourly_row = F.col("week_start").isNull()
    count = F.col("trips")
    with_rates = counts.select(
        "*",
        (count / F.sum(F.when(is_hourly_row, count)).over(region_window)).alias(
            "share"
        ),
        (count / F.count("week_start").over(region_window)).alias("weekly_average"),
    )
    return with_rates.filter(is_hourly_row).drop("week_start")
