"""Queries on regions and the datasources that report from them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions.clock import trip_week
from odograph.operators.ordering import with_running_totals


def filter_by_regions(trips: DataFrame, regions: Sequence[str]) -> DataFrame:
    """Filter trips to the given regions. Names are passed as literals, so need no escaping."""
    return trips.filter(F.col("region").isin(*regions))


def recency_key() -> Column:
    """Return a chronological sort key. Null timestamps sort as latest, and ids break ties.

    Taking its max allows partial aggregation before the shuffle; a window would sort the group.
    """
    return F.struct(
        F.isnull("datetime").alias("undated"), "datetime", "id", "datasource"
    )


def region_count_order() -> list[Column]:
    return [F.desc("region_count"), F.asc_nulls_last("region")]


def summarise_region_activity(trips: DataFrame, *by: str) -> DataFrame:
    """Return the trip count and the latest trip's datasource and time per ``by`` and region."""
    activity = trips.groupBy(*by, "region").agg(
        F.max(recency_key()).alias("latest"), F.count("*").alias("region_count")
    )
    return activity.select(
        *by, "region", "latest.datasource", "latest.datetime", "region_count"
    )


def get_top_regions(activity: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` regions by trips. A null region counts towards ``n`` but is omitted."""
    return (
        activity.orderBy(*region_count_order())
        .limit(n)
        .filter(F.col("region").isNotNull())
    )


def get_top_region_activity(trips: DataFrame, n: int) -> DataFrame:
    """Return the ``summarise_region_activity`` rows for a stored table's top ``n`` regions.

    The max of ``recency_key`` requires sort-based aggregation, so a hash aggregation first finds
    the regions and their latest timestamps, and only trips at those timestamps are compared.
    """
    latest_time = F.when(F.count("datetime") == F.count("*"), F.max("datetime"))
    summary = trips.groupBy("region").agg(
        latest_time.alias("latest_time"), F.count("*").alias("region_count")
    )
    top_region_trips = trips.join(F.broadcast(get_top_regions(summary, n)), "region")
    candidates = top_region_trips.filter(
        F.col("datetime").eqNullSafe(F.col("latest_time"))
    )
    latest = candidates.groupBy("region", "region_count").agg(
        F.max(recency_key()).alias("latest")
    )
    activity = latest.select(
        "region", "latest.datasource", "latest.datetime", "region_count"
    )
    return get_top_regions(activity, n)


def count_trips_by_region(trips: DataFrame) -> DataFrame:
    return trips.groupBy("region").agg(F.count("*").alias("region_count"))


def get_datasource_regions(trips: DataFrame, datasource: str) -> DataFrame:
    """Return the regions in which a datasource appears, by descending trip count."""
    return count_trips_by_region(
        trips.filter(F.col("datasource") == datasource)
    ).orderBy(*region_count_order())


def compare_datasource_regions(datasource: str, **tables: DataFrame) -> DataFrame:
    """Count a datasource's trips per region across trip tables, with one column per table."""
    labelled_dfs = [
        trips.filter(F.col("datasource") == datasource).select(
            "region", F.lit(name).alias("table")
        )
        for name, trips in tables.items()
    ]
    counts = (F.count_if(F.col("table") == name).alias(name) for name in tables)
    return reduce(DataFrame.union, labelled_dfs).groupBy("region").agg(*counts)


def rank_regions(trips: DataFrame) -> DataFrame:
    """Rank all regions by trip count, with their individual and cumulative shares of trips."""
    measures = {"regions": F.lit(1), "trips": F.col("region_count")}
    ranked = with_running_totals(
        count_trips_by_region(trips), region_count_order(), measures
    )
    return ranked.select(
        "region",
        "region_count",
        F.col("running_regions").alias("region_rank"),
        (F.col("region_count") / F.col("total_trips")).alias("share"),
        (F.col("running_trips") / F.col("total_trips")).alias("running_share"),
    )


def get_latest_trips(trips: DataFrame) -> DataFrame:
    """Return each non-null region's latest trip overall and its latest trip with a timestamp."""
    trips_with_region = trips.filter(F.col("region").isNotNull())
    latest = trips_with_region.groupBy("region").agg(
        F.max(recency_key()).alias("overall"),
        F.max(F.when(F.col("datetime").isNotNull(), recency_key())).alias("dated"),
    )
    fields = ("id", "datasource", "datetime")
    return latest.select(
        "region",
        *(f"overall.{name}" for name in fields),
        *(F.col(f"dated.{name}").alias(f"dated_{name}") for name in fields),
    )


def summarise_coverage(trips: DataFrame) -> DataFrame:
    """Summarise trip count, time span and active weeks by region, datasource, both and overall."""
    weekly_stats = trips.groupBy("region", "datasource", trip_week()).agg(
        F.count("*").alias("trips"),
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"),
    )
    agg_exprs = (
        F.zeroifnull(F.sum("trips")).alias("trips"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count_distinct("week_start").alias("weeks"),
    )
    dimensions = ["region", "datasource"]
    level = F.get(F.lit(["both", *dimensions]), F.grouping_id().cast("int")).alias(
        "level"
    )
    subtotals = weekly_stats.groupingSets(
        [dimensions, ["region"], ["datasource"]], *dimensions
    ).agg(level, *agg_exprs)
    # Aggregate the grand total separately: a grouping set would yield no row for an empty table.
    grand_total = weekly_stats.agg(F.lit("all").alias("level"), *agg_exprs)
    coverage = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return coverage.select(
        "level", *dimensions, "trips", "first_seen", "last_seen", "weeks"
    )
