"""Sketch- and sample-based estimates of aggregates that are too expensive to compute exactly."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odograph.functions.clock import trip_week
from odograph.functions.earth import trip_length_m
from odograph.functions.points import has_point, has_route, route_cells, route_curve
from odograph.functions.route_grid import AXES
from odograph.operators.areas import fill_missing_boxes, trips_in_boxes
from odograph.operators.grids import CELLS_PER_DEGREE
from odograph.operators.ordering import with_running_totals
from odograph.operators.proximity import proximity_self_join, with_positions
from odograph.operators.weekly import filter_dated_trips
from odograph.schemas import ROUTE_COLUMNS
from odograph.sources.scratch import save

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_ROUTE_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
_LENGTH_QUANTILES = {"p50_m": 0.5, "p90_m": 0.9, "p99_m": 0.99}

PAIR_COUNT_ERROR = 0.02
_PILOT_SAMPLE_FRACTION = 1 / 8

SUMMARY_ROUTES = 2**15


def distinct_routes_by_week(trips: DataFrame) -> DataFrame:
    """Estimate the weekly and cumulative counts of distinct cell-to-cell routes."""
    route_hash = F.xxhash64(*route_cells(CELLS_PER_DEGREE))
    by_week = filter_dated_trips(trips).filter(has_route()).groupBy(trip_week())
    weekly_sketches = by_week.agg(
        F.count("*").alias("trips"),
        F.hll_sketch_agg(route_hash, _ROUTE_SKETCH_BITS).alias("sketch"),
    )
    # An unpartitioned window is safe here: there is one fixed-size sketch per calendar week.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("week_start"))
    return weekly_sketches.select(
        "week_start",
        "trips",
        F.hll_sketch_estimate("sketch").alias("routes"),
        F.hll_sketch_estimate(cumulative_sketch).alias("routes_to_date"),
    )


def length_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of trip length in each region."""
    percentiles = F.percentile_approx(
        trip_length_m(), [*_LENGTH_QUANTILES.values()], _QUANTILE_ACCURACY
    )
    by_region = trips.filter(has_route()).groupBy("region")
    length_stats = by_region.agg(
        F.count("*").alias("trips"), percentiles.alias("quantiles")
    )
    quantile_columns = (
        F.col("quantiles")[i].alias(name) for i, name in enumerate(_LENGTH_QUANTILES)
    )
    return length_stats.select("region", "trips", *quantile_columns)


def pair_counts_by_radius(
    trips: DataFrame, radii_m: Sequence[int], error: float = PAIR_COUNT_ERROR
) -> DataFrame:
    """Estimate the number of unordered similar pairs for each radius.

    Pairs are counted in a sample and scaled up. The sample size is derived from ``error``, the
    target relative standard error: the more pairs a radius has, the smaller the sample. All trips
    are used if there are few pairs or ``error`` is 0.
    """
    valid_trips = trips.filter(has_route()).select("id", *ROUTE_COLUMNS)
    trip_count = valid_trips.count()
    rates = estimate_sampling_rates(valid_trips, sorted(set(radii_m)), error)
    estimates = (
        _estimate_pairs(valid_trips, list(radii), rate)
        for rate, radii in groupby(rates, rates.get)
    )
    # An unpartitioned window is safe here: there is one row per radius.
    running_max = F.max("pairs").over(Window.orderBy("radius_m"))
    return reduce(DataFrame.union, estimates).select(
        "radius_m",
        F.lit(trip_count).cast("bigint").alias("trips"),
        F.round(running_max).cast("bigint").alias("estimated_pairs"),
    )


def summarise_routes(trips: DataFrame, size: int = SUMMARY_ROUTES) -> DataFrame:
    """Sample at most ``size`` routes, with the number of trips each represents as its ``weight``.

    Uses systematic sampling of the trips along a Z-order curve. Unlike simple random sampling, this
    represents every area in almost exact proportion to its trip count.
    """
    valid_trips = trips.filter(has_point("origin") | has_point("destination"))
    routes = (
        valid_trips.groupBy(*ROUTE_COLUMNS).count().withColumn("curve", route_curve())
    )
    cumulative_counts = with_running_totals(
        routes, ["curve", *ROUTE_COLUMNS], {"count": F.col("count")}
    )

    sample_size = F.least(F.lit(size), F.col("total_count"))

    def count_samples_up_to(position: Column) -> Column:
        return F.floor(position * sample_size / F.col("total_count") + 0.5)

    running_count = F.col("running_count")
    times_sampled = count_samples_up_to(running_count) - count_samples_up_to(
        running_count - F.col("count")
    )
    weight = times_sampled / sample_size * F.col("total_count")
    return cumulative_counts.filter(times_sampled > 0).select(
        *ROUTE_COLUMNS, weight.alias("weight")
    )


def estimate_box_counts(summary: DataFrame, boxes: DataFrame) -> DataFrame:
    """Estimate the trip count of every valid box from the output of ``summarise_routes``."""
    # Decimal sums are order-independent, so identical boxes get identical estimates.
    total_weight = F.sum(F.col("weight").cast("decimal(24, 6)"))
    by_box = trips_in_boxes(summary, boxes).groupBy("box_id")
    estimates = by_box.agg(
        F.round(total_weight).cast("bigint").alias("estimated_trips")
    )
    return fill_missing_boxes(estimates, boxes, "estimated_trips")


def merge_frequent_regions(
    summary: DataFrame, trips: DataFrame, num_counters: int
) -> DataFrame:
    """Merge trips into a Misra-Gries summary of at most ``num_counters`` (region, count) rows.

    An extra row with a null region holds the exact total. Counts are underestimated by at most
    total / (num_counters + 1), regardless of batching (Agarwal et al., "Mergeable Summaries").
    """
    batch_counts = trips.filter(F.col("region").isNotNull()).rollup("region").count()
    merged = save(
        summary.union(batch_counts).groupBy("region").agg(F.sum("count").alias("count"))
    ).rows
    is_total = F.col("region").isNull()
    count = F.col("count")
    largest_evicted = (
        merged.filter(~is_total).orderBy(count.desc()).offset(num_counters).first()
    )
    decrement = largest_evicted["count"] if largest_evicted else 0
    decremented = merged.withColumn(
        "count", F.when(is_total, count).otherwise(count - decrement)
    )
    return decremented.filter(count > 0)


def get_frequent_regions(
    summary: DataFrame, num_counters: int, min_share: float
) -> DataFrame:
    """Return regions that may have at least ``min_share`` of the trips, with no false negatives."""
    is_total = F.col("region").isNull()
    total = summary.filter(is_total).agg(F.max("count")).scalar()
    candidates = summary.filter(~is_total).select(
        "region", F.col("count").alias("estimated_trips"), total.alias("total_trips")
    )
    share_threshold = min_share - 1 / (num_counters + 1)
    return candidates.filter(
        F.col("estimated_trips") >= F.col("total_trips") * share_threshold
    )


def _hash_fraction() -> Column:
    """Hash the id to a pseudorandom value in [0, 1) that is deterministic across retries."""
    return F.shiftrightunsigned(F.xxhash64("id"), 11) / 2**53


def estimate_sampling_rates(
    trips: DataFrame, radii_m: Sequence[int], error: float
) -> dict[int, float]:
    """Estimate the sampling rate needed for each radius from a pilot sample.

    Similar pairs are approximated by trips that share a radius-sized grid cube at both endpoints.
    These give the estimator's two variance terms: one for individual pairs and one for pairs with a
    trip in common. Rates are rounded up to powers of two so that radii can share a proximity join.
    """
    cube_key = F.xxhash64(*(F.floor(F.col(axis) / F.col("radius_m")) for axis in AXES))
    pilot_sample = with_positions(
        trips.filter(_hash_fraction() < _PILOT_SAMPLE_FRACTION)
    )
    per_radius = pilot_sample.withColumn("radius_m", F.explode(F.lit(list(radii_m))))
    count = F.col("count").cast("double")
    cube_counts = per_radius.groupBy("radius_m", cube_key).count()
    moments = cube_counts.groupBy("radius_m").agg(
        F.sum(count * (count - 1) / 2 / _PILOT_SAMPLE_FRACTION**2).alias("pairs"),
        F.sum(count * (count - 1) * (count - 2) / _PILOT_SAMPLE_FRACTION**3).alias(
            "overlaps"
        ),
    )

    rates = dict.fromkeys(radii_m, 1.0)
    for radius_m, pairs, overlaps in moments.collect():
        if target_variance := (error * pairs) ** 2:
            rate = (
                overlaps + math.sqrt(overlaps**2 + 4 * target_variance * pairs)
            ) / (2 * target_variance)
            rates[radius_m] = min(1.0, 2.0 ** math.ceil(math.log2(rate)))
    return rates


def _estimate_pairs(trips: DataFrame, radii_m: Sequence[int], rate: float) -> DataFrame:
    by_route = trips.filter(_hash_fraction() < rate).groupBy(*ROUTE_COLUMNS)
    trip_count = F.count("*").cast("double").alias("trips")
    routes = save(by_route.agg(F.min("id").alias("id"), trip_count)).rows

    cross_route_pairs = proximity_self_join(routes, max(radii_m)).select(
        F.greatest("origin_m", "destination_m").alias("apart_m"),
        (F.col("trips_a") * F.col("trips_b")).alias("pairs"),
    )
    same_route_pairs = routes.select(
        F.lit(0.0), F.col("trips") * (F.col("trips") - 1) / 2
    )

    def estimate_for_radius(radius_m: int) -> Column:
        sampled_pairs = F.zeroifnull(
            F.sum(F.when(F.col("apart_m") <= radius_m, F.col("pairs")))
        )
        return F.struct(
            F.lit(radius_m).alias("radius_m"), (sampled_pairs / rate**2).alias("pairs")
        )

    estimates = F.array(*map(estimate_for_radius, radii_m)).alias("estimates")
    return (
        cross_route_pairs.union(same_route_pairs)
        .agg(estimates)
        .select(F.inline("estimates"))
    )
