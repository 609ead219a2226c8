"""Similarity queries. Trips are similar if both their origins and destinations are within a radius.

Unless the result is itself a list of pairs, trips with identical routes are aggregated before the
proximity join, so a route repeated a million times costs no more than one travelled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.functions.clock import timestamp_ntz_literal, seconds_between, trip_hour
from odograph.functions.logic import all_of
from odograph.functions.points import has_route
from odograph.operators.joins import lookup_join
from odograph.operators.neighbourhoods import aggregate_neighbours
from odograph.operators.proximity import (
    DEFAULT_RADIUS_M,
    expand_pairs,
    strip_side_suffix,
    order_pair_by_id,
    proximity_join,
    proximity_self_join,
)
from odograph.schemas import ENDPOINTS, ROUTE_COLUMNS
from odograph.sources.scratch import save

_REGION_HOUR_KEYS = ("region", "date_of_event", "hour_of_day")
_REPORT_POINTS = {
    f"{end}{number}_{axis}": f"{end}_{axis[:3]}_{side}"
    for number, side in enumerate("ab", start=1)
    for end in ENDPOINTS
    for axis in ("longitude", "latitude")
}
_TOLERANCES_PER_TIME_SLOT = 12


def report_order() -> list[Column]:
    """Return the sort order for ``build_pair_report``: count descending, then the other columns."""
    return [
        F.desc("trip_count"),
        *map(F.asc_nulls_last, (*_REGION_HOUR_KEYS, *_REPORT_POINTS)),
    ]


def build_pair_report(
    trips: DataFrame, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Count ordered similar pairs by the first trip's region, date and hour and all four points.

    Region and time are not part of the join condition.
    """
    return _count_pairs(
        proximity_join(*_count_hourly_and_total_route_trips(trips), radius_m)
    )


def build_top_pair_report(
    trips: DataFrame, limit: int, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Return the top rows of ``build_pair_report`` in ``report_order`` without computing it all."""
    hourly_counts, route_counts = _count_hourly_and_total_route_trips(trips)
    # An hourly group with n trips yields a row of at least n(n - 1) pairs. If at least ``limit``
    # groups have n trips, rows with fewer than n on both sides cannot qualify and are pruned.
    top_counts = hourly_counts.orderBy(F.desc("trips")).limit(limit)
    row_count, min_trips = top_counts.agg(F.count("*"), F.min("trips")).first()
    is_frequent = F.col("trips") >= (min_trips if row_count == limit else 1)
    from_frequent = proximity_join(
        hourly_counts.filter(is_frequent), route_counts, radius_m
    )
    infrequent = hourly_counts.filter(~is_frequent)
    to_frequent = proximity_join(
        route_counts.filter(is_frequent), infrequent, radius_m, names="ba"
    )
    candidates = _count_pairs(from_frequent.unionByName(to_frequent))
    return candidates.orderBy(*report_order()).limit(limit)


def find_ordered_pairs(
    trips: DataFrame, radius_m: float = DEFAULT_RADIUS_M, on: Sequence[str] = ()
) -> DataFrame:
    """Return similar pairs with equal ``on`` keys, in both directions, with endpoint distances."""
    pairs = proximity_self_join(trips.select("id", *ROUTE_COLUMNS, *on), radius_m, on)
    swapped_ids = F.struct(F.col("id_b").alias("id_a"), F.col("id_a").alias("id_b"))
    directions = F.inline(F.array(F.struct("id_a", "id_b"), swapped_ids))
    return pairs.select(
        directions, *strip_side_suffix(on, "a"), "origin_m", "destination_m"
    )


def count_neighbours(trips: DataFrame, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Count each trip's similar trips, overall and in its hour, and their distinct datasources."""
    trips = trips.select("id", *ROUTE_COLUMNS, trip_hour(), "datasource")
    hour_filters = {f"at_{hour}": F.col("hour_of_day") == hour for hour in range(24)}

    # Pivot hours into columns, so a route needs one row per datasource and a single neighbour
    # search serves all three counts.
    by_source = trips.filter(has_route()).groupBy(*ROUTE_COLUMNS, "datasource")
    per_hour = (
        F.count_if(is_in_hour).alias(name) for name, is_in_hour in hour_filters.items()
    )
    source_counts = save(by_source.agg(F.count("*").alias("trips"), *per_hour)).rows
    routes = save(source_counts.select(*ROUTE_COLUMNS).distinct()).rows
    measures = dict.fromkeys(["trips", *hour_filters], F.sum)
    neighbour_totals = aggregate_neighbours(
        routes, source_counts, radius_m, measures, by=["datasource"]
    )

    per_route = neighbour_totals.groupBy(*ROUTE_COLUMNS).agg(
        F.sum("trips").alias("trips"),
        F.array(*map(F.sum, hour_filters)).alias("trips_by_hour"),
        F.count("datasource").alias("feeds"),
        F.collect_list(F.when(F.col("trips") == 1, F.col("datasource"))).alias(
            "feeds_seen_once"
        ),
    )
    joined = lookup_join(
        trips, per_route.filter(F.col("trips") > 1), ROUTE_COLUMNS, "left"
    )

    # The neighbour totals include the trip itself, so subtract it.
    is_only_trip_from_source = F.array_contains("feeds_seen_once", F.col("datasource"))
    counts = {
        "similar_trips": F.col("trips") - 1,
        "same_hour_trips": F.get("trips_by_hour", "hour_of_day") - 1,
        "datasources": F.col("feeds")
        - F.when(is_only_trip_from_source, 1).otherwise(0),
    }
    return joined.select(
        "id", *(F.zeroifnull(count).alias(name) for name, count in counts.items())
    )


def summarise_matches(
    probes: DataFrame, trips: DataFrame, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Add the count, lowest id and latest timestamp of the matching trips to each probe row."""
    probes = save(probes).rows
    by_route = trips.filter(has_route()).groupBy(*ROUTE_COLUMNS)
    per_route = by_route.agg(
        F.count("*").alias("matches"),
        F.min("id").alias("first_match_id"),
        F.max("datetime").alias("last_match_time"),
    )
    measures = {"matches": F.sum, "first_match_id": F.min, "last_match_time": F.max}
    totals = aggregate_neighbours(
        probes.select(*ROUTE_COLUMNS).distinct(),
        save(per_route).rows,
        radius_m,
        measures,
    )
    return lookup_join(probes, totals, ROUTE_COLUMNS, "left").fillna({"matches": 0})


def find_cross_source_pairs(
    trips: DataFrame, radius_m: float, tolerance_s: float
) -> DataFrame:
    """Pair similar trips from different datasources within ``tolerance_s``, lower id first."""
    fields = [*ROUTE_COLUMNS, "datetime", "datasource"]
    events = trips.dropna(subset=fields).select(
        "id", F.struct(*fields).alias("sighting")
    )
    distinct_events = save(events.groupBy("sighting").count()).rows.select(
        "*", "sighting.*"
    )

    # Use the time slot as an extra join key. A one-second margin guards against rounding errors
    # at slot boundaries.
    padded_tolerance_s = tolerance_s + 1
    epoch_seconds = seconds_between(
        timestamp_ntz_literal("1970-01-01"), F.col("datetime")
    )
    first_slot, event_slot, last_slot = (
        F.floor(
            (epoch_seconds + offset) / (padded_tolerance_s * _TOLERANCES_PER_TIME_SLOT)
        )
        for offset in (-padded_tolerance_s, 0, padded_tolerance_s)
    )
    probes = distinct_events.withColumn(
        "slot", F.explode(F.sequence(first_slot, last_slot))
    )
    candidates = proximity_join(
        probes, distinct_events.withColumn("slot", event_slot), radius_m, on=["slot"]
    )

    time_diff_s = F.abs(seconds_between(F.col("datetime_a"), F.col("datetime_b")))
    matched = candidates.filter(
        (F.col("datasource_a") < F.col("datasource_b")) & (time_diff_s <= tolerance_s)
    )
    pair_count = (F.col("count_a").cast("double") * F.col("count_b")).alias("copies")
    saved_matches = save(
        matched.select(
            "sighting_a", "sighting_b", time_diff_s.alias("seconds_apart"), pair_count
        ),
        copies=F.zeroifnull(F.sum("copies")),
    )
    pairs = expand_pairs(
        saved_matches.rows, events, "sighting", ["id"], saved_matches.metrics["copies"]
    )
    sources = (
        F.col(f"sighting_{side}.datasource").alias(f"datasource_{side}")
        for side in "ab"
    )
    return order_pair_by_id(
        pairs.select("id_a", "id_b", *sources, "seconds_apart"), "datasource"
    )


def _count_hourly_and_total_route_trips(
    trips: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return trip counts per route, region, date and hour, and total trip counts per route."""
    event_date = F.col("datetime").cast("date").alias("date_of_event")
    grouped = trips.filter(has_route()).groupBy(
        "region", event_date, trip_hour(), *ROUTE_COLUMNS
    )
    hourly_counts = save(grouped.agg(F.count("*").alias("trips"))).rows
    return (
        hourly_counts,
        save(
            hourly_counts.groupBy(*ROUTE_COLUMNS).agg(F.sum("trips").alias("trips"))
        ).rows,
    )


def _count_pairs(matches: DataFrame) -> DataFrame:
    """Count trip pairs between each hourly group (a) and nearby route (b), excluding self-pairs."""
    same_route = all_of(
        F.col(f"{name}_a") == F.col(f"{name}_b") for name in ROUTE_COLUMNS
    )
    pair_count = F.col("trips_a") * (F.col("trips_b") - same_route.cast("bigint"))
    points = (F.col(source).alias(name) for name, source in _REPORT_POINTS.items())
    report = matches.select(
        *strip_side_suffix(_REGION_HOUR_KEYS, "a"),
        *points,
        pair_count.alias("trip_count"),
    )
    return report.filter(F.col("trip_count") > 0)
