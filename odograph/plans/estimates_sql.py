"""DuckDB reference queries for the exact values that the jobs in ``estimates`` approximate."""

from odograph.plans.common_sql import (
    BOX_HITS,
    FLAT_TRIPS,
    ECEF_TRIPS,
    WEEK,
    build_distance_expr,
    build_proximity_join,
)
from odograph.plans.maps_sql import ROUTE_COLUMNS, TRIPS_IN_CELLS

EXACT_DISTINCT_ROUTES = f"""
WITH {TRIPS_IN_CELLS},
visits AS (
    SELECT {WEEK} AS week_start, count(*) AS n,
           week_start = min(week_start) OVER (PARTITION BY {ROUTE_COLUMNS}) AS is_first
    FROM celled WHERE datetime IS NOT NULL GROUP BY week_start, {ROUTE_COLUMNS})
SELECT week_start, sum(n)::BIGINT AS trips, count(*) AS routes,
       (sum(count(*) FILTER (is_first)) OVER (ORDER BY week_start))::BIGINT AS routes_to_date
FROM visits GROUP BY week_start"""

SORTED_TRIP_LENGTHS = f"""
WITH {FLAT_TRIPS}
SELECT region, list_sort(list(2 * 6371008.8 * asin(least(1, sqrt(
           sin(radians(destination_lat - origin_lat) / 2) ** 2
           + cos(radians(origin_lat)) * cos(radians(destination_lat))
             * sin(radians(destination_lon - origin_lon) / 2) ** 2))))) AS lengths
FROM flat WHERE origin_lon IS NOT NULL AND destination_lon IS NOT NULL
GROUP BY region"""

EXACT_PAIR_COUNTS = f"""
WITH {ECEF_TRIPS},
gaps AS MATERIALIZED (
    SELECT greatest({build_distance_expr("o")}, {build_distance_expr("d")}) AS apart_m
    FROM {build_proximity_join("placed", "placed", 5000)} WHERE a.id < b.id)
SELECT radius_m, (SELECT count(*) FROM placed) AS trips,
       (SELECT count(*) FROM gaps WHERE apart_m <= radius_m) AS pairs
FROM (VALUES (250), (500), (1000), (2000), (5000)) radii(radius_m)"""

EXACT_BOX_COUNTS = f"""
WITH {BOX_HITS}
SELECT box_id, count(id) AS trips FROM usable LEFT JOIN hits USING (box_id) GROUP BY box_id"""
