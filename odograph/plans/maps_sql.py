"""DuckDB reference queries for the jobs in ``maps``."""

from odograph.plans.common_sql import FLAT_TRIPS, build_components_cte

ROUTE_COLUMNS = "origin_x, origin_y, destination_x, destination_y"

TRIPS_IN_CELLS = f"""{FLAT_TRIPS},
celled AS (
    SELECT *, floor(origin_lon * 100)::INTEGER AS origin_x,
           floor(origin_lat * 100)::INTEGER AS origin_y,
           floor(destination_lon * 100)::INTEGER AS destination_x,
           floor(destination_lat * 100)::INTEGER AS destination_y,
           hour(datetime)::INTEGER AS hour_of_day
    FROM flat WHERE origin_lon IS NOT NULL AND destination_lon IS NOT NULL)"""

_ADJACENT_CELLS = """
    SELECT a.node, b.node FROM dense a JOIN dense b
    ON abs(a.x - b.x) IN (0, 1, 35999) AND abs(a.y - b.y) <= 1"""

ORIGIN_DESTINATION_MATRIX = f"""
WITH {TRIPS_IN_CELLS}
SELECT {ROUTE_COLUMNS}, hour_of_day, count(*) AS trips, count(DISTINCT datetime::DATE) AS active_days,
       min(id) AS first_id
FROM celled WHERE datetime IS NOT NULL GROUP BY ALL"""

TOP_ROUTES = f"""
WITH {TRIPS_IN_CELLS},
hours AS (
    SELECT region, {ROUTE_COLUMNS}, hour_of_day, count(*) AS n
    FROM celled WHERE region IS NOT NULL GROUP BY ALL)
SELECT region,
       row_number() OVER (PARTITION BY region ORDER BY sum(n) DESC, {ROUTE_COLUMNS})::INTEGER AS route_rank,
       {ROUTE_COLUMNS}, sum(n)::BIGINT AS trips,
       first(hour_of_day ORDER BY hour_of_day IS NULL, n DESC, hour_of_day) AS peak_hour
FROM hours GROUP BY region, {ROUTE_COLUMNS} QUALIFY route_rank <= 3"""

DENSITY_TILES = f"""
WITH {FLAT_TRIPS},
points AS (
    SELECT origin_lon AS lon, origin_lat AS lat, true AS is_start FROM flat
    UNION ALL SELECT destination_lon, destination_lat, false FROM flat)
SELECT k AS cells_per_degree, floor(lon * k)::INTEGER AS cell_x, floor(lat * k)::INTEGER AS cell_y,
       count(*) FILTER (is_start) AS starts, count(*) FILTER (NOT is_start) AS ends
FROM (SELECT *, unnest([1, 10, 100]) AS k FROM points WHERE lon IS NOT NULL)
GROUP BY ALL"""

HOTSPOTS = f"""
WITH RECURSIVE {FLAT_TRIPS},
dense AS MATERIALIZED (
    SELECT floor(if(origin_lon = 180, -180, origin_lon) * 100)::INTEGER AS x,
           floor(origin_lat * 100)::INTEGER AS y, count(*) AS n,
           row_number() OVER (ORDER BY x, y) AS node
    FROM flat WHERE origin_lon IS NOT NULL GROUP BY x, y HAVING n >= 5),
{build_components_cte("linked", _ADJACENT_CELLS)}
SELECT arg_min(x, node) AS cell_x, arg_min(y, node) AS cell_y, count(*) AS cells,
       sum(n)::BIGINT AS trips, max(n) AS peak_trips
FROM dense JOIN linked USING (node) GROUP BY component"""
