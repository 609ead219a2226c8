"""DuckDB reference queries for the jobs in ``similar``."""

from odograph.plans.common_sql import PAIRS

PAIR_REPORT = f"""
WITH {PAIRS}
SELECT a.region, a.datetime::DATE AS date_of_event, hour(a.datetime)::INTEGER AS hour_of_day,
       a.origin_lon AS origin1_longitude, a.origin_lat AS origin1_latitude,
       a.destination_lon AS destination1_longitude, a.destination_lat AS destination1_latitude,
       b.origin_lon AS origin2_longitude, b.origin_lat AS origin2_latitude,
       b.destination_lon AS destination2_longitude, b.destination_lat AS destination2_latitude,
       count(*) AS trip_count
FROM pairs GROUP BY ALL"""

TOP_OF_PAIR_REPORT = f"""
SELECT * REPLACE (strftime(date_of_event, '%Y-%m-%dT00:00:00') AS date_of_event)
FROM (FROM ({PAIR_REPORT}) ORDER BY trip_count DESC, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11 LIMIT 10)"""

PAIRS_WITH_DISTANCES = f"""
WITH {PAIRS}
SELECT a.id AS id_a, b.id AS id_b, origin_m, destination_m FROM pairs"""

SAME_HOUR_PAIRS = f"""
WITH {PAIRS}
SELECT a.id AS id_a, b.id AS id_b, hour(a.datetime)::INTEGER AS hour_of_day
FROM pairs WHERE hour(a.datetime) = hour(b.datetime)"""

NEIGHBOUR_COUNTS = f"""
WITH {PAIRS}
SELECT flat.id, count(b.id) AS similar_trips,
       count(*) FILTER (hour(a.datetime) = hour(b.datetime)) AS same_hour_trips,
       count(DISTINCT b.datasource) AS datasources
FROM flat LEFT JOIN pairs ON a.id = flat.id
GROUP BY flat.id"""

NEAREST_TRIPS = f"""
WITH {PAIRS}
SELECT a.id, (row_number() OVER (
           PARTITION BY a.id ORDER BY round(origin_m + destination_m), b.id
       ))::INTEGER AS match_rank,
       b.id AS match_id, origin_m + destination_m AS gap_m
FROM pairs QUALIFY match_rank <= 3"""

CROSS_SOURCE_PAIRS = f"""
WITH {PAIRS}
SELECT a.id AS id_a, b.id AS id_b, a.datasource AS datasource_a, b.datasource AS datasource_b,
       abs(epoch_us(a.datetime) - epoch_us(b.datetime)) / 1e6 AS seconds_apart
FROM pairs
WHERE a.id < b.id AND a.datasource <> b.datasource AND seconds_apart <= 300
  AND origin_m <= 100 AND destination_m <= 100"""
