"""DuckDB reference queries for the jobs in ``quality``."""

from odograph.plans.common_sql import FLAT_TRIPS, MESSAGES, VALUE_COLUMNS

FAULTS_BY_SENDER = f"""
WITH {MESSAGES}
SELECT sender_id, coalesce(fault, 'valid') AS verdict, count(*) AS messages,
       count(DISTINCT envelope_id) AS envelopes,
       count(*) / sum(count(*)) OVER (PARTITION BY sender_id) AS share
FROM messages GROUP BY sender_id, verdict"""

DELIVERY_LAGS = f"""
WITH {MESSAGES}
SELECT datasource, count(*) AS messages, count(*) FILTER (lag < 0) AS ahead,
       count(*) FILTER (lag > 86400) AS late,
       list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag_s,
       list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag_s, max(lag) AS max_lag_s
FROM (SELECT *, (epoch_us(sent_at) - epoch_us(datetime)) / 1e6 AS lag FROM messages)
WHERE fault IS NULL AND lag IS NOT NULL
GROUP BY datasource"""

DATASOURCE_PROFILES = f"""
WITH {FLAT_TRIPS}
SELECT datasource, count(*) AS trips,
       count(*) FILTER (origin_lon IS NULL) AS no_origin,
       count(*) FILTER (destination_lon IS NULL) AS no_destination,
       count(*) FILTER (datetime IS NULL) AS no_time,
       count(*) FILTER (coalesce(region, '') = '') AS no_region,
       count(*) FILTER (origin_lon = 0 AND origin_lat = 0
                        OR destination_lon = 0 AND destination_lat = 0) AS zero_point,
       count(*) FILTER (id > first_id) AS repeats
FROM (SELECT *, min(id) OVER (PARTITION BY {VALUE_COLUMNS}) AS first_id FROM flat)
GROUP BY datasource"""

REPORTING_GAPS = """
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 / 3600 AS silent_hours
FROM (SELECT datasource,
             lag(datetime) OVER (PARTITION BY datasource ORDER BY datetime) AS silent_from,
             datetime AS silent_until
      FROM trips WHERE datasource IS NOT NULL AND datetime IS NOT NULL)
WHERE silent_until > silent_from + INTERVAL 24 HOUR"""

SPELLING_VARIANTS = """
SELECT region, n AS trips, first(region) OVER (form ORDER BY n DESC, region) AS main_spelling,
       (sum(n) OVER form)::BIGINT AS total_trips
FROM (SELECT region, count(*) AS n FROM trips WHERE region IS NOT NULL GROUP BY region)
WINDOW form AS (PARTITION BY lower(trim(region, ' ')))
QUALIFY count(*) OVER form > 1"""

LOCATION_OUTLIERS = f"""
WITH {FLAT_TRIPS},
starts AS (FROM flat WHERE region <> '' AND origin_lon IS NOT NULL),
homes AS (
    SELECT region, floor(origin_lon) + 0.5 AS home_lon, floor(origin_lat) + 0.5 AS home_lat
    FROM starts GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, home_lon, home_lat) = 1)
SELECT id, region, home_lon, home_lat,
       6371.0088 * acos(greatest(-1, least(1,
           sin(radians(origin_lat)) * sin(radians(home_lat))
           + cos(radians(origin_lat)) * cos(radians(home_lat)) * cos(radians(origin_lon - home_lon))
       ))) AS distance_km
FROM starts JOIN homes USING (region)
WHERE distance_km > 500"""
