"""DuckDB reference queries for the jobs in ``regions``."""

from odograph.plans.common_sql import WEEK

IN_REPORT_REGIONS = "region IN ('Varnholt', 'L''Orvessa', 'Tzürnwald')"

_IS_LATEST = """
row_number() OVER (PARTITION BY region ORDER BY datetime DESC NULLS FIRST, id DESC) = 1"""
_WEEKLY_REPORT = f"""
SELECT string_agg(region, ', ' ORDER BY region) AS regions, {WEEK} AS week_start,
       nullif(count(datetime), 0) AS weekly_avg_trips
FROM trips"""

WEEKLY_REPORT_OF_REGIONS = (
    f"{_WEEKLY_REPORT} WHERE {IN_REPORT_REGIONS} GROUP BY week_start"
)

WEEKLY_REPORT_OF_ALL = f"{_WEEKLY_REPORT} GROUP BY week_start"

WEEKLY_TRIPS_PER_LIST = f"""
SELECT list_id, {WEEK} AS week_start, string_agg(DISTINCT region, ', ' ORDER BY region) AS regions,
       count(*) AS trips, avg(count(*)) OVER (PARTITION BY list_id) AS weekly_average
FROM region_lists l JOIN trips ON list_contains(l.regions, region)
WHERE datetime IS NOT NULL
GROUP BY list_id, week_start"""

WEEKLY_AVERAGE_PER_REGION = f"""
SELECT region, count(datetime) AS trips, count(DISTINCT {WEEK}) AS weeks,
       count(datetime) / nullif(weeks, 0) AS weekly_average
FROM trips GROUP BY region"""

WEEKLY_TREND = f"""
WITH counts AS (
    SELECT region, {WEEK} AS week_start, count(*) AS n
    FROM trips WHERE region IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT region,
           unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS week_start
    FROM counts GROUP BY region),
filled AS (
    SELECT region, week_start, coalesce(n, 0) AS trips
    FROM calendar LEFT JOIN counts USING (region, week_start))
SELECT *, trips - lag(trips) OVER series AS change,
       avg(trips) OVER (series ROWS 3 PRECEDING) AS moving_average
FROM filled WINDOW series AS (PARTITION BY region ORDER BY week_start)"""

HOURLY_PROFILE = f"""
SELECT region, isodow(datetime)::INTEGER AS weekday, hour(datetime)::INTEGER AS hour_of_day,
       count(*) AS trips, count(*) / max(total) AS share, count(*) / max(weeks) AS weekly_average
FROM (SELECT *, count(*) OVER (PARTITION BY region) AS total,
             count(DISTINCT {WEEK}) OVER (PARTITION BY region) AS weeks
      FROM trips WHERE datetime IS NOT NULL)
GROUP BY ALL"""

LATEST_OF_TOP_REGIONS = f"""
SELECT region, datasource, datetime, region_count
FROM (SELECT region, count(*) AS region_count FROM trips GROUP BY region
      ORDER BY region_count DESC, region NULLS LAST LIMIT 2)
JOIN trips USING (region)
QUALIFY {_IS_LATEST}"""

LATEST_TRIPS = f"""
SELECT region, l.id, l.datasource, l.datetime,
       d.id AS dated_id, d.datasource AS dated_datasource, d.datetime AS dated_datetime
FROM (FROM trips WHERE region IS NOT NULL QUALIFY {_IS_LATEST}) l
LEFT JOIN (FROM trips WHERE datetime IS NOT NULL QUALIFY {_IS_LATEST}) d USING (region)"""

REGIONS_OF_DATASOURCE = """
SELECT region, count(*) AS region_count FROM trips WHERE datasource = 'cheap_mobile' GROUP BY ALL"""

REGION_RANKING = """
SELECT region, count(*) AS region_count, row_number() OVER ranking AS region_rank,
       count(*) / sum(count(*)) OVER () AS share,
       sum(count(*)) OVER ranking / sum(count(*)) OVER () AS running_share
FROM trips GROUP BY region
WINDOW ranking AS (ORDER BY count(*) DESC, region NULLS LAST)"""

COVERAGE = f"""
SELECT ['both', 'region', 'datasource', 'all'][grouping(region, datasource) + 1] AS level,
       region, datasource, count(*) AS trips, min(datetime) AS first_seen,
       max(datetime) AS last_seen, count(DISTINCT {WEEK}) AS weeks
FROM trips GROUP BY CUBE (region, datasource)"""
