"""DuckDB reference queries for the jobs in ``maintenance``."""

from odograph.plans.common_sql import (
    FLAT_TRIPS,
    MESSAGES,
    VALUE_COLUMNS,
    WEEK,
    build_box_hits_cte,
    build_box_query,
)

ALL_TRIPS = f"WITH {FLAT_TRIPS} FROM flat"

TRIP_COUNT = "SELECT count(*) AS trips FROM trips"

LIFE_CYCLE_COUNTS = """
SELECT step_no, step_name, if(is_filled, (SELECT count(*) FROM trips), 0) AS row_count,
       if(is_filled, (SELECT max(id) FROM trips), NULL) AS max_id
FROM (VALUES (1, 'create', false), (2, 'load', true), (3, 'create_again', true),
             (4, 'truncate', false), (5, 'reload', true), (6, 'recreate', false))
     steps(step_no, step_name, is_filled)"""

COUNTS_AFTER_EACH_ACTION = f"""
WITH {FLAT_TRIPS}, {MESSAGES},
steps(step_no, step_name, given, deduplicated, ingests) AS (
    VALUES (1, 'recreate', 0, 0, 0), (2, 'ingest', 0, 0, 1), (3, 'truncate', 0, 0, 0),
           (4, 'load', 1, 0, 0), (5, 'deduplicate', 0, 1, 0), (6, 'ingest_again', 0, 1, 1),
           (7, 'cluster', 0, 1, 1), (8, 'stream_ingest', 0, 1, 2)),
tallies AS (
    SELECT count(*) FILTER (is_given) AS in_trips, count(*) FILTER (NOT is_given) AS in_queue
    FROM (SELECT {VALUE_COLUMNS}, true AS is_given FROM flat
          UNION ALL SELECT {VALUE_COLUMNS}, false FROM messages WHERE is_stored)
    GROUP BY {VALUE_COLUMNS})
SELECT step_no, step_name, coalesce(sum(copies), 0)::BIGINT AS row_count, row_count AS distinct_ids,
       count(*) FILTER (copies > 0) AS distinct_trips
FROM (SELECT *, given * in_trips + deduplicated * least(in_trips, 1) + ingests * in_queue AS copies
      FROM steps LEFT JOIN tallies ON true)
GROUP BY step_no, step_name"""

DISTINCT_TRIPS = f"""
WITH {FLAT_TRIPS}
SELECT min(id) AS id, {VALUE_COLUMNS}, count(*) AS copies FROM flat GROUP BY ALL"""

TRIPS_IN_LOOKUP_BOX = f"""
WITH {FLAT_TRIPS}, {build_box_hits_cte(build_box_query((10.9, 48.6, 11.7, 49.2)))}
SELECT id, {VALUE_COLUMNS}, origin_inside, destination_inside FROM hits"""

UPDATED_WEEKLY_COUNTS = f"""
WITH {MESSAGES}
SELECT region, {WEEK} AS week_start, count(*) FILTER (is_old) AS trips_before, count(*) AS trips,
       CASE WHEN NOT bool_or(is_old) THEN 'inserted' WHEN bool_and(is_old) THEN 'unchanged'
            ELSE 'updated' END AS change
FROM (SELECT region, datetime, true AS is_old FROM trips
      UNION ALL SELECT region, datetime, false FROM messages WHERE fault IS NULL)
WHERE datetime IS NOT NULL
GROUP BY ALL"""

DATABASE_COMPATIBLE_TRIPS = f"""
WITH {FLAT_TRIPS}
FROM flat WHERE (length(region) > 255 OR length(datasource) > 255) IS NOT TRUE"""
