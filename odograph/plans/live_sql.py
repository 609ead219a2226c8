"""DuckDB reference queries for the final results of the streaming jobs in ``live``."""

from odograph.plans.common_sql import (
    BOX_HITS,
    CSV_LINES,
    MESSAGES,
    PAIRS,
    VALUE_COLUMNS,
    WEEK,
)

DELIVERY_STATUS = f"""
WITH {MESSAGES}
SELECT e.delivered_at::DATE AS delivery_date, count(DISTINCT envelope_id) AS envelopes,
       count(record_no) AS received, count(*) FILTER (is_stored) AS stored, count(fault) AS faulty,
       count(*) FILTER (fault IS NULL AND NOT is_stored) AS lost_valid
FROM envelopes e LEFT JOIN messages USING (envelope_id)
GROUP BY ALL"""

DISTINCT_MESSAGES = f"""
WITH {MESSAGES}
SELECT DISTINCT ON (message_id, body) message_id, {VALUE_COLUMNS} FROM messages WHERE fault IS NULL"""

FILE_STATUS = f"""
WITH {CSV_LINES}
SELECT file_name, count(*) FILTER (fault IS NULL) AS stored, count(fault) AS rejected,
       min(datetime) FILTER (fault IS NULL) AS first_trip,
       max(datetime) FILTER (fault IS NULL) AS last_trip
FROM lines GROUP BY file_name"""

WEEKLY_MESSAGES_PER_REGION = f"""
WITH {MESSAGES}
SELECT region, {WEEK} AS week_start, count(*) AS trips,
       count(*) FILTER (delivered_at >= {WEEK} + INTERVAL 7 DAY) AS late_trips
FROM messages WHERE fault IS NULL AND datetime IS NOT NULL
GROUP BY ALL"""

WEEKLY_STARTS_AND_ENDS_PER_BOX = f"""
WITH {BOX_HITS}
SELECT box_id, {WEEK} AS week_start, count(*) AS trips, count(*) FILTER (origin_inside) AS starts,
       count(*) FILTER (destination_inside) AS ends
FROM hits WHERE datetime IS NOT NULL GROUP BY ALL"""

PAIRS_WITH_REGIONS = f"""
WITH {PAIRS}
SELECT a.id AS id_a, b.id AS id_b, a.region AS region_a, b.region AS region_b
FROM pairs WHERE a.id < b.id"""
