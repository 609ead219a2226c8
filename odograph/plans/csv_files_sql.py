"""DuckDB reference queries for the jobs in ``csv_files``, excluding generated ids."""

from odograph.plans.common_sql import (
    CSV_LINES,
    FLAT_TRIPS,
    ECEF_TRIPS,
    VALUE_COLUMNS,
    build_proximity_join,
    build_ecef_cte,
)

CSV_TRIPS = f"WITH {CSV_LINES} SELECT {VALUE_COLUMNS} FROM lines WHERE fault IS NULL"

REJECTED_LINES = f"""
WITH {CSV_LINES}
SELECT file_name, line_no, fault AS reason, line_text FROM lines WHERE fault IS NOT NULL"""

REGIONS_IN_BOTH_TABLES = f"""
WITH {CSV_LINES}
SELECT region, count(*) FILTER (is_csv) AS csv_count, count(*) FILTER (NOT is_csv) AS stored_count
FROM (SELECT region, datasource, true AS is_csv FROM lines WHERE fault IS NULL
      UNION ALL SELECT region, datasource, false FROM trips)
WHERE datasource = 'cheap_mobile'
GROUP BY region"""

OLD_AND_MERGED_TRIPS = f"""
WITH {FLAT_TRIPS}, {CSV_LINES}
SELECT id AS old_id, {VALUE_COLUMNS} FROM flat
UNION ALL
SELECT NULL, *
FROM (SELECT {VALUE_COLUMNS} FROM lines WHERE fault IS NULL EXCEPT SELECT {VALUE_COLUMNS} FROM flat)"""

LINE_MATCHES = f"""
WITH {ECEF_TRIPS}, {CSV_LINES}, {build_ecef_cte("probes", "FROM lines WHERE fault IS NULL")},
found AS (
    SELECT a.file_name, a.line_no, b.id, b.datetime AS match_time
    FROM {build_proximity_join("probes", "placed", 1000)})
SELECT file_name, line_no, count(id) AS matches, min(id) AS first_match_id,
       max(match_time) AS last_match_time
FROM lines LEFT JOIN found USING (file_name, line_no)
WHERE fault IS NULL
GROUP BY ALL"""
