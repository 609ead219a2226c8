"""DuckDB reference query for the job in ``end_to_end``."""

from odograph.plans.areas_sql import REPORT_BOX_HITS
from odograph.plans.common_sql import (
    MESSAGES,
    VALUE_COLUMNS,
    WEEK,
    build_proximity_join,
    build_ecef_cte,
)
from odograph.plans.regions_sql import IN_REPORT_REGIONS

WEEKLY_OVERVIEW = f"""
WITH {MESSAGES},
flat AS MATERIALIZED (SELECT row_number() OVER () AS id, {VALUE_COLUMNS} FROM messages WHERE is_stored),
{build_ecef_cte("placed", "FROM flat")}, {REPORT_BOX_HITS},
partners AS (
    SELECT a.id, count(*) AS n FROM {build_proximity_join("placed", "placed", 1000)} WHERE a.id <> b.id
    GROUP BY a.id)
SELECT {WEEK} AS week_start, count(*) AS trips,
       count(*) FILTER (origin_inside OR destination_inside) AS box_trips,
       count(*) FILTER ({IN_REPORT_REGIONS}) AS region_trips,
       coalesce(sum(n), 0)::BIGINT AS similar_pairs
FROM tested LEFT JOIN partners USING (id)
GROUP BY week_start"""
