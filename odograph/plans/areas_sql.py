"""DuckDB reference queries for the jobs in ``areas``."""

from odograph.plans.common_sql import (
    BOX_HITS,
    FLAT_TRIPS,
    WEEK,
    build_box_hits_cte,
    build_box_query,
)

REPORT_BOX_HITS = build_box_hits_cte(build_box_query((-120, -30, 50, 70)))

_AVERAGE = f"""count(datetime) AS trips, count(DISTINCT {WEEK}) AS weeks,
       count(datetime) / nullif(count(DISTINCT {WEEK}), 0) AS weekly_average"""

WEEKLY_BOX_REPORT = f"""
WITH {FLAT_TRIPS}, {REPORT_BOX_HITS}
SELECT string_agg(region, ',' ORDER BY region) AS regions,
       -35e0 AS bounding_box_longitude, 20e0 AS bounding_box_latitude,
       {WEEK} AS week_start, nullif(count(datetime), 0) AS weekly_avg_trips
FROM hits GROUP BY week_start ORDER BY week_start DESC NULLS FIRST LIMIT 100"""

WEEKLY_AVERAGE_IN_BOX = (
    f"WITH {FLAT_TRIPS}, {REPORT_BOX_HITS} SELECT {_AVERAGE} FROM hits"
)

WEEKLY_AVERAGE_PER_BOX = f"""
WITH {BOX_HITS}
SELECT box_id, {_AVERAGE} FROM usable LEFT JOIN hits USING (box_id) GROUP BY box_id"""

WEEKLY_TRIPS_PER_BOX = f"""
WITH {BOX_HITS}
SELECT box_id, {WEEK} AS week_start, (min_lon + max_lon) / 2 AS centre_lon,
       (min_lat + max_lat) / 2 AS centre_lat, count(*) AS trips,
       count(DISTINCT region) AS region_count
FROM hits WHERE datetime IS NOT NULL
GROUP BY 1, 2, 3, 4
QUALIFY row_number() OVER (PARTITION BY box_id ORDER BY week_start DESC) <= 100"""

GEODESIC_AND_PLANAR_COUNTS = f"""
WITH {BOX_HITS},
counts AS (
    SELECT box_id, count(*) FILTER (origin_inside OR destination_inside) AS on_globe,
           count(*) FILTER (in_rectangle) AS on_plane,
           count(*) FILTER ((origin_inside OR destination_inside) AND in_rectangle) AS on_both
    FROM tested GROUP BY box_id)
SELECT box_id, width IS NOT NULL AS usable,
       if(width IS NOT NULL, coalesce(on_globe, 0), NULL) AS geodesic_trips,
       if(width IS NOT NULL, coalesce(on_plane, 0), NULL) AS planar_trips,
       if(width IS NOT NULL, coalesce(on_both, 0), NULL) AS both_trips
FROM query_boxes LEFT JOIN usable USING (box_id) LEFT JOIN counts USING (box_id)"""

BOX_FLOWS = f"""
WITH {BOX_HITS}
SELECT s.box_id AS origin_box_id, e.box_id AS destination_box_id, count(*) AS trips,
       count(*) / count(DISTINCT {WEEK}) AS weekly_average
FROM hits s JOIN hits e USING (id, datetime)
WHERE s.origin_inside AND e.destination_inside
GROUP BY ALL"""

BUSIEST_REGIONS_PER_BOX = f"""
WITH {BOX_HITS},
latest AS (
    SELECT box_id, region, count(*) OVER (PARTITION BY box_id, region) AS region_count,
           datasource, datetime
    FROM hits WHERE region IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY box_id, region ORDER BY datetime DESC NULLS FIRST, id DESC) = 1)
SELECT box_id, (row_number() OVER (
           PARTITION BY box_id ORDER BY region_count DESC, region))::INTEGER AS region_rank,
       region, region_count, datasource, datetime
FROM latest QUALIFY region_rank <= 2"""
