"""DuckDB reference queries for the jobs in ``groups``."""

from odograph.plans.common_sql import PAIRS, build_components_cte

_SAME_HOUR = "SELECT a.id, b.id FROM pairs WHERE hour(a.datetime) = hour(b.datetime)"
_BOTH_OLD = f"{_SAME_HOUR} AND greatest(a.datetime, b.datetime) < '2023-01-01'"
_BOTH_CORE = (
    "SELECT a.id, b.id FROM pairs WHERE a.id IN (FROM core) AND b.id IN (FROM core)"
)

TRIP_GROUPS = f"""
WITH RECURSIVE {PAIRS}, {build_components_cte("linked", _SAME_HOUR)}
SELECT id, coalesce(component, id) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM flat LEFT JOIN linked ON node = id"""

OLD_AND_NEW_GROUPS = f"""
WITH RECURSIVE {PAIRS}, {build_components_cte("linked", _SAME_HOUR)}, {build_components_cte("earlier", _BOTH_OLD)}
SELECT id, if(datetime < '2023-01-01', coalesce(earlier.component, id), NULL) AS old_group_id,
       coalesce(linked.component, id) AS group_id
FROM flat LEFT JOIN linked ON linked.node = id LEFT JOIN earlier ON earlier.node = id"""

DENSITY_CLUSTERS = f"""
WITH RECURSIVE {PAIRS},
core AS (SELECT a.id FROM pairs GROUP BY a.id HAVING count(*) >= 4),
{build_components_cte("linked", _BOTH_CORE)},
clusters AS (SELECT id, coalesce(component, id) AS own FROM core LEFT JOIN linked ON node = id),
touching AS (SELECT a.id, min(own) AS nearby FROM pairs JOIN clusters c ON c.id = b.id GROUP BY 1)
SELECT id, CASE WHEN own IS NOT NULL THEN 'core' WHEN nearby IS NOT NULL THEN 'border'
                ELSE 'noise' END AS role,
       coalesce(own, nearby) AS cluster_id
FROM flat LEFT JOIN clusters USING (id) LEFT JOIN touching USING (id)"""
