"""Common table expressions shared by the DuckDB statements beside the jobs.

They spell the rules out in the plainest way, without the jobs' shortcuts, so that tests can
check the jobs against them.
"""

_NUMBER = r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?)"
_POINT = rf"(?i)^ *(?:SRID=4326;)?POINT *\( *{_NUMBER} +{_NUMBER} *\) *$"
_TIME_OF_DAY = r"([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?"
_UTC_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})"
_TIMESTAMP = rf"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ]{_TIME_OF_DAY}{_UTC_OFFSET}?)?"
_FIELD = r'("(?:[^"]|"")*"|[^,"]*)'
_KEYS = "['region', 'origin_coord', 'destination_coord', 'datetime', 'datasource']"

VALUE_COLUMNS = "region, origin_lon, origin_lat, destination_lon, destination_lat, datetime, datasource"
WEEK = "date_trunc('week', datetime)::TIMESTAMP"

FLAT_TRIPS = """
flat AS (
    SELECT id, region, o.lon AS origin_lon, o.lat AS origin_lat,
           d.lon AS destination_lon, d.lat AS destination_lat, datetime, datasource
    FROM (
        SELECT *,
               CASE WHEN abs(origin_coord.lon) <= 180 AND abs(origin_coord.lat) <= 90
                    THEN origin_coord END AS o,
               CASE WHEN abs(destination_coord.lon) <= 180 AND abs(destination_coord.lat) <= 90
                    THEN destination_coord END AS d
        FROM trips))"""


def _build_validation_cte(name: str, source: str) -> str:
    """From ``format_fault`` and ``texts``, the list of the five fields, to values and a fault."""
    return f"""
{name} AS MATERIALIZED (
    SELECT *, CASE
        WHEN format_fault IS NOT NULL THEN format_fault
        WHEN region IS NULL OR length(region) > 255 THEN 'bad_region'
        WHEN datasource IS NULL OR length(datasource) > 255 THEN 'bad_datasource'
        WHEN texts[2] IS NOT NULL
             AND (abs(origin_lon) <= 180 AND abs(origin_lat) <= 90) IS NOT TRUE THEN 'bad_point'
        WHEN texts[3] IS NOT NULL
             AND (abs(destination_lon) <= 180 AND abs(destination_lat) <= 90) IS NOT TRUE
             THEN 'bad_point'
        WHEN texts[4] IS NOT NULL AND datetime IS NULL THEN 'bad_time' END AS fault
    FROM (
        SELECT *, texts[1] AS region, texts[5] AS datasource,
               try_cast(regexp_extract(texts[2], '{_POINT}', 1) AS DOUBLE) AS origin_lon,
               try_cast(regexp_extract(texts[2], '{_POINT}', 2) AS DOUBLE) AS origin_lat,
               try_cast(regexp_extract(texts[3], '{_POINT}', 1) AS DOUBLE) AS destination_lon,
               try_cast(regexp_extract(texts[3], '{_POINT}', 2) AS DOUBLE) AS destination_lat,
               CASE WHEN regexp_full_match(texts[4], '{_TIMESTAMP}') AND texts[4] >= '0001'
                    THEN try_cast(regexp_replace(texts[4], '{_UTC_OFFSET}$', '') AS TIMESTAMP)
               END AS datetime
        FROM ({source})))"""


def build_validated_messages_cte(name: str, records: str, envelope: str) -> str:
    """Adds the trip values, ``fault`` and ``is_stored`` to rows with ``record_no`` and ``body``."""
    decoded = f"""
        SELECT *,
               CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                    WHEN NOT list_has_all(json_keys(doc), {_KEYS}) THEN 'missing_key'
               END AS format_fault,
               [CASE WHEN json_type(doc -> k) = 'VARCHAR' THEN doc ->> k
                     WHEN json_type(doc -> k) <> 'NULL' AND k NOT IN ('region', 'datasource')
                     THEN 'not a string' END FOR k IN {_KEYS}] AS texts
        FROM (SELECT *, try_cast(body AS JSON) AS doc FROM ({records}))"""
    return f"""{_build_validation_cte(f"{name}_alone", decoded)},
{name} AS (
    SELECT *,
           count(*) FILTER (fault NOT IN ('bad_point', 'bad_time')) OVER whole = 0
           AND count(fault) OVER up_to_chunk = 0 AS is_stored
    FROM {name}_alone
    WINDOW whole AS (PARTITION BY {envelope}),
           up_to_chunk AS (PARTITION BY {envelope} ORDER BY record_no // 500))"""


MESSAGES = build_validated_messages_cte(
    "messages",
    """
    SELECT envelope_id, delivered_at, record_no, r.message_id, r.body, r.attributes.sender_id,
           r.attributes.approximate_receive_count AS receive_text,
           make_timestamp(1000 * try_cast(
               regexp_extract(r.attributes.sent_timestamp, '^[0-9]{1,13}$') AS BIGINT)) AS sent_at
    FROM (SELECT envelope_id, delivered_at, unnest(records) AS r,
                 (generate_subscripts(records, 1) - 1)::INTEGER AS record_no FROM envelopes)""",
    envelope="envelope_id",
)

CSV_LINES = _build_validation_cte(
    "lines",
    f"""
    SELECT *, CASE WHEN NOT regexp_full_match(line_text, pattern) THEN 'bad_fields' END
                  AS format_fault,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN [parts.a, parts.b, parts.c, parts.d, parts.e]] AS texts
    FROM (
        SELECT *, '^{",".join([_FIELD] * 5)}$' AS pattern,
               regexp_extract(line_text, pattern, ['a', 'b', 'c', 'd', 'e']) AS parts
        FROM trip_csv_lines
        WHERE line_text NOT IN ('', array_to_string({_KEYS}, ',')))""",
)


def build_ecef_cte(name: str, source: str) -> str:
    """Adds the ends ``o`` and ``d`` in metres from the centre of the WGS-84 spheroid."""

    def position(end: str) -> str:
        lon = f"radians({end}_lon)"
        lat = f"radians({end}_lat)"
        normal = f"6378137 / sqrt(1 - 6.69437999014e-3 * sin({lat}) ** 2)"
        return f"""{{'x': {normal} * cos({lat}) * cos({lon}),
                     'y': {normal} * cos({lat}) * sin({lon}),
                     'z': {normal} * (1 - 6.69437999014e-3) * sin({lat})}}"""

    return f"""
{name} AS MATERIALIZED (
    SELECT *, {position("origin")} AS o, {position("destination")} AS d
    FROM ({source}) WHERE origin_lon IS NOT NULL AND destination_lon IS NOT NULL)"""


def build_distance_expr(end: str) -> str:
    """The distance between the positions ``end`` of the placed rows ``a`` and ``b``."""
    squares = " + ".join(f"(a.{end}.{axis} - b.{end}.{axis}) ** 2" for axis in "xyz")
    return f"2 * 6371008.8e0 * asin(least(1, sqrt({squares}) / (2 * 6371008.8e0)))"


def build_proximity_join(left: str, right: str, radius_m: float) -> str:
    """The placed rows ``a`` and ``b`` that are within the radius at both ends.

    Only rows in the same or adjacent slabs along the Earth's axis need to be compared.
    """
    return f"""
    (SELECT l AS a, floor(l.o.z / {radius_m}) + unnest([-1, 0, 1]) AS slab FROM {left} l) lefts
    JOIN (SELECT r AS b, floor(r.o.z / {radius_m}) AS slab FROM {right} r) rights
    ON lefts.slab = rights.slab
        AND {build_distance_expr("o")} <= {radius_m} AND {build_distance_expr("d")} <= {radius_m}"""


ECEF_TRIPS = f"{FLAT_TRIPS}, {build_ecef_cte('placed', 'FROM flat')}"

PAIRS = f"""{ECEF_TRIPS},
pairs AS MATERIALIZED (
    SELECT a, b, {build_distance_expr("o")} AS origin_m, {build_distance_expr("d")} AS destination_m
    FROM {build_proximity_join("placed", "placed", 1000)} WHERE a.id <> b.id)"""


def build_components_cte(name: str, edges: str) -> str:
    """``node`` and its lowest reachable ``component``, from (src, dst) edges in both directions."""
    return f"""
{name}_edges(src, dst) AS MATERIALIZED ({edges}),
{name}_walk(node, component) AS (
    SELECT src, src FROM {name}_edges GROUP BY src HAVING src <= min(dst)
    UNION
    SELECT dst, component FROM {name}_walk JOIN {name}_edges ON src = node),
{name} AS (SELECT node, min(component) AS component FROM {name}_walk GROUP BY node)"""


def _build_in_box_predicate(end: str, geodesic: bool) -> str:
    east_of_side = f"(({end}_lon - west + 720 + 1e-9) % 360 - 1e-9)"

    def edge(corner: str) -> str:
        blend = f"sin(radians({east_of_side})) + sin(radians(width - {east_of_side}))"
        arc = f"degrees(atan(tan(radians({corner})) * ({blend}) / sin(radians(width))))"
        return arc if geodesic else corner

    return f"""coalesce({east_of_side} <= width + 1e-9
        AND {end}_lat BETWEEN {edge("south")} - 1e-9 AND {edge("north")} + 1e-9, false)"""


def build_box_hits_cte(boxes: str) -> str:
    """``usable`` boxes, every trip ``tested`` against each, and the ``hits`` among those."""
    return f"""
usable AS (
    SELECT *, abs(max_lon - min_lon) AS apart, least(apart, 360 - apart) AS width,
           if(apart < 180, least(min_lon, max_lon), greatest(min_lon, max_lon)) AS west,
           least(min_lat, max_lat) AS south, greatest(min_lat, max_lat) AS north
    FROM ({boxes})
    WHERE abs(min_lon) <= 180 AND abs(max_lon) <= 180 AND apart NOT IN (0, 180, 360)
      AND abs(min_lat) < 90 AND abs(max_lat) < 90 AND min_lat <> max_lat),
tested AS NOT MATERIALIZED (
    SELECT *, {_build_in_box_predicate("origin", True)} AS origin_inside,
           {_build_in_box_predicate("destination", True)} AS destination_inside,
           {_build_in_box_predicate("origin", False)} OR {_build_in_box_predicate("destination", False)} AS in_rectangle
    FROM usable, flat),
hits AS (FROM tested WHERE origin_inside OR destination_inside)"""


def build_box_query(bounds: tuple[float, float, float, float]) -> str:
    names = ("min_lon", "min_lat", "max_lon", "max_lat")
    return "SELECT " + ", ".join(
        f"({v})::DOUBLE AS {name}" for v, name in zip(bounds, names)
    )


BOX_HITS = f"{FLAT_TRIPS}, {build_box_hits_cte('FROM query_boxes')}"
