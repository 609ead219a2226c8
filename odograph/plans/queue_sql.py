"""DuckDB reference queries for the jobs in ``queue``, excluding generated ids."""

from odograph.plans.common_sql import (
    FLAT_TRIPS,
    MESSAGES,
    VALUE_COLUMNS,
    build_validated_messages_cte,
)

_FILE_MESSAGES = build_validated_messages_cte(
    "file_messages",
    """
    SELECT file_name, record_no, r ->> 'messageId' AS message_id,
           CASE WHEN json_type(r -> 'body') = 'VARCHAR' THEN r ->> 'body' END AS body
    FROM (SELECT file_name, unnest(items) AS r, generate_subscripts(items, 1) - 1 AS record_no
          FROM (SELECT file_name, try_cast(file_text AS JSON) -> '$.Records[*]' AS items
                FROM envelope_files))""",
    envelope="file_name",
)

FLAT_RECORDS = f"""
WITH {MESSAGES}
SELECT envelope_id, record_no, message_id, sender_id,
       try_cast(regexp_extract(receive_text, '^[0-9]{{1,9}}$') AS INTEGER) AS receive_count,
       sent_at, body
FROM messages"""

ENVELOPE_OUTCOMES = f"""
WITH {MESSAGES},
counts AS (
    SELECT envelope_id, count(record_no)::INTEGER AS received,
           (count(*) FILTER (is_stored))::INTEGER AS stored
    FROM envelopes LEFT JOIN messages USING (envelope_id) GROUP BY ALL),
causes AS (
    SELECT DISTINCT ON (envelope_id) envelope_id, record_no AS cause_no, fault AS cause
    FROM messages WHERE fault IS NOT NULL
    ORDER BY fault IN ('bad_point', 'bad_time'), record_no)
SELECT envelope_id, received, stored,
       CASE WHEN received = 0 THEN 'empty' WHEN stored = received THEN 'complete'
            WHEN stored = 0 THEN 'dropped' ELSE 'truncated' END AS outcome,
       cause_no, cause
FROM counts LEFT JOIN causes USING (envelope_id)"""

INGESTED_TRIPS = f"WITH {MESSAGES} SELECT {VALUE_COLUMNS} FROM messages WHERE is_stored"

STORED_AND_QUARANTINED = f"""
WITH {MESSAGES}
SELECT envelope_id, record_no, fault AS reason, body FROM messages WHERE fault IS NOT NULL
UNION ALL BY NAME
SELECT envelope_id, record_no, {VALUE_COLUMNS} FROM messages WHERE fault IS NULL"""

OLD_AND_APPENDED_TRIPS = f"""
WITH {FLAT_TRIPS}, {MESSAGES}
SELECT id AS old_id, {VALUE_COLUMNS} FROM flat
UNION ALL
SELECT NULL, {VALUE_COLUMNS} FROM messages WHERE is_stored"""

LOST_MESSAGES = f"""
WITH {MESSAGES}
SELECT envelope_id, record_no, message_id, {VALUE_COLUMNS}
FROM messages WHERE fault IS NULL
QUALIFY NOT bool_or(is_stored) OVER (PARTITION BY message_id, body)
    AND row_number() OVER (PARTITION BY message_id, body ORDER BY envelope_id, record_no) = 1"""

REPLAYED_TRIPS = (
    f"WITH {_FILE_MESSAGES} SELECT {VALUE_COLUMNS} FROM file_messages WHERE is_stored"
)

REPLAYED_RECORDS = f"""
WITH {_FILE_MESSAGES}
SELECT file_name, record_no::INTEGER AS record_no, {VALUE_COLUMNS} FROM file_messages WHERE is_stored"""

NEW_FILE_MESSAGES = f"""
WITH {MESSAGES}, {_FILE_MESSAGES}
SELECT message_id, min(file_name) AS file_name, {VALUE_COLUMNS}
FROM file_messages f
WHERE fault IS NULL AND NOT EXISTS (
    FROM messages m WHERE m.message_id IS NOT DISTINCT FROM f.message_id AND m.body = f.body)
GROUP BY message_id, body, {VALUE_COLUMNS}"""

PUBLISHABLE_TRIPS = f"""
WITH {FLAT_TRIPS}
SELECT {VALUE_COLUMNS} FROM flat
WHERE length(region) <= 255 AND length(datasource) <= 255
  AND (datetime IS NULL OR year(datetime) BETWEEN 1 AND 9999)"""
