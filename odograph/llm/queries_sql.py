"""DuckDB SQL reference implementations for some of the jobs in ``queries``."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

REPEATED_WORDS = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{_WORD_PATTERN}') AS words FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS run
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
starts AS (
    SELECT *, run IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY run) AS seen
    FROM windows),
judged AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM starts)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id"""

SIMILAR_LINES = f"""
WITH lines AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS age,
           list_distinct(regexp_extract_all(lower(line), '{_WORD_PATTERN}')) AS words
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS line_no
          FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents))),
postings AS (SELECT age, len(words) AS size, unnest(words) AS word FROM lines),
matched AS (
    SELECT later.age
    FROM postings later JOIN postings earlier ON later.word = earlier.word
    WHERE earlier.age < later.age
      AND 5 * least(later.size, earlier.size) >= 4 * greatest(later.size, earlier.size)
    GROUP BY later.age, later.size, earlier.age, earlier.size
    HAVING 5 * count(*) >= 4 * (later.size + earlier.size - count(*))),
judged AS (SELECT *, age IN (FROM matched) AS removed FROM lines)
SELECT doc_id, count(*) FILTER (removed) AS n_removed,
       coalesce(list(line_no ORDER BY line_no) FILTER (removed), []) AS removed_lines,
       coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed), left(text, 0))
           AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, documents.text"""
