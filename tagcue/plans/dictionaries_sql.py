"""DuckDB reference queries for the dictionary jobs whose ordinals are fully determined by their input."""

from tagcue.sql_parts import FEED_CTES, LOGGED_CTE, utc_day

POST_VECTORS = f"""
WITH {LOGGED_CTE}
SELECT row_id AS post_id, kind, coalesce(string_agg(ordinal, ' ' ORDER BY ordinal), '') AS ordinals,
       count(ordinal) AS known_count, count(*) - count(ordinal) AS unknown_count,
       (SELECT count(*) FROM model_dictionary d WHERE d.kind = l.kind) AS dictionary_size
FROM logged l LEFT JOIN model_dictionary USING (kind, token) GROUP BY row_id, l.kind
"""

LIVE_TOKENS = f"""
WITH {FEED_CTES}
SELECT record_id, received_at, kind, token, ordinal
FROM live JOIN live_feed ON record_id = row_id LEFT JOIN model_dictionary USING (kind, token)
"""

DAILY_COVERAGE = f"""
WITH {FEED_CTES}
SELECT {utc_day("received_at")} AS day, kind, count(*) AS token_uses, count(*) - count(ordinal) AS unknown_uses,
       count(DISTINCT token) FILTER (ordinal IS NULL) AS unknown_tokens, count(DISTINCT row_id) AS record_count,
       count(DISTINCT row_id) - count(DISTINCT row_id) FILTER (ordinal IS NOT NULL) AS blind_records
FROM live JOIN live_feed ON record_id = row_id LEFT JOIN model_dictionary USING (kind, token) GROUP BY ALL
"""
