"""DuckDB reference queries for the archive jobs."""

from tagcue.sql_parts import FEED_CTES, PAGES_CTES, live_words

KEYWORD_POSTS = f"""
SELECT post_id,
       max(coalesce(len(list_filter({live_words("body")}, lambda w: w = 'pizza')), 0)) AS hits,
       bool_or(coalesce(len(list_filter(hashtags, lambda t: lower(t) = 'pizza')), 0) > 0) AS tagged
FROM posts GROUP BY ALL HAVING hits > 0 OR tagged
"""

LATEST_POST_VERSIONS = f"""
WITH {PAGES_CTES},
versions AS (
    SELECT post_id, fetched_at, body, author_location FROM posts
    UNION ALL
    SELECT message_id::BIGINT, fetched_at, body, author_location
    FROM entries WHERE regexp_full_match(message_id, '[0-9]{{1,18}}')
)
SELECT v.*, CASE WHEN newest IS NULL THEN 'inserted' WHEN fetched_at > newest THEN 'updated' ELSE 'kept' END AS action
FROM versions v LEFT JOIN (SELECT post_id, max(fetched_at) AS newest FROM posts GROUP BY ALL) USING (post_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY post_id ORDER BY fetched_at DESC, body DESC NULLS LAST, author_location DESC NULLS LAST)
"""

DELETED_POSTS = f"""
WITH {FEED_CTES},
noticed AS (
    SELECT deleted_id::BIGINT AS post_id, count(*) AS notices, min(received_at) AS first_notice_at
    FROM records WHERE regexp_full_match(deleted_id, '[0-9]{{1,18}}') GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM posts p WHERE p.post_id = n.post_id) AS rows_removed FROM noticed n
"""
