"""DuckDB reference queries for the final session recommendations and tag adoptions."""

from tagcue.sql_parts import FEED_CTES, MODEL_CTES, best, from_millis, scores

_AUTHORED_CTE = """
authored AS (SELECT * FROM messages WHERE message_id IS NOT NULL AND author IS NOT NULL AND event_ms IS NOT NULL)"""

SESSION_TAGS = f"""
WITH {FEED_CTES}, {MODEL_CTES}, {_AUTHORED_CTE},
gaps AS (SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY author ORDER BY event_ms) AS gap FROM authored),
members AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap >= 1800000) OVER (ORDER BY author, event_ms) AS session FROM gaps
),
pooled AS (SELECT session AS row_id, kind, token FROM members JOIN live ON live.row_id = record_id),
sessions AS (
    SELECT session AS row_id, author, min(event_ms) AS start_ms, max(event_ms) AS end_ms,
           count(DISTINCT message_id) AS message_count
    FROM members GROUP BY ALL
)
SELECT author, {from_millis("start_ms")} AS session_start, item AS tag, {from_millis("end_ms")} AS session_end,
       message_count, score, rank
FROM sessions JOIN {best(scores("pooled"))} USING (row_id)
"""

ADOPTED_TAGS = f"""
WITH {FEED_CTES}, {MODEL_CTES}, {_AUTHORED_CTE},
firsts AS (
    SELECT record_id AS row_id, message_id, author, event_ms FROM authored
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, record_id) = 1
),
uses AS (SELECT firsts.*, token AS item FROM firsts JOIN live USING (row_id) WHERE kind = 'tag'),
offers AS (SELECT * FROM firsts JOIN {best(scores("live"))} USING (row_id) ANTI JOIN uses USING (row_id, item))
SELECT o.message_id, item AS tag, u.message_id AS adopted_in, u.event_ms - o.event_ms AS delay_ms
FROM offers o JOIN uses u USING (author, item) WHERE delay_ms BETWEEN 1 AND 86400000
QUALIFY row_number() OVER (PARTITION BY o.message_id, item ORDER BY delay_ms, adopted_in) = 1
"""
