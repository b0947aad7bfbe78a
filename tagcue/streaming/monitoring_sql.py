"""DuckDB queries for the final output of the monitoring jobs."""

from tagcue.sql_parts import (
    ASCII_SPACE,
    FEED_CTES,
    MODEL_CTES,
    best,
    clean_live,
    from_millis,
    split_on_whitespace,
    scores,
    training_tags,
    utc_hour,
)

HOURLY_CATEGORIES = f"""
WITH {FEED_CTES}
SELECT {utc_hour("received_at")} AS hour_start,
       CASE WHEN regexp_full_match(coalesce(payload, ''), '{ASCII_SPACE}*') THEN 'blank'
            WHEN j IS NULL THEN 'malformed'
            WHEN text IS NOT NULL AND tags IS NOT NULL AND mentions IS NOT NULL THEN 'message'
            WHEN text IS NOT NULL THEN 'partial'
            WHEN (j ->> '$.delete') IS NOT NULL THEN 'delete'
            WHEN (j ->> '$.limit') IS NOT NULL THEN 'limit'
            ELSE 'other' END AS category,
       count(*) AS record_count,
       max(floor(epoch_us(received_at) / 1000)::BIGINT - event_ms) FILTER (text IS NOT NULL) AS max_delay_ms
FROM records GROUP BY ALL
"""

WINDOW_TOP_TAGS = f"""
WITH {FEED_CTES},
uses AS (
    SELECT token AS tag, author, event_ms // 3600000 - unnest(range(6)) AS hour
    FROM live JOIN messages ON record_id = row_id
    WHERE kind = 'tag' AND author IS NOT NULL AND epoch_us(received_at) - event_ms * 1000 <= 3600000000
)
SELECT {from_millis("hour * 3600000")} AS window_start, tag, count(DISTINCT author) AS authors,
       row_number() OVER (PARTITION BY hour ORDER BY authors DESC, tag) AS rank
FROM uses GROUP BY hour, tag QUALIFY rank <= 10
"""

HOURLY_HITS = f"""
WITH {FEED_CTES}, {MODEL_CTES},
cases AS (SELECT row_id, list(token) AS truth FROM live WHERE kind = 'tag' GROUP BY ALL),
clues AS (
    SELECT record_id AS row_id, 'word' AS kind, {clean_live("piece")} AS token
    FROM (SELECT record_id, unnest({split_on_whitespace("text")}) AS piece FROM messages) WHERE NOT starts_with(piece, '#')
    UNION ALL SELECT * FROM live WHERE kind = 'mention'
)
SELECT {utc_hour("received_at")} AS hour_start, count(DISTINCT row_id) AS cases,
       count(DISTINCT row_id) FILTER (item IS NOT NULL) AS answered,
       count(DISTINCT row_id) FILTER (list_contains(truth, item)) AS hits, hits / count(DISTINCT row_id) AS hit_rate
FROM cases JOIN live_feed ON record_id = row_id
LEFT JOIN {best(scores("clues", "(FROM model WHERE item <> 'None')"))} USING (row_id) GROUP BY hour_start
"""

UNKNOWN_TAG_ALERTS = f"""
WITH {FEED_CTES},
first_uses AS (
    SELECT tag, author, min(received_at) AS used_at
    FROM (SELECT *, unnest({training_tags("tags")}) AS tag FROM messages WHERE author IS NOT NULL)
    WHERE tag NOT IN (SELECT token FROM model_dictionary WHERE kind = 'tag') GROUP BY ALL
)
SELECT tag, min(used_at) AS first_seen_at, list(used_at ORDER BY used_at)[3] AS alert_at
FROM first_uses GROUP BY tag HAVING count(*) >= 3
"""
