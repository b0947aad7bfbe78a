"""DuckDB queries for the final output tables of the ingestion jobs."""

from tagcue.sql_parts import (
    COLLECTED_CTES,
    FEED_CTES,
    from_millis,
    live_words,
    llr,
    or_placeholder,
    training_tags,
    training_words,
)

COLLECTED_INTERACTIONS = f"""
WITH {COLLECTED_CTES}
SELECT row_id AS message_id, kind, token, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       count(DISTINCT page_id) AS page_count
FROM collected WHERE token <> '' GROUP BY ALL
"""

TERM_MATCHES = f"""
WITH {FEED_CTES}
SELECT record_id, term_id, message_id
FROM (SELECT *, {live_words("text")} AS words FROM messages)
JOIN (SELECT *, {live_words("term")} AS wanted FROM track_terms) ON len(wanted) > 0 AND list_has_all(words, wanted)
"""

COLLECTED_LIVE_PAIRS = f"""
WITH {FEED_CTES}
SELECT message_id, kind, token, min(received_at) AS first_received_at
FROM (
    SELECT *, 'word' AS kind, unnest({training_words("text")}) AS token FROM messages
    UNION ALL SELECT *, 'tag', unnest({or_placeholder(training_tags("tags"))}) FROM messages
    UNION ALL SELECT *, 'mention', unnest({or_placeholder("list_filter(mentions, lambda m: m <> '')")}) FROM messages
    UNION ALL SELECT *, 'location', unnest({or_placeholder(training_tags("[place]"))}) FROM messages
)
WHERE message_id IS NOT NULL AND token <> '' GROUP BY ALL
"""

CURRENT_MESSAGES = f"""
WITH {FEED_CTES}
SELECT message_id, record_id, author, {from_millis("event_ms")} AS posted_at, text,
       count(*) OVER (PARTITION BY message_id) AS deliveries
FROM messages m ANTI JOIN records r ON r.deleted_id = m.message_id WHERE message_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, record_id) = 1
"""

LIVE_TAG_INDICATORS = f"""
WITH {FEED_CTES},
uses AS (
    SELECT message_id, token, count(*) OVER (PARTITION BY token) AS n
    FROM live JOIN messages ON record_id = row_id WHERE kind = 'tag' AND message_id IS NOT NULL
    GROUP BY message_id, token
),
cells AS (
    SELECT a.token AS tag, b.token AS other_tag, a.n AS tag_total, b.n AS other_total, count(*) AS together,
           (SELECT count(DISTINCT message_id) FROM messages) AS total
    FROM uses a JOIN uses b ON a.message_id = b.message_id AND a.token <> b.token GROUP BY ALL
)
SELECT tag, other_tag, together, {llr("together", "tag_total", "other_total", "total")} AS llr,
       row_number() OVER (PARTITION BY tag ORDER BY llr DESC, other_tag) AS rank
FROM cells WHERE llr > 0 QUALIFY rank <= 100
"""
