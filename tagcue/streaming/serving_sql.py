"""DuckDB reference queries for the final output of the serving jobs."""

from tagcue.sql_parts import (
    ASCII_SPACE,
    FEED_CTES,
    MODEL_CTES,
    best,
    clean,
    live_words,
    scores,
)

LIVE_RECOMMENDATIONS = f"""
WITH {MODEL_CTES}, {FEED_CTES}
SELECT row_id AS record_id, item AS tag, score, rank FROM {best(scores("live"))}
"""

TRACKED_RECOMMENDATIONS = f"""
WITH {MODEL_CTES}, {FEED_CTES},
tracked AS (SELECT record_id AS row_id FROM messages WHERE list_contains({live_words("text")}, 'pizza'))
SELECT row_id AS record_id, item AS tag, score, rank FROM {best(scores("live SEMI JOIN tracked USING (row_id)"))}
"""

PLACE_RECOMMENDATIONS = f"""
WITH {MODEL_CTES}, {FEED_CTES},
places AS (SELECT record_id AS row_id, 'location' AS kind, {clean("place")} AS token FROM messages)
SELECT row_id AS record_id, item AS tag, score, coalesce(weight, 0) AS place_score, rank
FROM {best(scores("(FROM live UNION ALL FROM places)", "whole_model"))}
JOIN places USING (row_id) LEFT JOIN whole_model USING (item, kind, token)
"""

MESSAGE_REPORTS = f"""
WITH {MODEL_CTES}, {FEED_CTES},
known AS (
    SELECT row_id AS record_id, string_agg(token, ' ' ORDER BY token) AS listed
    FROM live JOIN model_dictionary USING (kind, token) WHERE kind = 'word' GROUP BY ALL
),
proposals AS (
    SELECT row_id AS record_id, string_agg(item, ' ' ORDER BY rank) AS names,
           string_agg(printf('(%s : %.6f)', item, score), chr(10) ORDER BY rank) AS lines
    FROM {best(scores("live"))} GROUP BY ALL
),
parts AS (
    SELECT record_id, lines, coalesce(listed, '') AS known_words, coalesce(names, '') AS recommended,
           lower(regexp_replace(rtrim(regexp_replace(text, '{ASCII_SPACE}+', ' ', 'g'), ' '),
                                '[^A-Za-z0-9 ]', '', 'g')) AS words,
           coalesce(array_to_string(list_transform(tags, lambda t: lower(coalesce(t, ''))), ', '), '') AS used_tags
    FROM messages LEFT JOIN known USING (record_id) LEFT JOIN proposals USING (record_id)
)
SELECT record_id, words, known_words, used_tags, recommended,
       CASE WHEN words IS NULL THEN '' ELSE concat_ws(
           chr(10), repeat('-', 57), 'payload: ' || payload, 'words: ' || words, 'known words: ' || known_words,
           'hashtags used: ' || used_tags, 'hashtags recommended:', lines, repeat('-', 57)) END AS report
FROM live_feed LEFT JOIN parts USING (record_id)
"""
