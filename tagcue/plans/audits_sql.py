"""DuckDB reference queries for the audit jobs."""

from tagcue.sql_parts import (
    LOGGED_CTE,
    PAGES_CTES,
    clean,
    clean_live,
    split_on_whitespace,
)

PAIR_FILE_COUNTS = """
WITH split AS (SELECT file_name, string_split(rtrim(line, ','), ',') AS f FROM pair_lines),
marked AS (
    SELECT *, f[1] IN (SELECT f[1] FROM split WHERE len(f) = 2 AND file_name = 'user-ht.csv') AS tagged FROM split
)
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (len(f) < 2) AS too_few,
       count(*) FILTER (len(f) > 2) AS too_many,
       count(*) FILTER (len(f) = 2) AS valid,
       count(DISTINCT f) FILTER (len(f) = 2) AS pair_count,
       count(DISTINCT f[1]) FILTER (len(f) = 2) AS id_count,
       count(DISTINCT f[1]) FILTER (len(f) = 2 AND f[2] = 'None') AS none_ids,
       count(DISTINCT f[1]) FILTER (len(f) = 2 AND NOT tagged) AS orphan_ids
FROM marked GROUP BY ALL
"""

PAGE_NOVELTY = f"""
WITH {PAGES_CTES},
sightings AS (
    SELECT *, row_number() OVER (PARTITION BY message_id, run_id ORDER BY fetched_at, page_id) AS in_run,
           row_number() OVER (PARTITION BY message_id ORDER BY fetched_at, page_id) AS overall
    FROM (SELECT DISTINCT page_id, run_id, fetched_at, message_id FROM entries WHERE message_id IS NOT NULL)
),
contents AS (
    SELECT p.page_id, p.run_id, p.fetched_at, list(message_id ORDER BY message_id) AS ids,
           count(message_id) AS post_count, count(*) FILTER (in_run = 1) AS new_in_run,
           count(*) FILTER (overall = 1) AS new_overall
    FROM parsed p LEFT JOIN sightings USING (page_id) WHERE readable GROUP BY ALL
)
SELECT page_id, run_id, post_count, new_in_run, new_overall,
       post_count > 0 AND ids IS NOT DISTINCT FROM lag(ids) OVER (PARTITION BY run_id ORDER BY fetched_at, page_id)
           AS repeats_previous
FROM contents
"""

MISMATCHED_TOKENS = f"""
SELECT kind, train_token, live_token, count(DISTINCT post_id) AS post_count
FROM (
    SELECT post_id, 'word' AS kind, {clean_live("raw")} AS live_token,
           CASE WHEN contains({clean("raw")}, 'http') THEN '' ELSE {clean("raw")} END AS train_token
    FROM (SELECT post_id, unnest({split_on_whitespace("body")}) AS raw FROM posts)
    UNION ALL
    SELECT post_id, 'tag', lower(raw), {clean("raw")} FROM (SELECT post_id, unnest(hashtags) AS raw FROM posts)
)
WHERE train_token <> live_token GROUP BY ALL
"""

MATRIX_SHAPES = f"""
WITH {LOGGED_CTE},
cells AS (
    SELECT *, count(*) OVER (PARTITION BY kind, row_id) AS across, count(*) OVER (PARTITION BY kind, token) AS down,
           bool_or(kind = 'tag') OVER (PARTITION BY row_id) AS tagged
    FROM logged
)
SELECT kind, count(DISTINCT row_id) AS post_count, count(DISTINCT token) AS token_count, count(*) AS cell_count,
       any_value(logged_rows) - count(*) AS repeats,
       count(DISTINCT row_id) FILTER (NOT tagged) AS outside_primary,
       max(across) AS longest_row, max(down) AS longest_column,
       count(DISTINCT row_id) FILTER (across > 500) AS heavy_posts,
       count(DISTINCT token) FILTER (down > 500) AS heavy_tokens
FROM cells JOIN (SELECT kind, count(token) AS logged_rows FROM interactions GROUP BY ALL) USING (kind)
GROUP BY ALL
"""
