"""DuckDB reference queries for the association jobs."""

from tagcue.sql_parts import ARCHIVED_CTE, LOGGED_CTE, draw, llr, training_ctes, utc_day

KEPT_PAIRS = f"""
WITH {LOGGED_CTE}
SELECT kind, row_id AS post_id, token, count(*) OVER (PARTITION BY kind, row_id) AS post_pairs,
       count(*) OVER (PARTITION BY kind, token) AS token_pairs
FROM logged QUALIFY {draw("row_id", "token")} <= 500 / greatest(post_pairs, token_pairs)
"""

TAG_TABLES = f"""
WITH {LOGGED_CTE}, {training_ctes("tags", "logged WHERE kind = 'tag'")}
SELECT item AS tag, token AS other_tag, together AS k11, item_rows - together AS k12, token_rows - together AS k21,
       total - item_rows - token_rows + together AS k22, llr
FROM tags_cells
"""

CROSS_CELLS = f"""
WITH {LOGGED_CTE}, {training_ctes("every", "logged")}
SELECT kind, item AS tag, token, together, item_rows AS tag_posts, token_rows AS token_posts, llr, attracts
FROM every_cells WHERE kind IN ('word', 'mention')
"""

DATED_COUNTS = f"""
WITH firsts AS (
    SELECT post_id, kind, token, min({utc_day("collected_at")}) AS day
    FROM interactions WHERE token IS NOT NULL AND kind <> 'location' GROUP BY ALL
)
SELECT t.kind, i.token AS tag, t.token, count(*) AS together,
       min(greatest(i.day, t.day)) AS first_day, max(greatest(i.day, t.day)) AS last_day
FROM firsts i JOIN firsts t USING (post_id)
WHERE i.kind = 'tag' AND (t.kind <> 'tag' OR t.token <> i.token) GROUP BY ALL
"""

NEAREST_TAGS = f"""
WITH {LOGGED_CTE}, {training_ctes("words", "logged WHERE kind = 'word' OR kind = 'tag' AND token <> 'None'")},
vectors AS (
    SELECT item, token, llr, sqrt(sum(llr * llr) OVER (PARTITION BY item)) AS norm
    FROM words_cells WHERE kind = 'word' AND attracts AND llr >= 10.83
)
SELECT a.item AS tag, b.item AS other_tag, round(sum(a.llr * b.llr) / (a.norm * b.norm), 6) AS similarity,
       count(*) AS shared_words, row_number() OVER (PARTITION BY a.item ORDER BY similarity DESC, b.item) AS rank
FROM vectors a JOIN vectors b ON a.token = b.token AND a.item <> b.item
GROUP BY a.item, b.item, a.norm, b.norm QUALIFY rank <= 10
"""

RISING_TAGS = f"""
WITH {ARCHIVED_CTE},
dated AS (SELECT post_id, min({utc_day("posted_at")}) AS posted FROM posts GROUP BY ALL),
periods AS (SELECT * FROM dated JOIN (SELECT DISTINCT posted AS day FROM dated) ON day - posted BETWEEN 0 AND 7),
totals AS (SELECT day, count(*) FILTER (posted = day) AS day_total, count(*) AS total FROM periods GROUP BY ALL),
usage AS (
    SELECT day, token AS tag, count(DISTINCT post_id) FILTER (posted = day) AS day_posts,
           count(DISTINCT post_id) AS tag_total
    FROM periods JOIN archived USING (post_id) WHERE kind = 'tag' GROUP BY ALL
)
SELECT day, tag, day_posts, tag_total - day_posts AS earlier_posts,
       {llr("day_posts", "day_total", "tag_total", "total")} AS llr,
       row_number() OVER (PARTITION BY day ORDER BY llr DESC, tag) AS rank
FROM usage JOIN totals USING (day) WHERE day_posts * (total - day_total) > earlier_posts * day_total
QUALIFY rank <= 10
"""
