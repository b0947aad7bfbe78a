"""DuckDB queries for the batch recommendations."""

from tagcue.sql_parts import (
    ARCHIVED_CTE,
    FEED_CTES,
    LOGGED_CTE,
    MODEL_CTES,
    best,
    scores,
    training_ctes,
)

QUERY_TAGS = f"""
WITH {MODEL_CTES},
words AS (
    SELECT query_id AS row_id, 'word' AS kind, unnest(string_split(lower(query_text), ' ')) AS token
    FROM word_queries
)
SELECT row_id AS query_id, item AS tag, score, rank FROM {best(scores("words"), 10)}
"""

SCORES_BY_KIND = f"""
WITH {MODEL_CTES}, {LOGGED_CTE}
SELECT row_id AS post_id, item AS tag,
       round(sum(if(kind = 'tag', weight, 0)), 6) AS tag_score,
       round(sum(if(kind = 'word', weight, 0)), 6) AS word_score,
       round(sum(if(kind = 'mention', weight, 0)), 6) AS mention_score, score, rank
FROM {best(scores("logged"))} JOIN logged USING (row_id) JOIN model USING (item, kind, token) GROUP BY ALL
"""

UNUSED_TAGS = f"""
WITH {MODEL_CTES}, {FEED_CTES},
overall AS (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY score DESC, item) AS overall_rank FROM {scores("live")}
),
unused AS (SELECT * FROM overall o ANTI JOIN live l ON l.row_id = o.row_id AND kind = 'tag' AND token = item)
SELECT row_id AS record_id, item AS tag, score, rank, overall_rank FROM {best("unused")}
"""

SCORE_CONTRIBUTIONS = f"""
WITH {MODEL_CTES}, {FEED_CTES}
SELECT row_id AS record_id, item AS tag, kind, token, weight, weight / score AS share
FROM {best(scores("live"))} JOIN live USING (row_id) JOIN model USING (item, kind, token)
"""

RECOMMENDED_TAGS = f"""
WITH {ARCHIVED_CTE},
pooled AS (SELECT post_id AS row_id, kind, token FROM archived),
{training_ctes("fresh", "pooled", cut=500)}
SELECT row_id AS post_id, item AS tag, score, rank
FROM {best(scores("pooled ANTI JOIN fresh_rows USING (row_id)", "fresh"))}
"""

RECOMMENDED_MENTIONS = f"""
WITH {LOGGED_CTE},
named AS (SELECT * FROM logged WHERE token <> 'None' AND kind <> 'location'),
{training_ctes("fresh", "named", primary="mention", cut=500)}
SELECT row_id AS post_id, item AS account, score, rank
FROM {best(scores("named ANTI JOIN fresh_rows USING (row_id)", "fresh"))}
"""

AUTHOR_TAGS = f"""
WITH {MODEL_CTES}, {ARCHIVED_CTE},
pooled AS (SELECT author_id AS row_id, kind, token FROM archived WHERE author_id IS NOT NULL),
unused AS (
    SELECT * FROM {scores("pooled")} s ANTI JOIN pooled p ON p.row_id = s.row_id AND kind = 'tag' AND token = item
    WHERE item <> 'None'
)
SELECT row_id AS author_id, item AS tag, score, rank FROM {best("unused", 10)}
"""

TOP_POSTS_PER_TAG = f"""
WITH {MODEL_CTES}, {LOGGED_CTE}
SELECT item AS tag, row_id AS post_id, score, row_number() OVER (PARTITION BY item ORDER BY score DESC, row_id) AS rank,
       count(*) OVER (PARTITION BY item) AS candidates
FROM {scores("logged")} s ANTI JOIN logged l ON l.row_id = s.row_id AND kind = 'tag' AND token = item
WHERE item <> 'None' QUALIFY rank <= 10
"""
