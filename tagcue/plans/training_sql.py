"""DuckDB queries for the models built by the training jobs."""

from tagcue.sql_parts import (
    ARCHIVED_CTE,
    LOGGED_CTE,
    MODEL_CTES,
    pairs_from_lines,
    training_ctes,
    utc_day,
)

PAIR_FILE_INDICATORS = f"""
WITH {training_ctes("fresh", pairs_from_lines("pair_lines"), cut=500)}
SELECT kind, item AS tag, token, llr, rank FROM fresh
"""

MODEL_CHANGES = f"""
WITH {MODEL_CTES}, {training_ctes("fresh", pairs_from_lines("pair_lines"), cut=500)}
SELECT kind, item AS tag, token, model.weight AS old_weight, llr AS new_weight,
       CASE WHEN model.weight IS NULL THEN 'added' WHEN llr IS NULL THEN 'removed'
            WHEN abs(llr - model.weight) > 0.00001 THEN 'changed' ELSE 'same' END AS change
FROM model FULL JOIN fresh USING (kind, item, token)
"""

LOCATION_INDICATORS = f"""
WITH {LOGGED_CTE}, {training_ctes("fresh", "logged WHERE kind IN ('tag', 'location')", cut=500)}
SELECT item AS tag, token AS location, llr, rank FROM fresh WHERE kind = 'location'
"""

STOP_WORD_FREE_INDICATORS = f"""
WITH {LOGGED_CTE}, {training_ctes("fresh", "logged WHERE kind = 'word' OR kind = 'tag' AND token <> 'None'")}
SELECT item AS tag, token AS word, together, llr,
       row_number() OVER (PARTITION BY item ORDER BY llr DESC, token) AS rank
FROM fresh_cells WHERE kind = 'word' AND token <> 'rt' AND token_rows * 20 <= total AND attracts AND llr > 0
QUALIFY rank <= 100
"""

AUTHOR_INDICATORS = f"""
WITH {ARCHIVED_CTE},
pooled AS (SELECT author_id AS row_id, kind, token FROM archived WHERE author_id IS NOT NULL AND kind <> 'mention'),
{training_ctes("fresh", "pooled", cut=500)}
SELECT kind, item AS tag, token, llr, rank FROM fresh
"""

KEYWORD_INDICATORS = f"""
WITH {ARCHIVED_CTE},
pooled AS (
    SELECT search_term, post_id AS row_id, kind, token FROM archived WHERE kind <> 'mention'
    UNION ALL
    SELECT search_term, post_id, 'tag', 'None'
    FROM posts ANTI JOIN (SELECT * FROM archived WHERE kind = 'tag') USING (search_term, post_id)
),
{training_ctes("fresh", "pooled", group="search_term")}
SELECT grp AS search_term, item AS tag, token AS word, llr, rank FROM fresh WHERE kind = 'word'
"""

WEEKLY_INDICATORS = f"""
WITH dated AS (
    SELECT post_id AS row_id, kind, token, {utc_day("min(collected_at) OVER (PARTITION BY post_id)")} AS first_day
    FROM interactions WHERE kind = 'tag' AND token IS NOT NULL
),
weeks AS (SELECT * FROM dated JOIN (SELECT DISTINCT first_day AS day FROM dated) ON day - first_day BETWEEN 0 AND 6),
{training_ctes("fresh", "weeks", group="day")}
SELECT grp AS day, item AS tag, token AS other_tag, together, llr, rank FROM fresh
"""

BASKET_INDICATORS = f"""
WITH baskets AS (
    SELECT l_orderkey AS row_id, 'product' AS kind, p_name AS token FROM lineitem JOIN part ON p_partkey = l_partkey
    UNION ALL SELECT l_orderkey, 'supplier', l_suppkey::VARCHAR FROM lineitem
),
{training_ctes("fresh", "baskets WHERE token IS NOT NULL", primary="product")}
SELECT kind, item AS product, token, llr, rank FROM fresh
"""
