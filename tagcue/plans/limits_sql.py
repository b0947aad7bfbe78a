"""DuckDB queries for the training limit reports."""

from tagcue.sql_parts import LOGGED_CTE, MODEL_CTES, best, scores, training_ctes

TRIMMED_MODEL_CHANGES = f"""
WITH {LOGGED_CTE}, {MODEL_CTES},
limits AS (SELECT unnest([5, 10, 25, 50, 100])::BIGINT AS max_indicators),
trimmed AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY kind, item ORDER BY weight DESC, token) AS n FROM model)
    JOIN limits ON n <= max_indicators
),
proposals AS (
    SELECT max_indicators, row_id, item, round(sum(weight), 6) AS score,
           row_number() OVER (PARTITION BY max_indicators, row_id ORDER BY score DESC, item) AS place
    FROM logged JOIN trimmed USING (kind, token) GROUP BY max_indicators, row_id, item HAVING score > 0
    QUALIFY place <= 4
)
SELECT max_indicators, (SELECT count(*) FROM trimmed t WHERE t.max_indicators = l.max_indicators) AS cell_count,
       count(place) AS recommendations, count(rank) AS retained, count(*) FILTER (place = 1 AND rank = 1) AS same_first
FROM limits l LEFT JOIN proposals USING (max_indicators) LEFT JOIN {best(scores("logged"))} USING (row_id, item)
GROUP BY l.max_indicators
"""


def _retained_indicators_sql(limit: int) -> str:
    return f"""(
    WITH {training_ctes("thinned", "used", cut=limit)}
    SELECT {limit}::BIGINT AS max_interactions, (SELECT count(*) FROM thinned_kept) AS kept_pairs,
           count(*) AS indicators, count(uncut.rank) AS retained
    FROM thinned LEFT JOIN uncut USING (kind, item, token) WHERE kind = 'word')"""


DOWNSAMPLING_RETENTION = f"""
WITH {LOGGED_CTE}, used AS (SELECT * FROM logged WHERE kind IN ('tag', 'word')), {training_ctes("uncut", "used")}
{_retained_indicators_sql(100)} UNION ALL {_retained_indicators_sql(500)} UNION ALL {_retained_indicators_sql(2500)}
"""
