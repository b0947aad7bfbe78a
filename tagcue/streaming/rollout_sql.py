"""DuckDB queries for the recommendations produced by newly trained models."""

from tagcue.sql_parts import (
    COLLECTED_CTES,
    FEED_CTES,
    best,
    pairs_from_lines,
    scores,
    training_ctes,
    utc_day,
)

END_TO_END_RECOMMENDATIONS = f"""
WITH {COLLECTED_CTES}, {FEED_CTES}, {training_ctes("fresh", pairs_from_lines("collected_lines"), cut=500)}
SELECT row_id AS record_id, item AS tag, score, rank FROM {best(scores("live", "fresh"))}
"""

NEXT_DAY_RECOMMENDATIONS = f"""
WITH {FEED_CTES},
dated AS (SELECT record_id AS row_id, {utc_day("received_at")} AS day FROM messages),
lessons AS (
    SELECT row_id, day, kind, token FROM live JOIN dated USING (row_id)
    UNION ALL SELECT *, 'tag', 'None' FROM dated ANTI JOIN (FROM live WHERE kind = 'tag') USING (row_id)
),
{training_ctes("daily", "lessons", cut=500, group="day")},
scored AS (
    SELECT row_id, item, grp AS model_day, round(sum(weight), 6) AS score
    FROM live JOIN dated USING (row_id) JOIN daily USING (kind, token) WHERE grp = day - 1
    GROUP BY ALL HAVING score > 0
)
SELECT row_id AS record_id, item AS tag, model_day, score, rank FROM {best("scored")}
"""
