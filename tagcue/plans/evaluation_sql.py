"""DuckDB reference queries for the evaluation jobs."""

from tagcue.sql_parts import LOGGED_CTE, MODEL_CTES, best, scores, training_ctes

HOLDOUT_QUALITY = f"""
WITH {LOGGED_CTE},
early AS (
    SELECT post_id AS row_id FROM interactions
    WHERE token IS NOT NULL AND collected_at < TIMESTAMPTZ '2024-03-25 00:00:00+00'
),
{training_ctes("fresh", "logged SEMI JOIN early USING (row_id)", cut=500)},
real_tags AS (SELECT row_id, token AS item FROM logged WHERE kind = 'tag' AND token <> 'None'),
tests AS (SELECT row_id, list(item) AS truth FROM real_tags ANTI JOIN early USING (row_id) GROUP BY ALL),
clues AS (
    SELECT * FROM logged JOIN tests USING (row_id)
    WHERE kind = 'mention' OR kind = 'word' AND NOT list_contains(truth, token)
),
popular AS (
    SELECT item, row_number() OVER (ORDER BY count(*) DESC, item) AS rank
    FROM real_tags SEMI JOIN early USING (row_id) GROUP BY item QUALIFY rank <= 4
),
true_proposals AS (
    SELECT 'indicators' AS method, row_id, rank
    FROM {best(scores("clues", "(SELECT * FROM fresh WHERE item <> 'None')"))} JOIN real_tags USING (row_id, item)
    UNION ALL SELECT 'popular', row_id, rank FROM popular JOIN real_tags USING (item)
),
outcomes AS (
    SELECT method, row_id, len(truth) AS true_tags, count(rank) AS hits, coalesce(1 / min(rank), 0) AS reciprocal
    FROM (SELECT *, unnest(['indicators', 'popular']) AS method FROM tests)
    LEFT JOIN true_proposals USING (method, row_id) GROUP BY ALL
)
SELECT method, count(row_id) AS test_posts, count(*) FILTER (hits > 0) AS hit_posts, avg(hits / 4) AS "precision",
       avg(hits / true_tags) AS recall, avg(reciprocal) AS reciprocal_rank
FROM (SELECT unnest(['indicators', 'popular']) AS method) LEFT JOIN outcomes USING (method) GROUP BY ALL
"""

HITS_BY_KINDS = f"""
WITH {LOGGED_CTE}, {MODEL_CTES},
mixes AS (
    SELECT unnest(['tag', 'word', 'mention', 'tag+word', 'tag+mention', 'word+mention', 'tag+word+mention']) AS kinds
),
cases AS (SELECT row_id, token AS hidden FROM logged WHERE kind = 'tag' AND token <> 'None'),
scored AS (
    SELECT kinds, row_id, hidden, item, round(sum(weight), 6) AS score
    FROM cases JOIN logged USING (row_id) JOIN model USING (kind, token)
    JOIN (SELECT kinds, unnest(string_split(kinds, '+')) AS kind FROM mixes) USING (kind)
    WHERE item <> 'None' AND (kind = 'mention' OR token <> hidden) GROUP BY ALL HAVING score > 0
),
proposals AS (
    SELECT s.* FROM scored s ANTI JOIN cases c ON c.row_id = s.row_id AND c.hidden = s.item AND c.hidden <> s.hidden
    QUALIFY row_number() OVER (PARTITION BY kinds, row_id, hidden ORDER BY score DESC, item) <= 4
),
answers AS (SELECT kinds, row_id, hidden, bool_or(item = hidden) AS hit FROM proposals GROUP BY ALL)
SELECT kinds, (SELECT count(*) FROM cases) AS cases, count(hit) AS answered, count(*) FILTER (hit) AS hits,
       count(*) FILTER (hit) / nullif((SELECT count(*) FROM cases), 0) AS hit_rate
FROM mixes LEFT JOIN answers USING (kinds) GROUP BY kinds
"""

TAG_EXPOSURE = f"""
WITH {LOGGED_CTE}, {MODEL_CTES},
uses AS (SELECT row_id, token AS item, true AS used FROM logged WHERE kind = 'tag'),
listed AS (SELECT token AS item, true AS known FROM model_dictionary WHERE kind = 'tag')
SELECT item AS tag, known IS NOT NULL AS in_dictionary, count(used) AS used_posts, count(rank) AS recommended_posts,
       count(*) FILTER (rank = 1) AS first_posts, count(rank) FILTER (used IS NULL) AS novel_posts
FROM (SELECT * FROM uses FULL JOIN {best(scores("logged"))} USING (row_id, item)) FULL JOIN listed USING (item)
GROUP BY ALL
"""
