"""DuckDB queries for hashtag usage analytics."""

from tagcue.sql_parts import ARCHIVED_CTE, llr, training_ctes, utc_day

TAG_RULES = f"""
WITH RECURSIVE {ARCHIVED_CTE},
tagged AS MATERIALIZED (SELECT DISTINCT post_id, token FROM archived WHERE kind = 'tag'),
total AS MATERIALIZED (SELECT count(DISTINCT post_id) AS n FROM tagged),
held AS (
    SELECT DISTINCT post_id, []::VARCHAR[] AS tags FROM tagged
    UNION ALL
    SELECT post_id, list_append(tags, token) FROM held JOIN tagged USING (post_id), total
    WHERE token > coalesce(tags[-1], '')
    QUALIFY count(*) OVER (PARTITION BY tags, token) >= greatest(5, n / 20000)
),
sets AS MATERIALIZED (SELECT tags, count(*) AS support FROM held GROUP BY ALL),
rules AS MATERIALIZED (
    SELECT g.tags AS given, tag, s.support, g.support AS given_support
    FROM (SELECT *, unnest(tags) AS tag FROM sets) s JOIN sets g ON g.tags = list_filter(s.tags, lambda t: t <> tag)
)
SELECT array_to_string(r.given, ' ') AS given_tags, tag, r.support, r.support / r.given_support AS confidence,
       r.support / r.given_support / max(if(p.given = [], p.support / p.given_support, 0)) AS lift,
       bool_and(p.support * r.given_support < r.support * p.given_support) AS productive
FROM rules r JOIN rules p USING (tag) WHERE len(p.given) < len(r.given) AND list_has_all(r.given, p.given)
GROUP BY r.given, tag, r.support, r.given_support
"""

TAG_COMPLETIONS = f"""
WITH {ARCHIVED_CTE},
uses AS (
    SELECT DISTINCT token AS tag, author_id, {utc_day("posted_at")} AS day FROM archived
    WHERE kind = 'tag' AND author_id IS NOT NULL AND posted_at IS NOT NULL
),
scored AS (
    SELECT tag, round(sum(pow(0.5, ((SELECT max(day) FROM uses) - day) / 7)), 6) AS score FROM uses GROUP BY ALL
),
begun AS (SELECT unnest([left(tag, n) FOR n IN range(1, length(tag) + 1)]) AS typed, * FROM scored)
SELECT *, row_number() OVER (PARTITION BY typed ORDER BY score DESC, tag) AS rank,
       count(*) OVER (PARTITION BY typed) AS candidates
FROM begun QUALIFY rank <= 10
"""

CAPTURED_ASSOCIATIONS = f"""
WITH {ARCHIVED_CTE},
signed AS (
    SELECT DISTINCT post_id AS row_id, author, kind, token
    FROM archived JOIN (SELECT post_id, min(author_id) AS author FROM posts GROUP BY ALL) USING (post_id)
    WHERE author IS NOT NULL AND post_id IN (SELECT post_id FROM archived WHERE kind = 'tag')
),
{training_ctes("whole", "signed")},
tops AS (
    SELECT *, count(*) OVER (PARTITION BY kind, item, token) AS authors
    FROM (
        SELECT t.kind, i.token AS item, t.token, i.author, count(*) AS own
        FROM signed i JOIN signed t USING (row_id) WHERE i.kind = 'tag' GROUP BY ALL
    ) QUALIFY row_number() OVER (PARTITION BY kind, item, token ORDER BY own DESC, author) = 1
),
used AS (SELECT author, kind, token, count(*) AS n FROM signed GROUP BY ALL),
rest AS (
    SELECT c.*, authors, t.author, together - own AS k, item_rows - i.n AS a, token_rows - u.n AS b, total - p.n AS m
    FROM whole_cells c JOIN tops t USING (kind, item, token)
    JOIN used i ON i.author = t.author AND i.kind = 'tag' AND i.token = c.item
    JOIN used u ON u.author = t.author AND u.kind = c.kind AND u.token = c.token
    JOIN (SELECT author, count(DISTINCT row_id) AS n FROM signed GROUP BY ALL) p ON p.author = t.author
    WHERE attracts AND llr >= 10.83
)
SELECT kind, item AS tag, token, together, authors, author AS top_author, llr, {llr("k", "a", "b", "m")} AS llr_without,
       NOT (k * m > a * b AND llr_without >= 10.83) AS captured
FROM rest
"""
