"""DuckDB queries for the graph jobs, with fixed-count iterations unrolled into CTEs."""

from tagcue.sql_parts import LOGGED_CTE, clean, training_ctes

_TAG_GRAPH_CTES = f"""
{LOGGED_CTE}, {training_ctes("tags", "logged WHERE kind = 'tag' AND token <> 'None'")},
nodes AS (SELECT token AS tag FROM tags_counts),
associated AS (
    SELECT item, token, together, row_number() OVER (PARTITION BY item ORDER BY llr DESC, token) AS place
    FROM tags_cells WHERE attracts AND llr >= 10.83
)"""

_SEEDS_CTE = f"seeds AS (SELECT tag FROM nodes WHERE tag IN (SELECT {clean('term')} FROM track_terms))"


def _build_iteration_ctes(prefix: str, iterations: int, step_template: str) -> str:
    """Build CTEs `<prefix>1` to `<prefix><iterations>` from `step_template`, where `{previous}` is the preceding CTE."""
    return ",".join(
        f"{prefix}{n + 1} AS MATERIALIZED ({step_template.format(previous=f'{prefix}{n}')})"
        for n in range(iterations)
    )


FAMILIES = f"""
WITH RECURSIVE {_TAG_GRAPH_CTES},
links AS (
    SELECT a.item, a.token FROM associated a JOIN associated b ON a.item = b.token AND a.token = b.item
    WHERE a.place <= 3 AND b.place <= 3
),
relatives(tag, other) AS (SELECT tag, tag FROM nodes UNION SELECT tag, token FROM relatives JOIN links ON item = other)
SELECT tag, min(other) AS family, count(*) AS family_size FROM relatives GROUP BY ALL
"""

_LABEL_PROPAGATION_STEP = """
SELECT item AS tag, label FROM voters JOIN {previous} ON tag = token GROUP BY item, label
QUALIFY row_number() OVER (PARTITION BY item ORDER BY sum(together) DESC, label) = 1"""

COMMUNITIES = f"""
WITH {_TAG_GRAPH_CTES},
voters AS (
    SELECT item, token, together FROM associated
    UNION ALL SELECT tag, tag, coalesce(max(together), 1) FROM nodes LEFT JOIN associated ON item = tag GROUP BY tag
),
labels0 AS (SELECT tag, tag AS label FROM nodes), {_build_iteration_ctes("labels", 10, _LABEL_PROPAGATION_STEP)}
SELECT tag, label AS community, count(*) OVER (PARTITION BY label) AS community_size FROM labels10
"""

REACHABLE_TAGS = f"""
WITH RECURSIVE {_TAG_GRAPH_CTES}, {_SEEDS_CTE},
reached(tag, hops, seed) USING KEY (tag) AS (
    SELECT tag, 0::BIGINT, tag FROM seeds
    UNION ALL
    SELECT token, min(hops) + 1, min(seed) FROM reached JOIN associated ON item = tag AND place <= 5
    WHERE token NOT IN (SELECT tag FROM recurring.reached) GROUP BY token
)
SELECT * FROM reached
"""

_RANDOM_WALK_STEP = """
SELECT seed, tag, sum(p) AS p FROM (
    SELECT seed, coalesce(token, seed) AS tag, 0.85 * p * coalesce(share, 1) AS p
    FROM {previous} LEFT JOIN moves ON item = tag
    UNION ALL SELECT seed, seed, 0.15 * p FROM {previous}
) GROUP BY ALL"""

WALK_DESTINATIONS = f"""
WITH {_TAG_GRAPH_CTES}, {_SEEDS_CTE},
moves AS (SELECT item, token, together / sum(together) OVER (PARTITION BY item) AS share FROM tags_cells),
walk0 AS (SELECT tag AS seed, tag, 1::DOUBLE AS p FROM seeds), {_build_iteration_ctes("walk", 10, _RANDOM_WALK_STEP)}
SELECT seed, tag, round(p, 9) AS probability,
       row_number() OVER (PARTITION BY seed ORDER BY probability DESC, tag) AS rank
FROM walk10 WHERE tag <> seed AND probability > 0 QUALIFY rank <= 10
"""

_PAGERANK_STEP = """
SELECT a.id, (0.15 + 0.85 * (SELECT coalesce(sum(v), 0) FROM {previous} ANTI JOIN edges ON source = id))
             / (SELECT count(*) FROM accounts) + 0.85 * coalesce(sum(v * share), 0) AS v
FROM accounts a LEFT JOIN edges ON target = a.id LEFT JOIN {previous} p ON p.id = source GROUP BY a.id"""

INFLUENCE = f"""
WITH mentioned AS (SELECT post_id, author_id AS source, unnest(mention_ids) AS target FROM posts),
accounts AS (
    SELECT * FROM (SELECT author_id AS id FROM posts UNION SELECT target FROM mentioned) WHERE id IS NOT NULL
),
edges AS (
    SELECT source, target, count(DISTINCT post_id) / sum(count(DISTINCT post_id)) OVER (PARTITION BY source) AS share
    FROM mentioned WHERE source <> target GROUP BY source, target
),
ranks0 AS (SELECT id, 1 / count(*) OVER () AS v FROM accounts), {_build_iteration_ctes("ranks", 20, _PAGERANK_STEP)}
SELECT id AS account_id, v AS influence, (SELECT count(*) FROM edges WHERE target = id) AS mentioned_by FROM ranks20
"""
