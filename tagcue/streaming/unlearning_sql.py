"""DuckDB reference query for a model retrained from scratch without the deleted posts."""

from tagcue.sql_parts import ARCHIVED_CTE, FEED_CTES, training_ctes

REMAINING_INDICATORS = f"""
WITH {ARCHIVED_CTE}, {FEED_CTES},
noticed AS (
    SELECT TRY_CAST(deleted_id AS BIGINT) AS id FROM records WHERE regexp_full_match(deleted_id, '[0-9]{{1,18}}')
),
marked AS (SELECT post_id AS row_id, kind, token, post_id IN (FROM noticed) AS deleted FROM archived),
{training_ctes("split", "marked", group="deleted")}
SELECT kind, item AS tag, token, s.together, coalesce(w.together, 0) AS withdrawn, s.llr, rank
FROM split s LEFT JOIN (FROM split_cells WHERE grp) w USING (kind, item, token) WHERE NOT s.grp
"""
