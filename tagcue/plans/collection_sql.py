"""DuckDB reference queries for the collection jobs."""

from tagcue.sql_parts import COLLECTED_CTES, PAGES_CTES

PAIR_FILE_LINES = f"WITH {COLLECTED_CTES} SELECT file_name, line, count(*) AS copies FROM collected_lines GROUP BY ALL"

FLAT_MESSAGES = f"""
WITH {PAGES_CTES}
SELECT page_id, position, message_id, posted_at, author_id, author_location, body,
       len(tags) AS tag_count, len(mentions) AS mention_count
FROM entries
"""

CAPPED_RUNS = f"""
WITH {PAGES_CTES},
numbered AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY fetched_at, page_id) AS n FROM parsed),
marks AS (
    SELECT run_id, count(*) AS pages, min(n) FILTER (NOT readable) AS broken,
           min(n) FILTER (readable AND NOT has_next) AS final
    FROM numbered GROUP BY ALL
),
runs AS (SELECT *, least(pages, broken - 1, final, 100) AS pages_taken FROM marks),
taken AS (
    SELECT e.run_id, e.position, e.message_id
    FROM entries e JOIN numbered p USING (page_id) JOIN runs r ON r.run_id = e.run_id WHERE n <= pages_taken
)
SELECT run_id,
       CASE WHEN pages_taken = final THEN 'last' WHEN pages_taken = 100 THEN 'cap'
            WHEN pages_taken = broken - 1 THEN 'broken' ELSE 'open' END AS stop_reason,
       pages_taken, pages - pages_taken AS pages_left,
       count(position) AS entries, count(DISTINCT message_id) AS post_count
FROM runs LEFT JOIN taken USING (run_id) GROUP BY ALL
"""
