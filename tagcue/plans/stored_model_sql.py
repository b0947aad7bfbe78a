"""DuckDB queries for decoding and exporting the model."""

from tagcue.sql_parts import MODEL_CTES

DECODED_CELLS = """
WITH decoded AS (
    SELECT tag_ordinal, token_ordinal, t.kind, i.token AS tag, t.token, weight,
           CASE WHEN i.token IS NULL THEN 'unknown_tag' WHEN t.token IS NULL THEN 'unknown_token' ELSE 'ok' END
               AS status
    FROM model_cells
    LEFT JOIN model_dictionary i ON i.ordinal = tag_ordinal AND i.kind = 'tag'
    LEFT JOIN model_dictionary t ON t.ordinal = token_ordinal
)
SELECT *, CASE WHEN status = 'ok' THEN row_number() OVER (PARTITION BY kind, tag ORDER BY weight DESC, token) END
           AS rank
FROM decoded
"""

SPARSE_ROWS = f"""
WITH {MODEL_CTES}
SELECT k.kind, d.token AS tag,
       coalesce(string_agg(m.token || ':' || weight::VARCHAR::DECIMAL(38, 6), ' ' ORDER BY m.token), '') AS entries,
       count(weight) AS cell_count,
       (SELECT count(*) FROM model_dictionary s WHERE s.kind = k.kind) AS dictionary_size
FROM model_dictionary d
JOIN (SELECT unnest(['tag', 'word', 'mention']) AS kind) k ON d.kind = 'tag'
LEFT JOIN model m ON m.item = d.token AND m.kind = k.kind
GROUP BY k.kind, d.token
"""
