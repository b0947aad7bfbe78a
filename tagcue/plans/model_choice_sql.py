"""DuckDB query comparing models and text cleaning modes."""

from tagcue.sql_parts import (
    FEED_CTES,
    MODEL_CTES,
    best,
    pairs_from_lines,
    live_words,
    split_on_whitespace,
    scores,
    training_ctes,
    training_tags,
    training_words,
)


def _prediction_metrics_sql(
    model_name: str,
    model_table: str,
    cleaning_mode: str,
    words_expr: str,
    true_tags_expr: str,
) -> str:
    features_sql = f"""(SELECT row_id, 'word' AS kind, unnest({words_expr}) AS token FROM cases
                 UNION ALL SELECT row_id, 'mention', unnest(mentions) FROM cases)"""
    return f"""
SELECT '{model_name}' AS model, '{cleaning_mode}' AS cleaning, count(DISTINCT row_id) AS cases,
       count(DISTINCT row_id) FILTER (item IS NOT NULL) AS answered,
       count(DISTINCT row_id) FILTER (list_contains({true_tags_expr}, item)) AS hits,
       hits / nullif(count(DISTINCT row_id), 0) AS hit_rate
FROM cases LEFT JOIN {best(scores(features_sql, f"(FROM {model_table} WHERE item <> 'None')"))} USING (row_id)"""


PREDICTION_METRICS_BY_MODEL = f"""
WITH {FEED_CTES}, {MODEL_CTES}, {training_ctes("fresh", pairs_from_lines("pair_lines"), cut=500)},
cases AS (
    SELECT record_id AS row_id, tags, mentions,
           array_to_string(list_filter({split_on_whitespace("text")}, lambda p: NOT starts_with(p, '#')), ' ') AS rest
    FROM messages WHERE record_id IN (SELECT row_id FROM live WHERE kind = 'tag')
)
""" + " UNION ALL ".join(
    _prediction_metrics_sql(model_name, model_table, *cleaning_args)
    for model_name, model_table in (("stored", "model"), ("retrained", "fresh"))
    for cleaning_args in (
        ("serving", live_words("rest"), "list_transform(tags, lambda t: lower(t))"),
        ("training", training_words("rest"), training_tags("tags")),
    )
)
