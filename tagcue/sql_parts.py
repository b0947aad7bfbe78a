"""Shared SQL fragments for the DuckDB reference queries used to validate the Spark jobs.

The queries read the input tables through views of the same names and favor simplicity over scalability.
They share no logic with the Spark code. Uppercase constants hold common table expressions (CTEs);
functions build CTEs, subqueries or scalar expressions.
"""

ASCII_SPACE = r"[\t-\r ]"
UNICODE_SPACE = r"[\t-\r\x{85}\pZ]"


def clean(text: str) -> str:
    return f"lower(regexp_replace({text}, '[^A-Za-z0-9_]', '', 'g'))"


def clean_live(text: str) -> str:
    return f"lower(regexp_replace({text}, '[^A-Za-z0-9]', '', 'g'))"


def split_on_whitespace(text: str, whitespace_pattern: str = ASCII_SPACE) -> str:
    return f"list_filter(regexp_split_to_array({text}, '{whitespace_pattern}+'), lambda p: p <> '')"


def live_words(text: str) -> str:
    return f"list_filter(list_transform({split_on_whitespace(text)}, lambda p: {clean_live('p')}), lambda w: w <> '')"


def training_words(text: str) -> str:
    cleaned = f"list_transform({split_on_whitespace(text, UNICODE_SPACE)}, lambda p: {clean('p')})"
    return f"list_filter({cleaned}, lambda w: NOT contains(w, 'http'))"


def training_tags(tags: str) -> str:
    return f"list_filter(list_transform({tags}, lambda t: {clean('t')}), lambda t: t <> '')"


def or_placeholder(tokens: str) -> str:
    return f"CASE WHEN len({tokens}) > 0 THEN {tokens} ELSE ['None'] END"


def utc_day(timestamp: str) -> str:
    return f"CAST(timezone('UTC', {timestamp}) AS DATE)"


def from_millis(millis: str) -> str:
    return f"timezone('UTC', epoch_ms(CAST({millis} AS BIGINT)))"


def utc_hour(timestamp: str) -> str:
    return f"timezone('UTC', date_trunc('hour', timezone('UTC', {timestamp})))"


def json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def llr(count_ab: str, count_a: str, count_b: str, total: str) -> str:
    """Build the log-likelihood ratio of a 2x2 contingency table: 2 * sum(observed * ln(observed / expected)).

    When observed / expected is near 1, its logarithm is computed as 2 * atanh((o - e) / (o + e)) to preserve precision.
    """

    def build_cell_term(cell_count: str, row_total: str, column_total: str) -> str:
        observed = f"(({cell_count})::DOUBLE * {total})"
        expected = f"(({row_total})::DOUBLE * ({column_total}))"
        relative_diff = f"({observed} - {expected}) / ({observed} + {expected})"
        log_ratio = f"CASE WHEN abs({relative_diff}) < 0.5 THEN 2 * atanh({relative_diff}) ELSE ln({observed} / {expected}) END"
        return (
            f"CASE WHEN {cell_count} > 0 THEN ({cell_count}) * {log_ratio} ELSE 0 END"
        )

    cells = [
        (count_ab, count_a, count_b),
        (f"{count_a} - {count_ab}", count_a, f"{total} - {count_b}"),
        (f"{count_b} - {count_ab}", f"{total} - {count_a}", count_b),
        (
            f"{total} - {count_a} - {count_b} + {count_ab}",
            f"{total} - {count_a}",
            f"{total} - {count_b}",
        ),
    ]
    terms = " + ".join(build_cell_term(*cell) for cell in cells)
    return f"round(greatest(2 * ({terms}), 0), 6)"


def draw(row_id: str, token: str) -> str:
    return (
        f"('0x' || md5('1234|' || {row_id} || '|' || {token})[:8])::BIGINT / 4294967295"
    )


def training_ctes(
    name: str,
    pairs: str,
    primary: str = "tag",
    cut: int | None = None,
    group: str = "0",
) -> str:
    """Build training CTEs from a table of `row_id, kind, token`.

    `<name>_kept` holds the retained pairs, `<name>_cells` the scored co-occurrences, and `<name>` the top 100 per
    item and kind. A separate model is trained for each value of the `group` expression, exposed as column `grp`.
    """
    max_frequency = "greatest(count(*) OVER (PARTITION BY grp, kind, row_id), count(*) OVER (PARTITION BY grp, kind, token))"
    downsampling_clause = (
        f"QUALIFY {draw('row_id', 'token')} <= {cut} / {max_frequency}" if cut else ""
    )
    return f"""
{name}_all AS (SELECT DISTINCT {group} AS grp, row_id, kind, token FROM {pairs}),
{name}_rows AS (SELECT DISTINCT grp, row_id FROM {name}_all WHERE kind = '{primary}'),
{name}_kept AS (SELECT * FROM {name}_all SEMI JOIN {name}_rows USING (grp, row_id) {downsampling_clause}),
{name}_counts AS (SELECT grp, kind, token, count(*) AS n FROM {name}_kept GROUP BY ALL),
{name}_cells AS (
    SELECT c.*, a.n AS item_rows, b.n AS token_rows, total, together * total > a.n * b.n AS attracts,
           {llr("together", "a.n", "b.n", "total")} AS llr
    FROM (
        SELECT grp, t.kind, i.token AS item, t.token, count(*) AS together
        FROM {name}_kept i JOIN {name}_kept t USING (grp, row_id)
        WHERE i.kind = '{primary}' AND (t.kind <> i.kind OR t.token <> i.token) GROUP BY ALL
    ) c
    JOIN {name}_counts a ON a.grp = c.grp AND a.kind = '{primary}' AND a.token = c.item
    JOIN {name}_counts b ON b.grp = c.grp AND b.kind = c.kind AND b.token = c.token
    JOIN (SELECT grp, count(*) AS total FROM {name}_rows GROUP BY ALL) n ON n.grp = c.grp
),
{name} AS (
    SELECT *, llr AS weight, row_number() OVER (PARTITION BY grp, kind, item ORDER BY llr DESC, token) AS rank
    FROM {name}_cells WHERE llr > 0 QUALIFY rank <= 100
)"""


def scores(pairs: str, model: str = "model") -> str:
    """Build a subquery that returns `row_id, item, score` for positive scores."""
    return f"""(
    SELECT row_id, item, round(sum(weight), 6) AS score
    FROM (SELECT DISTINCT row_id, kind, token FROM {pairs}) JOIN {model} USING (kind, token)
    GROUP BY ALL HAVING score > 0)"""


def best(scored_items: str, k: int = 4) -> str:
    """Build a subquery that returns the top `k` items per `row_id` with their `rank`."""
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY score DESC, item) AS rank
    FROM {scored_items} QUALIFY rank <= {k})"""


LOGGED_CTE = "logged AS (SELECT DISTINCT post_id AS row_id, kind, token FROM interactions WHERE token IS NOT NULL)"

MODEL_CTES = """
whole_model AS (
    SELECT t.kind, i.token AS item, t.token, weight
    FROM model_cells
    JOIN model_dictionary i ON i.ordinal = tag_ordinal AND i.kind = 'tag'
    JOIN model_dictionary t ON t.ordinal = token_ordinal
),
model AS (SELECT * FROM whole_model WHERE kind <> 'location')"""

ARCHIVED_CTE = f"""
archived AS (
    SELECT * FROM (
        SELECT *, 'word' AS kind, unnest({training_words("body")}) AS token FROM posts
        UNION ALL SELECT *, 'tag', unnest({training_tags("hashtags")}) FROM posts
        UNION ALL SELECT *, 'mention', unnest(mention_ids)::VARCHAR FROM posts
    ) WHERE token <> ''
)"""

FEED_CTES = f"""
records AS (
    SELECT *, j ->> '$.id_str' AS message_id, j ->> '$.text' AS text, j ->> '$.user.id_str' AS author,
           (j ->> '$.timestamp_ms')::BIGINT AS event_ms, j ->> '$.place.name' AS place,
           j ->> '$.delete.status.id_str' AS deleted_id,
           list_transform(from_json(j -> '$.entities.hashtags', '[{{"text": "VARCHAR"}}]'), lambda t: t.text) AS tags,
           list_transform(from_json(j -> '$.entities.user_mentions', '[{{"id_str": "VARCHAR"}}]'),
                          lambda m: m.id_str) AS mentions
    FROM (SELECT *, {json_object("payload")} AS j FROM live_feed)
),
messages AS (SELECT * FROM records WHERE text IS NOT NULL),
live AS (
    SELECT DISTINCT * FROM (
        SELECT record_id AS row_id, 'word' AS kind, unnest({live_words("text")}) AS token FROM messages
        UNION ALL SELECT record_id, 'tag', lower(unnest(tags)) FROM messages
        UNION ALL SELECT record_id, 'mention', unnest(mentions) FROM messages
    ) WHERE token <> ''
)"""

PAGES_CTES = f"""
parsed AS (
    SELECT *, coalesce(json_type(j, '$.tweets') = 'ARRAY', false) AS readable,
           (j ->> '$.related.next') IS NOT NULL AS has_next
    FROM (SELECT page_id, run_id, fetched_at, {json_object("response")} AS j FROM search_pages)
),
entries AS (
    SELECT page_id, run_id, fetched_at, position, string_split(m ->> '$.id', ':')[-1] AS message_id,
           (m ->> '$.postedTime')::TIMESTAMPTZ AS posted_at, m ->> '$.body' AS body, m ->> '$.actor' AS actor,
           (m ->> '$.actor.id')::BIGINT AS author_id, m ->> '$.actor.location' AS location,
           m ->> '$.actor.location.displayName' AS author_location,
           list_transform(from_json(m -> '$.entities.hashtags', '[{{"text": "VARCHAR"}}]'), lambda t: t.text) AS tags,
           list_transform(from_json(m -> '$.entities.user_mentions', '[{{"id": "BIGINT"}}]'),
                          lambda u: u.id::VARCHAR) AS mentions
    FROM (
        SELECT *, unnest(range(len(listed))) AS position, unnest(listed) -> '$.message' AS m
        FROM (SELECT * EXCLUDE (j), j -> '$.tweets[*]' AS listed FROM parsed WHERE readable)
    )
)"""

COLLECTED_CTES = f"""{PAGES_CTES},
located AS (
    SELECT * FROM entries
    WHERE message_id IS NOT NULL AND actor IS NOT NULL AND (location IS NULL OR author_location IS NOT NULL)
),
worded AS (SELECT * FROM located WHERE body IS NOT NULL),
tagged AS (SELECT * FROM worded WHERE len(tags) = list_count(tags)),
collected AS (
    SELECT page_id, fetched_at, message_id AS row_id, 'location' AS kind, 'user-local.csv' AS file_name,
           coalesce(nullif({clean("author_location")}, ''), 'None') AS token FROM located
    UNION ALL
    SELECT page_id, fetched_at, message_id, 'word', 'user-words.csv', unnest({training_words("body")}) FROM worded
    UNION ALL
    SELECT page_id, fetched_at, message_id, 'tag', 'user-ht.csv', unnest({or_placeholder(training_tags("tags"))})
    FROM tagged
    UNION ALL
    SELECT page_id, fetched_at, message_id, 'mention', 'user-friends.csv', unnest({or_placeholder("mentions")})
    FROM tagged WHERE len(mentions) = list_count(mentions)
),
collected_lines AS (SELECT file_name, row_id || ',' || token AS line FROM collected)"""


def pairs_from_lines(lines: str) -> str:
    """Build a subquery that parses tag, word and mention pairs from a table of `file_name, line`."""
    return f"""(
    SELECT fields[1] AS row_id, fields[2] AS token,
           MAP {{'user-ht.csv': 'tag', 'user-words.csv': 'word', 'user-friends.csv': 'mention'}}[file_name] AS kind
    FROM (SELECT *, string_split(rtrim(line, ','), ',') AS fields FROM {lines})
    WHERE len(fields) = 2 AND file_name <> 'user-local.csv')"""
