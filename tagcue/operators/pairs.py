"""Convert messages to `row_id, kind, token` pairs: one sparse binary matrix per kind, in long format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    create_map,
    exists,
    explode,
    isnull,
    lit,
    when,
)

from tagcue.functions import text
from tagcue.kinds import LOCATION, MENTION, MODEL_KINDS, PLACEHOLDER, TAG, WORD

# The collector processes a message's token kinds in this order and stops at the first one with missing input.
COLLECTION_ORDER = (LOCATION, WORD, TAG, MENTION)
MISTYPED = "mistyped"


def explode_tokens(
    messages: DataFrame,
    id_col: str,
    tokens: Mapping[str, Column],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode each kind's token array into one `row_id, *keep, kind, token` row per element."""
    token_map = create_map(
        *(part for kind, values in tokens.items() for part in (lit(kind), values))
    )
    by_kind = messages.select(
        col(id_col).alias("row_id"), *keep, explode(token_map).alias("kind", "tokens")
    )
    return by_kind.select("row_id", *keep, "kind", explode("tokens").alias("token"))


def live_tokens(
    kinds: Sequence[str] = MODEL_KINDS, as_in_training: bool = False
) -> dict[str, Column]:
    """Return the distinct non-empty tokens of a parsed feed message, by kind."""
    tokens = {
        TAG: (
            text.training_tags("hashtags")
            if as_in_training
            else text.serving_tags("hashtags")
        ),
        WORD: (
            text.training_words("text")
            if as_in_training
            else text.serving_words("text")
        ),
        MENTION: text.remove_empty_tokens("mentions"),
        LOCATION: text.remove_empty_tokens(array(text.clean_token("place"))),
    }
    return {kind: array_distinct(tokens[kind]) for kind in kinds}


def archive_tokens() -> dict[str, Column]:
    """Return the tokens of an archived post, cleaned for training, by kind."""
    return {
        TAG: text.training_tags("hashtags"),
        WORD: text.training_words("body"),
        MENTION: text.remove_empty_tokens(col("mention_ids").cast("array<string>")),
    }


def archive_pairs(
    posts: DataFrame,
    id_col: str,
    kinds: Sequence[str] = MODEL_KINDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the pairs of archived posts with a non-null `id_col`, cleaned for training and including duplicates."""
    tokens = archive_tokens()
    posts_with_id = posts.where(col(id_col).isNotNull())
    return explode_tokens(
        posts_with_id, id_col, {kind: tokens[kind] for kind in kinds}, keep
    )


def with_collection_stop_reason(messages: DataFrame) -> DataFrame:
    """Add the kind where collection stops (`stopped_at`) and the `reason` to page messages; null if it completes."""

    def is_incomplete(array_col: str) -> Column:
        return col(array_col).isNull() | exists(array_col, isnull)

    checks = [
        (LOCATION, "no id", col("message_id").isNull()),
        (LOCATION, "no author", ~col("has_author")),
        (
            LOCATION,
            "location without a name",
            col("has_location") & col("author_location").isNull(),
        ),
        (WORD, "no body", col("body").isNull()),
        (TAG, "hashtags missing or incomplete", is_incomplete("hashtags")),
        (MENTION, "mentions missing or incomplete", is_incomplete("mention_ids")),
    ]
    stopped_at = coalesce(*(when(failed, kind) for kind, _, failed in checks))
    missing_reason = coalesce(*(when(failed, reason) for _, reason, failed in checks))
    reason = when(stopped_at == col("mistyped"), MISTYPED).otherwise(missing_reason)
    return messages.withColumns({"stopped_at": stopped_at, "reason": reason})


def stopped_messages(messages: DataFrame) -> DataFrame:
    """Return the page messages for which collection stopped early, with the reason."""
    stopped = with_collection_stop_reason(messages).where(col("reason").isNotNull())
    return stopped.select("page_id", "position", "message_id", "stopped_at", "reason")


def collected_tokens() -> dict[str, Column]:
    """Return tokens by kind for the output of `with_collection_stop_reason`; null for kinds that were not collected."""
    tokens = {
        LOCATION: text.placeholder_if_empty(
            text.remove_empty_tokens(array(text.clean_token("author_location")))
        ),
        WORD: text.cleaned_pieces("body"),
        TAG: text.placeholder_if_empty(text.training_tags("hashtags")),
        MENTION: text.placeholder_if_empty(col("mention_ids").cast("array<string>")),
    }
    stopped_at = col("stopped_at")
    return {
        kind: when(
            stopped_at.isNull() | ~stopped_at.isin(*COLLECTION_ORDER[: stage + 1]),
            tokens[kind],
        )
        for stage, kind in enumerate(COLLECTION_ORDER)
    }


def collected_pairs(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the pairs of page messages, including duplicates, placeholders and words that are empty after cleaning."""
    return explode_tokens(
        with_collection_stop_reason(messages), "message_id", collected_tokens(), keep
    )


def is_real_tag() -> Column:
    """Return whether a pair is a tag other than the placeholder."""
    return (col("kind") == TAG) & (col("token") != PLACEHOLDER)


def remove_placeholder_tag(pairs: DataFrame) -> DataFrame:
    """Filter out the placeholder pairs that mark a row as having no tags."""
    return pairs.where((col("kind") != TAG) | (col("token") != PLACEHOLDER))
