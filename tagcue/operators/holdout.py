"""Holdout evaluation and target leakage prevention."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, exists, lit, try_divide

from tagcue.functions.text import without_hashtags
from tagcue.kinds import ALL_KINDS, MENTION, MODEL_KINDS, PLACEHOLDER, WORD
from tagcue.operators.baskets import Baskets
from tagcue.operators.scoring import Scorer, with_used_flags
from tagcue.sources.scratch import Stored

# Posts first collected before this timestamp form the training set; the rest form the test set.
DEFAULT_SPLIT = datetime.datetime(2024, 3, 25, tzinfo=datetime.UTC)


def is_leaked_tag_word() -> Column:
    """Check whether a pair from `Baskets.pairs` is a word that matches a tag in the same row.

    Hashtags also appear in the text, so these words would leak the target to the model.
    """
    return (col("kind") == WORD) & col("spells_item")


def remove_leaked_tag_words(pairs: DataFrame) -> Stored:
    """Return the distinct tags, words and mentions, excluding words that match a tag in the same row."""
    return (
        Baskets(pairs, MODEL_KINDS)
        .pairs()
        .where(~is_leaked_tag_word())
        .select("row_id", "kind", "token")
    )


def build_dated_baskets(interactions: DataFrame) -> Baskets:
    """Build baskets of logged posts, each with the earliest `collected_at` across its pairs of any kind."""
    return Baskets(interactions, ALL_KINDS, least=["collected_at"])


def build_test_cases(messages: DataFrame) -> DataFrame:
    """Return the live messages that have a hashtag to predict, with all hashtags stripped from their text."""
    tagged = messages.where(exists("hashtags", lambda tag: tag != ""))
    return tagged.select(
        "record_id",
        "received_at",
        without_hashtags("text").alias("text"),
        "hashtags",
        "mentions",
    )


def mask_tag_weights(indicators: DataFrame) -> DataFrame:
    """Return a model in which a message's own tags add no weight and only flag a recommendation as `used`."""
    return with_used_flags(
        indicators.where(col("kind").isin(WORD, MENTION) & (col("item") != PLACEHOLDER))
    )


def evaluate_predictions(
    scorer: Scorer, pairs: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count the rows per group with any prediction (`answered`) and with a correctly predicted tag (`hits`).

    The scorer's model should come from `mask_tag_weights`.
    """
    recommendations = scorer.recommend(pairs, hit=bool_or("used"))
    row_results = recommendations.groupBy("row_id", *by).agg(
        bool_or("hit").alias("hit")
    )
    return row_results.groupBy(*by).agg(
        count("*").alias("answered"), count_if("hit").alias("hits")
    )


def with_hit_rate(results: DataFrame, num_cases: int) -> DataFrame:
    """Add `cases` and `hit_rate` to the `answered, hits` counts of variants each evaluated on `num_cases` cases."""
    total = lit(num_cases).cast("bigint")
    variant_cols = results.drop("answered", "hits").columns
    hit_rate = try_divide("hits", total).alias("hit_rate")
    return results.select(
        *variant_cols, total.alias("cases"), "answered", "hits", hit_rate
    )
