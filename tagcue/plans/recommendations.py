"""Batch recommendations: tags for queries, posts and authors, mentions for posts, and posts for tags."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)

from tagcue.functions.statistics import in_row_sample
from tagcue.functions.text import query_words
from tagcue.kinds import MENTION, MODEL_KINDS, PLACEHOLDER, TAG, WORD
from tagcue.operators.cooccurrence import Interactions, TrainingSettings
from tagcue.operators.joins import lookup
from tagcue.operators.model_layouts import PruningCriteria
from tagcue.operators.pairs import archive_pairs, explode_tokens, live_tokens
from tagcue.operators.ranking import ranking_order, top_k
from tagcue.operators.scoring import (
    TAGS_PER_MESSAGE,
    TAGS_PER_QUERY,
    TYPICAL_EXISTING_TAGS,
    Scorer,
    select_top_items,
    sum_weights,
    with_used_flags,
)
from tagcue.sources.feed import live_messages
from tagcue.sources.folders import VersionedFolder
from tagcue.sources.models import Model, read_serving_model
from tagcue.sources.scratch import resolve_output_folder, store
from tagcue.sources.tables import read_pairs, read_table

TAGS_PER_AUTHOR = 10
POSTS_PER_TAG = 10
PILOT_SAMPLE_FRACTION = 0.03


def recommend_for_queries(
    queries: DataFrame, model: Model, num_tags: int = TAGS_PER_QUERY
) -> DataFrame:
    """Return the top tags for each `query_id, query_text`, scored with the model's word indicators."""
    words = explode_tokens(
        queries, "query_id", {WORD: array_distinct(query_words("query_text"))}
    )
    recommendations = Scorer(model.of_kinds([WORD])).recommend(words, num_tags)
    return recommendations.toDF("query_id", "tag", "score", "rank")


def recommend_for_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten hashtags for each free-text query using the stored word indicators.

    Reads `word_queries` and the model tables. A query is only lower-cased and split on spaces. Returns `query_id,
    tag, score, rank`.
    """
    return recommend_for_queries(
        read_table(spark, data_dir, "word_queries"), read_serving_model(spark, data_dir)
    )


def score_posts_by_kind(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the top four hashtags for every collected post, with scores broken down by token kind.

    Reads `interactions` and the model tables. Returns `post_id, tag`, the tag, word and mention scores, their
    sum `score`, and `rank`.
    """
    kind_scores = {
        f"{kind}_score": sum_weights(col("kind") == kind) for kind in MODEL_KINDS
    }
    recommendations = Scorer(_read_serving_indicators(spark, data_dir)).recommend(
        read_pairs(spark, data_dir, MODEL_KINDS), **kind_scores
    )
    post_scores = recommendations.select(
        col("row_id").alias("post_id"),
        col("item").alias("tag"),
        *kind_scores,
        "score",
        "rank",
    )
    return VersionedFolder(
        resolve_output_folder(spark, out_dir) / "post_scores"
    ).publish(scores=post_scores)["scores"]


def recommend_unused_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend four hashtags for each live message, excluding those it already has.

    Reads `live_feed` and the model tables. Returns `record_id, tag, score, rank`, and `overall_rank`, the tag's
    rank when the message's existing tags are included.
    """
    scorer = Scorer(with_used_flags(_read_serving_indicators(spark, data_dir)))
    pairs = _read_live_pairs(spark, data_dir)
    scores = scorer.scores(
        pairs,
        PruningCriteria(best=TAGS_PER_MESSAGE, own_tags=TYPICAL_EXISTING_TAGS),
        used=bool_or("used"),
    )
    cumulative_window = (
        Window.partitionBy("row_id")
        .orderBy(*ranking_order("score", "item"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = scores.withColumns(
        {
            "rank": count_if(~col("used")).over(cumulative_window),
            "overall_rank": count("*").over(cumulative_window),
        }
    )
    recommendations = ranked.where(
        ~col("used") & (col("score") > 0) & (col("rank") <= TAGS_PER_MESSAGE)
    )
    return recommendations.drop("used").toDF(
        "record_id", "tag", "score", "rank", "overall_rank"
    )


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each live recommendation into its contributing tokens and their `share` of the score.

    Reads `live_feed` and the model tables. Returns `record_id, tag, kind, token, weight, share`.
    """
    scorer = Scorer(_read_serving_indicators(spark, data_dir))
    pairs = store(_read_live_pairs(spark, data_dir)).rows
    recommendations = scorer.recommend(pairs)
    return lookup(
        pairs.join(recommendations, "row_id"), scorer.cells, ["kind", "token", "item"]
    ).select(
        col("row_id").alias("record_id"),
        col("item").alias("tag"),
        "kind",
        "token",
        "weight",
        (col("weight") / col("score")).alias("share"),
    )


def recommend_missing_items(pairs: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Train on the rows that have an item, and recommend four items for each row that has none."""
    interactions = Interactions.for_training(pairs, settings)
    features = (
        interactions.baskets.pairs()
        .rows.where(~col("has_item"))
        .select("row_id", "kind", "token")
    )
    return Scorer(interactions.indicators(settings).drop("rank")).recommend(features)


def backfill_untagged_posts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on the archive's tagged posts and publish recommended hashtags for its untagged posts.

    Reads `posts` and trains with downsampling, excluding placeholders. Returns `post_id, tag, score, rank`.
    """
    pairs = archive_pairs(read_table(spark, data_dir, "posts"), "post_id")
    recommendations = recommend_missing_items(
        pairs, TrainingSettings(kinds=[WORD, MENTION])
    )
    output_folder = VersionedFolder(
        resolve_output_folder(spark, out_dir) / "proposed_tags"
    )
    return output_folder.publish(
        tags=recommendations.toDF("post_id", "tag", "score", "rank")
    )["tags"]


def recommend_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with accounts as the items, and recommend mentions for posts that have none.

    Reads `interactions` without placeholders; tags and words are the indicators. Returns `post_id, account,
    score, rank`.
    """
    pairs = read_pairs(spark, data_dir, MODEL_KINDS).where(col("token") != PLACEHOLDER)
    recommendations = recommend_missing_items(
        pairs, TrainingSettings(primary=MENTION, kinds=[TAG, WORD])
    )
    return recommendations.toDF("post_id", "account", "score", "rank")


def recommend_tags_to_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten previously unused hashtags to each author, based on all of their posts.

    Reads `posts` and the model tables. Tokens are deduplicated per author, and the placeholder is never
    recommended. Returns `author_id, tag, score, rank`.
    """
    pairs = archive_pairs(read_table(spark, data_dir, "posts"), "author_id")
    recommendations = select_top_items(
        _score_new_tags(_build_real_tag_scorer(spark, data_dir), pairs), TAGS_PER_AUTHOR
    )
    return recommendations.toDF("author_id", "tag", "score", "rank")


def best_posts_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hashtag, find the ten highest-scoring posts that do not use it, and count all its `candidates`.

    All posts are scored, but few need sorting. The tenth-highest score in a pilot sample is a lower bound for
    the overall top ten, so posts below that threshold are only counted.

    Reads `interactions` and the model tables. Returns `tag, post_id, score, rank, candidates`.
    """
    scorer = _build_real_tag_scorer(spark, data_dir)
    pairs = read_pairs(spark, data_dir, MODEL_KINDS)

    def select_top_posts(scores: DataFrame) -> DataFrame:
        return top_k(
            scores.select("item", "row_id", "score"),
            ["item"],
            ranking_order("score", "row_id"),
            POSTS_PER_TAG,
        )

    sample_top_posts = select_top_posts(
        _score_new_tags(scorer, pairs.where(in_row_sample(PILOT_SAMPLE_FRACTION)))
    )
    thresholds = store(
        sample_top_posts.where(col("rank") == POSTS_PER_TAG).select(
            "item", col("score").alias("bar")
        )
    )
    scores = lookup(_score_new_tags(scorer, pairs), thresholds, ["item"], "left")
    meets_threshold = col("score") >= coalesce("bar", lit(0.0))
    masked_cols = [
        when(meets_threshold, col(name)).alias(name) for name in ("row_id", "score")
    ]
    candidate_counts = store(scores.groupBy("item", *masked_cols).count()).rows
    top_posts = select_top_posts(candidate_counts.dropna()).join(
        candidate_counts.groupBy("item").sum("count"), "item"
    )
    return top_posts.toDF("tag", "post_id", "score", "rank", "candidates")


def _read_serving_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_serving_model(spark, data_dir).of_kinds(MODEL_KINDS)


def _read_live_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_tokens(
        live_messages(read_table(spark, data_dir, "live_feed")),
        "record_id",
        live_tokens(),
    )


def _build_real_tag_scorer(spark: SparkSession, data_dir: str) -> Scorer:
    return Scorer(
        with_used_flags(
            _read_serving_indicators(spark, data_dir).where(col("item") != PLACEHOLDER)
        )
    )


def _score_new_tags(scorer: Scorer, pairs: DataFrame) -> DataFrame:
    """Return the positive scores for tags that each row does not already have."""
    scores = scorer.scores(pairs, used=bool_or("used"))
    return scores.where(~col("used") & (col("score") > 0)).drop("used")
