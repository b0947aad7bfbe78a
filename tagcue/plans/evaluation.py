"""Evaluation jobs: holdout metrics, ablation by token kind, and tag exposure."""

import datetime
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
)

from tagcue.functions.statistics import round_half_up
from tagcue.kinds import MENTION, MODEL_KINDS, PLACEHOLDER, TAG, WORD
from tagcue.operators.cooccurrence import TrainingSettings, train_indicators
from tagcue.operators.holdout import (
    DEFAULT_SPLIT,
    build_dated_baskets,
    is_leaked_tag_word,
    with_hit_rate,
)
from tagcue.operators.joins import lookup, tiled_join
from tagcue.operators.pairs import is_real_tag
from tagcue.operators.ranking import ranking_order, top_k
from tagcue.operators.scoring import TAGS_PER_MESSAGE, Scorer, with_used_flags
from tagcue.operators.variants import build_variant_report
from tagcue.sources.models import read_serving_model
from tagcue.sources.scratch import Stored, store
from tagcue.sources.tables import read_interactions, read_pairs

KIND_COMBINATIONS = {
    "+".join(mix): mix for size in (1, 2, 3) for mix in combinations(MODEL_KINDS, size)
}


def holdout_evaluation(
    spark: SparkSession, data_dir: str, split: datetime.datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Evaluate the indicator model and a popularity baseline on a time-based holdout split.

    Reads `interactions`. Trains on posts first logged before `split` and tests on later posts with a real tag, removing
    their tags and any matching words to prevent leakage. Returns one row per `method` with the test and hit post
    counts, and the mean `precision`, `recall` and `reciprocal_rank` of the top four recommendations.
    """
    pairs = (
        build_dated_baskets(read_interactions(spark, data_dir))
        .pairs()
        .where(col("kind").isin(*MODEL_KINDS))
    )
    is_train = col("collected_at") < split
    is_visible = ~is_leaked_tag_word() | (col("token") == PLACEHOLDER)
    train_pairs = pairs.rows.where(is_train)
    test_pairs = pairs.where(~is_train & is_visible).select("row_id", "kind", "token")
    labels = test_pairs.rows.where(is_real_tag()).select(
        "row_id", col("token").alias("item")
    )
    test_posts = store(labels.groupBy("row_id").agg(count("*").alias("true_tags")))

    model = train_indicators(train_pairs, TrainingSettings(kinds=[WORD, MENTION]))
    features = lookup(
        test_pairs.where(col("kind") != TAG), test_posts, ["row_id"], "semi"
    )
    predictions = Scorer(
        model.where(col("item") != PLACEHOLDER).drop("rank")
    ).recommend(features)
    indicator_metrics = _compute_quality_metrics(
        "indicators", labels.join(predictions, ["row_id", "item"]), test_posts
    )

    by_tag = train_pairs.where(is_real_tag()).groupBy(
        "kind", col("token").alias("item")
    )
    usage = by_tag.agg(count_distinct("row_id").alias("posts"))
    popular_tags = top_k(
        usage, ["kind"], ranking_order("posts", "item"), TAGS_PER_MESSAGE
    )
    return indicator_metrics.unionByName(
        _compute_quality_metrics(
            "popular", labels.join(broadcast(popular_tags), "item"), test_posts
        )
    )


def kind_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave-one-out hit rate over each post's hashtags for every combination of token kinds.

    All seven combinations share one scoring pass, and no sort is needed: the held-out tag is recommended if and
    only if its score is positive and fewer than four candidates outrank it.

    Reads `interactions` and the model tables. The word matching the held-out tag is also masked, and the post's
    other tags are excluded from the candidates. Returns `kinds, cases, answered, hits, hit_rate`.
    """
    indicators = read_serving_model(spark, data_dir).of_kinds(MODEL_KINDS)
    scorer = Scorer(with_used_flags(indicators.where(col("item") != PLACEHOLDER)))
    pairs = read_pairs(spark, data_dir, MODEL_KINDS)
    held_out_tags = (
        pairs.where(is_real_tag())
        .select("row_id", col("token").alias("item"))
        .distinct()
    )
    cases = store(held_out_tags.withColumn("case", monotonically_increasing_id()))
    known_pairs = store(lookup(pairs, scorer.cells, scorer.key, "semi").distinct())
    is_visible = (col("kind") == MENTION) | (col("token") != col("item"))
    features = tiled_join(cases.rows, known_pairs.rows, ["row_id"]).where(is_visible)

    held_out_scores = (
        lookup(features, scorer.cells, [*scorer.key, "item"])
        .groupBy("case", col("item").alias("hidden"))
        .agg(
            *(
                total.alias(name)
                for name, total in _sum_weights_by_kind("hidden").items()
            )
        )
    )
    candidate_scores = scorer.scores(
        features.select("case", "kind", "token"),
        used=bool_or("used"),
        **_sum_weights_by_kind("rival"),
    )
    counts = (
        candidate_scores.where(~col("used"))
        .join(held_out_scores.hint("shuffle_hash"), "case", "left")
        .groupBy("case")
        .agg(array(*map(_prediction_outcome, KIND_COMBINATIONS)).alias("outcomes"))
        .select(inline("outcomes"))
        .groupBy("kinds")
        .agg(count_if("answered").alias("answered"), count_if("hit").alias("hits"))
    )
    return with_hit_rate(
        build_variant_report({"kinds": list(KIND_COMBINATIONS)}, counts), cases.count
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check coverage and popularity bias: how often each hashtag is recommended and how often it is used.

    Reads `interactions` and the model tables. Returns every known or used `tag` with the number of posts where it is
    used, recommended, ranked first, and recommended but not already used (`novel_posts`).
    """
    model = read_serving_model(spark, data_dir)
    scorer = Scorer(with_used_flags(model.of_kinds(MODEL_KINDS)))
    recommendations = scorer.recommend(
        read_pairs(spark, data_dir, MODEL_KINDS), used=bool_or("used")
    )
    exposure = recommendations.groupBy(col("item").alias("tag")).agg(
        count("*").alias("recommended_posts"),
        count_if(col("rank") == 1).alias("first_posts"),
        count_if(~col("used")).alias("novel_posts"),
    )
    tag = col("token").alias("tag")
    usage = (
        read_pairs(spark, data_dir, [TAG])
        .groupBy(tag)
        .agg(count_distinct("row_id").alias("used_posts"))
    )
    dictionary_tags = model.dictionary.where(col("kind") == TAG).select(
        tag, lit(True).alias("in_dictionary")
    )
    return (
        dictionary_tags.join(usage, "tag", "full")
        .join(exposure, "tag", "left")
        .fillna(0)
        .fillna(False)
    )


def _compute_quality_metrics(
    method: str, true_positives: DataFrame, test_posts: Stored
) -> DataFrame:
    """Return one row with a method's metrics averaged over all test posts, including posts with no hits."""

    def mean(value: Column) -> Column:
        return try_divide(coalesce(F.sum(value), lit(0.0)), lit(test_posts.count))

    hits = true_positives.groupBy("row_id").agg(
        count("*").alias("hits"), F.min("rank").alias("best")
    )
    return hits.join(test_posts.rows, "row_id").agg(
        lit(method).alias("method"),
        lit(test_posts.count).cast("bigint").alias("test_posts"),
        count("*").alias("hit_posts"),
        mean(col("hits") / TAGS_PER_MESSAGE).alias("precision"),
        mean(col("hits") / col("true_tags")).alias("recall"),
        mean(1 / col("best")).alias("reciprocal_rank"),
    )


def _sum_weights_by_kind(prefix: str) -> dict[str, Column]:
    """Build aggregate expressions that sum the weights per kind, left unrounded because they are added together later."""
    return {
        f"{prefix}_{kind}": F.sum(
            when(col("kind") == kind, col("weight")).otherwise(0.0)
        )
        for kind in MODEL_KINDS
    }


def _prediction_outcome(mix: str) -> Column:
    """Aggregate a case's candidates into whether `mix` recommends any tag (`answered`) and the held-out tag (`hit`)."""
    candidate_score = round_half_up(
        sum(col(f"rival_{kind}") for kind in KIND_COMBINATIONS[mix])
    )
    held_out_score = round_half_up(
        sum(col(f"hidden_{kind}") for kind in KIND_COMBINATIONS[mix])
    )
    num_ranked_above = count_if(
        (candidate_score > held_out_score)
        | ((candidate_score == held_out_score) & (col("item") < col("hidden")))
    )
    return struct(
        lit(mix).alias("kinds"),
        (F.max(candidate_score) > 0).alias("answered"),
        ((F.max(held_out_score) > 0) & (num_ranked_above < TAGS_PER_MESSAGE)).alias(
            "hit"
        ),
    )
