"""Approximate queries with bounded error, for when exact results are too expensive."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from tagcue.functions.utc import utc_day
from tagcue.kinds import MODEL_KINDS, TAG, WORD
from tagcue.operators.cooccurrence import Interactions
from tagcue.operators.joins import lookup, tiled_join
from tagcue.operators.neighbours import jaccard_neighbours
from tagcue.operators.pairs import archive_pairs
from tagcue.operators.scoring import Scorer
from tagcue.sources.models import read_serving_model
from tagcue.sources.scratch import store
from tagcue.sources.tables import read_interactions, read_pairs, read_table

# Heavy hitters have a share of at least 0.2%; infrequent items are below 0.1%. The reporting threshold is the midpoint.
MIN_REPORTED_SHARE = 0.0015

# A frequent-items sketch that tracks this many tokens overestimates by less than 0.05% of its rows.
TRACKED_TOKENS = 4000
SKETCH_GROUPS = 256

# HyperLogLog with 2**14 registers has a standard error of 0.8%.
HLL_PRECISION = 14

QUANTILE_PERMILLES = (500, 900, 990, 999)

MIN_AUDIENCE = 5
AUDIENCE_NEIGHBOURS = 5


def approx_heavy_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter tokens (at least 0.2% of a kind's rows) as stop word candidates. Only sketches are shuffled.

    Reads `interactions`, including duplicates. Returns `kind, token, estimate, kind_rows`. The estimation error is less
    than 0.05% of `kind_rows`, and no token under 0.1% is reported.
    """
    # Merge sketches in two stages, so that no single task receives one from every input split.
    pairs = read_pairs(spark, data_dir).withColumn(
        "group", spark_partition_id() % SKETCH_GROUPS
    )
    partial_sketches = pairs.groupBy("kind", "group").agg(
        expr(f"approx_top_k_accumulate(token, {TRACKED_TOKENS})").alias("sketch"),
        count("*").alias("rows"),
    )
    merged_sketches = partial_sketches.groupBy("kind").agg(
        expr(f"approx_top_k_combine(sketch, {TRACKED_TOKENS})").alias("sketch"),
        F.sum("rows").alias("kind_rows"),
    )
    frequent_tokens = inline(
        expr(f"approx_top_k_estimate(sketch, {TRACKED_TOKENS})")
    ).alias("token", "estimate")
    return merged_sketches.select("kind", frequent_tokens, "kind_rows").where(
        col("estimate") >= MIN_REPORTED_SHARE * col("kind_rows")
    )


def approx_interaction_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of the pair counts per post and per token, to help choose the down-sampling limit.

    Counts that sum to n have fewer than sqrt(2n) distinct values, so an exact histogram is as
    small as a sketch would be.

    Reads `interactions`. Returns `kind, side, permille, estimate, population`, where `side` is 'post' or 'token'.
    """
    pairs = read_pairs(spark, data_dir).distinct()

    def build_histogram(side: str, key_col: str) -> DataFrame:
        pair_counts = pairs.groupBy("kind", key_col).agg(count("*").alias("value"))
        return pair_counts.groupBy("kind", lit(side).alias("side"), "value").count()

    side_window = Window.partitionBy("kind", "side")
    cumulative = (
        build_histogram("post", "row_id")
        .union(build_histogram("token", "token"))
        .withColumns(
            {
                "population": F.sum("count").over(side_window),
                "up_to": F.sum("count").over(side_window.orderBy("value")),
            }
        )
    )
    return (
        cumulative.withColumn(
            "permille", explode(lit(list(QUANTILE_PERMILLES)).cast("array<bigint>"))
        )
        .where(col("up_to") * 1000 >= col("permille") * col("population"))
        .groupBy("kind", "side", "permille")
        .agg(F.min("value").alias("estimate"), F.max("population").alias("population"))
    )


def approx_dictionary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dictionary's daily, rolling 7-day and cumulative size by merging one HLL sketch per kind and day.

    Reads `interactions`. Returns `kind, day, day_tokens, week_tokens, total_tokens`, with counts accurate to about 1%.
    """
    by_kind_day = read_interactions(spark, data_dir).groupBy(
        "kind", utc_day("collected_at").alias("day")
    )
    sketches = by_kind_day.agg(
        hll_sketch_agg(xxhash64("token"), HLL_PRECISION).alias("sketch")
    )

    def estimate_distinct_tokens(start_offset_days: int) -> Column:
        day_window = (
            Window.partitionBy("kind")
            .orderBy(unix_date("day"))
            .rangeBetween(start_offset_days, Window.currentRow)
        )
        return hll_sketch_estimate(hll_union_agg("sketch").over(day_window))

    return sketches.select(
        "kind",
        "day",
        hll_sketch_estimate("sketch").alias("day_tokens"),
        estimate_distinct_tokens(-6).alias("week_tokens"),
        estimate_distinct_tokens(Window.unboundedPreceding).alias("total_tokens"),
    )


def approx_cross_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hashtag-word pairs that co-occur in at least 0.2% of tagged posts.

    A pair cannot be more frequent than its tag or its word, so infrequent tags and words are pruned before the join.
    All posts are counted, with no sampling.

    Reads `interactions`. Returns `tag, word`, the co-occurrence count as `estimate`, and `tag_posts`.
    """
    interactions = Interactions(read_pairs(spark, data_dir), [WORD])
    min_support = MIN_REPORTED_SHARE * interactions.baskets.rows_with_items
    frequent_tokens = store(
        interactions.tokens.rows.where(col("token_rows") >= min_support)
    )
    pruned_pairs = lookup(
        interactions.baskets.pairs().where("has_item"),
        frequent_tokens,
        ["kind", "token"],
    )
    tags = (
        pruned_pairs.where(col("kind") == TAG)
        .select("row_id", "token", "token_rows")
        .toDF("row_id", TAG, "tag_posts")
    )
    words = pruned_pairs.where(col("kind") == WORD).select(
        "row_id", col("token").alias(WORD)
    )
    cooccurrences = (
        tiled_join(tags, words, ["row_id"])
        .groupBy(TAG, WORD, "tag_posts")
        .agg(count("*").alias("estimate"))
    )
    return cooccurrences.where(col("estimate") >= min_support).select(
        TAG, WORD, "estimate", "tag_posts"
    )


def approx_tag_audience_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hashtag's five approximate nearest neighbours by author overlap, using MinHash candidates.

    Reads `posts`; tags with fewer than five authors are excluded. Returns `tag, other_tag`, the exact Jaccard
    similarity of their author sets as `estimate`, and `rank`.
    """
    author_tags = archive_pairs(
        read_table(spark, data_dir, "posts"), "author_id", [TAG]
    )
    audiences = author_tags.select("token", "row_id").distinct().toDF("item", "feature")
    return jaccard_neighbours(audiences, AUDIENCE_NEIGHBOURS, MIN_AUDIENCE).toDF(
        "tag", "other_tag", "estimate", "rank"
    )


def approx_recommend_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend four hashtags per post using only the highest-weighted indicators of its tokens.

    Each token's indicator list is scanned only until no remaining tag could reach the post's top four. Only the
    candidates that can still reach it are then fully scored, so the result is exact.

    Reads `interactions` and the model tables. Returns `post_id, tag, score, rank`.
    """
    scorer = Scorer(read_serving_model(spark, data_dir).of_kinds(MODEL_KINDS))
    return scorer.recommend_from_heads(read_pairs(spark, data_dir, MODEL_KINDS)).toDF(
        "post_id", "tag", "score", "rank"
    )
