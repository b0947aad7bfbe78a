"""Jobs that compute the co-occurrence counts underlying the indicators, and related hashtag statistics."""

import datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_date

from tagcue.functions.statistics import attracts, log_likelihood_ratio
from tagcue.functions.utc import is_on_utc_days, utc_day
from tagcue.kinds import ALL_KINDS, MENTION, MODEL_KINDS, TAG, WORD
from tagcue.operators.baskets import Baskets
from tagcue.operators.cooccurrence import Interactions, filter_significant
from tagcue.operators.downsampling import is_in_downsample, with_token_pair_counts
from tagcue.operators.joins import lookup
from tagcue.operators.neighbours import cosine_neighbours
from tagcue.operators.pairs import archive_pairs, remove_placeholder_tag
from tagcue.operators.ranking import ranking_order, top_k
from tagcue.operators.running_counts import RunningCounts
from tagcue.operators.timelines import distinct_days, trailing_sum
from tagcue.sources.folders import Folder
from tagcue.sources.logs import BatchLog
from tagcue.sources.scratch import resolve_output_folder, short_lived_scratch, store
from tagcue.sources.tables import read_interactions, read_pairs, read_table

LOADS_PER_COMMIT = 14
SIMILAR_TAGS = 10
TRENDING_TAGS = 10
TREND_BASELINE_DAYS = 7


def interaction_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample very long posts and very frequent tokens to about 500 pairs each, and return the sampled pairs.

    Reads `interactions`. Each kind is downsampled independently. Returns `kind, post_id, token`, with the pair
    counts for the post and the token before downsampling.
    """
    pairs = Baskets(read_pairs(spark, data_dir), ALL_KINDS).pairs()
    token_counts = store(
        pairs.rows.groupBy("kind", "token").agg(count("*").alias("token_rows"))
    )
    sampled = with_token_pair_counts(pairs, token_counts).where(is_in_downsample())
    return sampled.select(
        "kind",
        col("row_id").alias("post_id"),
        "token",
        col("row_pairs").alias("post_pairs"),
        "token_pairs",
    )


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 2x2 contingency table and log-likelihood ratio for each pair of co-occurring hashtags.

    Reads `interactions` without downsampling. Returns both orderings of `tag, other_tag`, with counts of tagged
    posts containing both (`k11`), only the first (`k12`), only the second (`k21`) and neither (`k22`).
    """
    joint_count = col("together")
    tag_posts = col("item_rows")
    other_posts = col("token_rows")
    cells = Interactions(read_pairs(spark, data_dir), [TAG]).associations()
    return cells.select(
        col("item").alias("tag"),
        col("token").alias("other_tag"),
        joint_count.alias("k11"),
        (tag_posts - joint_count).alias("k12"),
        (other_posts - joint_count).alias("k21"),
        (col("total_rows") - tag_posts - other_posts + joint_count).alias("k22"),
        "llr",
    )


def cross_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the strength and direction of each hashtag's association with co-occurring words and mentions.

    Reads the tagged posts in `interactions` without downsampling. Returns `kind, tag, token`, the joint and
    marginal post counts, the `llr`, and whether the association is positive (`attracts`).
    """
    cells = Interactions(read_pairs(spark, data_dir), [WORD, MENTION]).associations()
    return cells.select(
        "kind",
        col("item").alias("tag"),
        "token",
        "together",
        col("item_rows").alias("tag_posts"),
        col("token_rows").alias("token_posts"),
        "llr",
        "attracts",
    )


def merge_loads(
    pairs: DataFrame, folder: Folder, loads_per_commit: int = LOADS_PER_COMMIT
) -> DataFrame:
    """Merge daily loads of `row_id, kind, token, collected_at, day` that are new or have gained rows.

    A daily run finds one or two loads; a backfill commits several at a time. Each commit's days and row counts
    are recorded in a write-ahead log, so an interrupted run completes that commit before continuing.
    """
    counts = RunningCounts(folder, MODEL_KINDS, "bigint")
    commit_log = BatchLog(folder / "ledger", "day date, count bigint")

    def apply_commit(commit_id: int) -> None:
        if commit_id > counts.cells.latest():
            days = distinct_days(commit_log.read(after=commit_id - 1))
            with short_lived_scratch(folder.spark):
                counts.add(commit_id, pairs.where(is_on_utc_days("collected_at", days)))

    apply_commit(commit_log.latest())
    pending = store(pairs.groupBy("day").count().subtract(commit_log.read())).rows
    for commit_id, days in enumerate(
        batched(distinct_days(pending), loads_per_commit), commit_log.latest() + 1
    ):
        commit_log.append(commit_id, pending.where(col("day").isin(*days)))
        apply_commit(commit_id)
    return counts.read()


def merge_daily_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_day: datetime.date = datetime.date.max,
) -> DataFrame:
    """Incrementally update the stored co-occurrence counts with each day's new pairs, and return all counts.

    Days with late-arriving rows are merged again, counting only the new pairs.

    Reads `interactions`. Returns `kind, tag, token, together`, with the first and last UTC day on which the count
    increased. Each post is counted once, on the day the later of the two pairs first arrived.
    """
    pairs = read_interactions(spark, data_dir, MODEL_KINDS).withColumn(
        "day", utc_day("collected_at")
    )
    counts = merge_loads(
        pairs.where(col("day") <= last_day),
        resolve_output_folder(spark, out_dir) / "daily_counts",
    )
    return counts.withColumnRenamed("item", "tag")


def similar_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hashtag's ten nearest neighbours by cosine similarity of their word associations.

    Reads `interactions`. A tag's vector holds the LLR of each word with a significant positive association, so
    synonyms are found even if they never co-occur. Returns `tag, other_tag, similarity, shared_words, rank`.
    """
    interactions = Interactions(
        remove_placeholder_tag(read_pairs(spark, data_dir)), [WORD]
    )
    vectors = filter_significant(interactions.associations()).select(
        "item", "token", "llr"
    )
    neighbours = cosine_neighbours(
        vectors.toDF("item", "feature", "value"), SIMILAR_TAGS
    )
    return neighbours.toDF("tag", "other_tag", "similarity", "shared_words", "rank")


def trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's ten hashtags with the most significant increase in share relative to the previous week.

    Reads `posts`, assigning each post to the UTC day it was first posted. Returns `day, tag`, the post counts for
    that day and the previous seven days, and the `llr` and `rank` of the increase.
    """
    posts = read_table(spark, data_dir, "posts")
    first_posted = posts.groupBy(col("post_id").alias("row_id")).agg(
        utc_day(F.min("posted_at")).alias("day")
    )
    post_days = store(first_posted.dropna())
    tags = lookup(
        archive_pairs(posts, "post_id", [TAG]).distinct(), post_days, ["row_id"]
    )

    daily_totals = post_days.rows.groupBy("day").count()
    baseline_totals = trailing_sum(
        daily_totals, "count", range(1, TREND_BASELINE_DAYS + 1)
    )
    totals = store(
        daily_totals.toDF("day", "day_total").join(
            baseline_totals.toDF("day", "earlier_total"), "day"
        )
    )

    # Each tag has one row per day, so the window partition size is bounded by the date range.
    baseline_window = (
        Window.partitionBy("tag")
        .orderBy(unix_date("day"))
        .rangeBetween(-TREND_BASELINE_DAYS, -1)
    )
    daily = tags.groupBy("day", col("token").alias("tag")).agg(
        count("*").alias("day_posts")
    )
    with_baseline = daily.withColumn(
        "earlier_posts", coalesce(F.sum("day_posts").over(baseline_window), lit(0))
    )
    contingency = lookup(with_baseline, totals, ["day"]).withColumns(
        {
            "tag_total": col("day_posts") + col("earlier_posts"),
            "total": col("day_total") + col("earlier_total"),
        }
    )
    count_cols = ("day_posts", "day_total", "tag_total", "total")
    rising = contingency.where(attracts(*count_cols)).select(
        *with_baseline.columns, log_likelihood_ratio(*count_cols).alias("llr")
    )
    return top_k(rising, ["day"], ranking_order("llr", "tag"), TRENDING_TAGS)
