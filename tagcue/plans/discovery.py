"""Unsupervised learning jobs: hashtag embeddings, post topics and author segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log1p, posexplode, sqrt

from tagcue.kinds import TAG, WORD
from tagcue.operators.cooccurrence import Interactions
from tagcue.operators.factorisation import (
    k_means,
    compute_left_singular_vectors,
    fit_topic_mixture,
)
from tagcue.operators.holdout import remove_leaked_tag_words
from tagcue.operators.joins import lookup
from tagcue.operators.pairs import archive_pairs, remove_placeholder_tag
from tagcue.sources.folders import VersionedFolder
from tagcue.sources.scratch import Stored, resolve_output_folder, store
from tagcue.sources.tables import read_pairs, read_table

VECTOR_DIMENSIONS = 16
SEGMENTS = 20
TOPICS = 20
TOPIC_ITERATIONS = 6

# The most discriminative words appear in more than a few posts, but in less than a small fraction of all posts.
RARE_TOKEN_POSTS = 4
SMALL_SHARE_THRESHOLD = 0.03


def learn_tag_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each hashtag's word co-occurrence counts in 16 dimensions, for similarity search and as features.

    Reads `interactions`. Matrix rows hold ln(1 + shared posts) and are L2-normalized. Returns the leading left
    singular vectors as `tag, dimension, value`.
    """
    cooccurrences = Interactions(
        remove_placeholder_tag(read_pairs(spark, data_dir)), [WORD]
    ).cell_counts()
    entries = _l2_normalize_rows(
        cooccurrences.select("item", "token", log1p("together"))
    )
    coordinates = compute_left_singular_vectors(entries, VECTOR_DIMENSIONS).select(
        "row", posexplode("vector")
    )
    return coordinates.withColumn("pos", col("pos").cast("bigint")).toDF(
        "tag", "dimension", "value"
    )


def learn_post_topics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and store 20 topics from words alone, so that untagged posts can be grouped with tagged ones.

    All words are used, but rare and common ones are down-weighted. Each post's most informative word gets full weight.

    Reads `interactions`, excluding words that match a post's own tags. Returns `post_id, topic, word_count`.
    """
    pairs = remove_leaked_tag_words(read_pairs(spark, data_dir, [TAG, WORD]))
    words = (
        pairs.where(col("kind") == WORD)
        .select("row_id", "token")
        .renamed(row_id="row", token="column")
    )
    posts = store(words.rows.groupBy("row").agg(count("*").alias("word_count")))
    rarity = RARE_TOKEN_POSTS / count("*")
    commonness = count("*") / (SMALL_SHARE_THRESHOLD * max(posts.count, 1))
    term_weights = store(
        words.rows.groupBy("column").agg(
            (1 / ((1 + rarity**2) * (1 + commonness**2))).alias("worth")
        )
    )
    entries = Stored(
        lookup(words, term_weights.renamed(worth="value"), ["column"]), words.count
    )
    topics, topic_weights = fit_topic_mixture(
        entries, TOPICS, TOPIC_ITERATIONS, relative=True
    )
    VersionedFolder(resolve_output_folder(spark, out_dir) / "topics").publish(
        words=topic_weights.select("column", posexplode("vector")).toDF(
            "word", "topic", "weight"
        )
    )
    return (
        posts.rows.join(topics, "row", "left")
        .fillna(0)
        .select(col("row").alias("post_id"), "topic", "word_count")
    )


def learn_author_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster authors into 20 segments by the hashtags they use, and store the centroids for assigning new authors.

    Reads `posts`; each author is represented by the unit vector of their distinct tags. Returns `author_id, segment`,
    the squared `distance` to the centroid, and `tag_count`.
    """
    tags = archive_pairs(
        read_table(spark, data_dir, "posts"), "author_id", [TAG]
    ).distinct()
    entries = _l2_normalize_rows(tags.select("row_id", "token", lit(1.0)))
    assignments, centroids = k_means(entries, SEGMENTS)
    weights = centroids.select("column", posexplode("vector")).toDF(
        "tag", "segment", "weight"
    )
    VersionedFolder(resolve_output_folder(spark, out_dir) / "segments").publish(
        centres=weights.where(col("weight") > 0)
    )
    segments = assignments.withColumn("cluster", col("cluster").cast("bigint"))
    segments_with_counts = segments.join(entries.rows.groupBy("row").count(), "row")
    return segments_with_counts.toDF("author_id", "segment", "distance", "tag_count")


def _l2_normalize_rows(triples: DataFrame) -> Stored:
    """Treat a three-column DataFrame as a sparse `row, column, value` matrix and scale each row to unit L2 norm."""
    entries = store(triples.toDF("row", "column", "value"))
    norms = entries.part(
        entries.rows.groupBy("row").agg(sqrt(F.sum(col("value") ** 2)).alias("length"))
    )
    normalized_value = (col("value") / col("length")).alias("value")
    return store(
        lookup(entries, norms, ["row"]).select("row", "column", normalized_value)
    )
