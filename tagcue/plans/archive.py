"""Post archive jobs: keyword search, upserting newly fetched posts and purging deleted messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
)

from tagcue.functions.text import id_number, serving_tags, serving_words
from tagcue.operators.joins import lookup
from tagcue.sources.feed import parse_feed
from tagcue.sources.folders import VersionedFolder
from tagcue.sources.pages import explode_page_messages, parse_pages, unreadable_pages
from tagcue.sources.scratch import resolve_output_folder, store
from tagcue.sources.tables import read_table

# Search keyword used when none is specified.
DEFAULT_KEYWORD = "pizza"

# Sort order for versions of a post. All columns are included so that ties break deterministically.
_VERSION_ORDER = [
    "fetched_at",
    "body",
    "author_location",
    "search_term",
    "author_id",
    "posted_at",
    "hashtags",
    "mention_ids",
]


def search_posts_by_keyword(
    spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Select archived posts that match a keyword, mirroring the search that collects training data.

    Reads `posts`. Returns each post where any fetched version contains the keyword as a whole word or a hashtag
    (`tagged`), ignoring case. `hits` is the maximum number of occurrences in a single version.
    """
    keyword = keyword.lower()
    versions = read_table(spark, data_dir, "posts").select(
        "post_id",
        coalesce(
            array_size(F.filter(serving_words("body"), lambda word: word == keyword)),
            lit(0),
        ).alias("hits"),
        array_contains(serving_tags("hashtags"), keyword).alias("tagged"),
    )
    posts = versions.groupBy("post_id").agg(
        F.max("hits").cast("bigint").alias("hits"), F.max("tagged").alias("tagged")
    )
    return posts.where((col("hits") > 0) | col("tagged"))


def upsert_posts(
    posts: DataFrame,
    pages: DataFrame,
    archive: VersionedFolder,
    keyword: str = DEFAULT_KEYWORD,
) -> DataFrame:
    """Publish the latest version of each post across `archive`, `posts` and `pages`, and return it with an `action`.

    Pages do not record the search term, so their posts inherit the archived `search_term` or fall back to `keyword`.
    """
    existing = posts.unionByName(archive.current_table("posts", posts.limit(0)))
    parsed = store(parse_pages(pages)).rows
    messages = explode_page_messages(parsed).withColumn(
        "post_id", id_number(col("message_id"))
    )
    has_valid_id = col("post_id").isNotNull()
    versions = existing.withColumn("archived_at", col("fetched_at")).unionByName(
        messages.where(has_valid_id), allowMissingColumns=True
    )
    latest = versions.groupBy("post_id").agg(
        F.max(struct(*_VERSION_ORDER)).alias("winner"),
        F.max(struct("archived_at", "search_term")).alias("old"),
    )
    search_term = coalesce("winner.search_term", "old.search_term", lit(keyword))
    latest = latest.withColumn(
        "winner", col("winner").withField("search_term", search_term)
    )
    action = (
        when(col("old.archived_at").isNull(), "inserted")
        .when(col("winner.fetched_at") > col("old.archived_at"), "updated")
        .otherwise("kept")
    )
    merged = store(latest.select("post_id", "winner.*", action.alias("action"))).rows
    archive.publish(
        posts=merged.select(posts.columns),
        unreadable_pages=unreadable_pages(parsed),
        messages_without_id=messages.where(~has_valid_id).drop("post_id"),
    )
    return merged


def upsert_post_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keyword: str = DEFAULT_KEYWORD,
) -> DataFrame:
    """Upsert newly fetched search pages into a deduplicated copy of the archive.

    Reads `posts` and `search_pages`. Keeps the entire record from each post's latest fetch. Returns its
    `fetched_at, body, author_location`, and whether the post was 'inserted', 'updated' or 'kept'.
    """
    merged = upsert_posts(
        read_table(spark, data_dir, "posts"),
        read_table(spark, data_dir, "search_pages"),
        VersionedFolder(resolve_output_folder(spark, out_dir) / "archive"),
        keyword,
    )
    return merged.select("post_id", "fetched_at", "body", "author_location", "action")


def purge_deleted(
    posts: DataFrame, feed: DataFrame, archive: VersionedFolder
) -> DataFrame:
    """Publish `posts` excluding those with a delete notice in `feed`, and return a summary per deleted post.

    Deleted IDs are persisted as tombstones, so a post stays excluded after its notice expires from the feed.
    """
    notices = (
        parse_feed(feed)
        .select(id_number(col("deleted_id")).alias("post_id"), "received_at")
        .dropna()
    )
    deleted = store(
        notices.groupBy("post_id").agg(
            count("*").alias("notices"), F.min("received_at").alias("first_notice_at")
        )
    )
    deleted_ids = deleted.rows.select("post_id")
    tombstones = store(
        deleted_ids.union(
            archive.current_table("deleted", deleted_ids.limit(0))
        ).distinct()
    )
    archive.publish(
        posts=lookup(posts, tombstones, ["post_id"], "anti"), deleted=tombstones.rows
    )
    row_counts = posts.groupBy("post_id").agg(count("*").alias("rows_removed"))
    return deleted.rows.join(
        lookup(row_counts, deleted, ["post_id"], "semi"), "post_id", "left"
    ).fillna(0)


def apply_delete_notices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the archive without posts deleted by their authors, so that future models are not trained on them.

    Reads `posts` and `live_feed`. Returns each deleted `post_id` with its `notices`, `first_notice_at` and
    `rows_removed`.
    """
    return purge_deleted(
        read_table(spark, data_dir, "posts"),
        read_table(spark, data_dir, "live_feed"),
        VersionedFolder(resolve_output_folder(spark, out_dir) / "purged_archive"),
    )
