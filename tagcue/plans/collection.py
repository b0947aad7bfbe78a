"""Collection jobs that parse raw search pages into messages and pair files."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    first,
    lit,
    size,
    when,
)

from tagcue.operators.pairs import (
    MISTYPED,
    collected_pairs,
    collected_tokens,
    stopped_messages,
    with_collection_stop_reason,
)
from tagcue.operators.ranking import top_k
from tagcue.sources.folders import Folder, VersionedFolder
from tagcue.sources.pages import (
    ENTITIES_FIELD,
    explode_page_messages,
    parse_pages,
    unreadable_pages,
)
from tagcue.sources.pair_files import (
    append_lines,
    pair_file_versions,
    read_lines,
    to_lines,
)
from tagcue.sources.scratch import resolve_output_folder, store
from tagcue.sources.tables import read_table

# Pagination limits: messages requested per page, and the message cap that ends a run.
PAGE_SIZE = 500
MAX_MESSAGES_PER_RUN = 50_000


def collect(
    pages: DataFrame,
    base_folder: Folder,
    entities_field: str = ENTITIES_FIELD,
    append: bool = False,
) -> DataFrame:
    """Publish the pairs from `pages` as the current pair files under `base_folder`, or `append` to the existing files.

    Both modes are atomic. Unreadable pages and partially processed messages are quarantined next to the files.
    Returns an audit row per entry: `page_id, position, message_id`, the `stages` completed (out of four), its
    `line_count`, and the `reason` processing stopped, if it did: a 'missing' or 'mistyped' value.
    """
    versions = pair_file_versions(base_folder)
    parsed = store(parse_pages(pages, entities_field)).rows
    messages = explode_page_messages(parsed)
    with (
        _publish_next_batch(versions.current()) if append else versions.publishing()
    ) as staging:
        append_lines(to_lines(collected_pairs(messages)), staging)
        (staging / "unreadable_pages").write(unreadable_pages(parsed))
        (staging / "stopped_messages").write(stopped_messages(messages))
    line_counts = array_compact(array(*map(array_size, collected_tokens().values())))
    return (
        with_collection_stop_reason(messages)
        .withColumn("lines", line_counts)
        .select(
            "page_id",
            "position",
            "message_id",
            size("lines").cast("bigint").alias("stages"),
            aggregate("lines", lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
                "line_count"
            ),
            when(col("reason") != MISTYPED, "missing")
            .otherwise(col("reason"))
            .alias("reason"),
        )
    )


def collect_pair_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    entities_field: str = ENTITIES_FIELD,
) -> DataFrame:
    """Convert search pages into the four pair files used for training, replacing the previous version.

    Reads `search_pages`. Kinds are extracted in order (location, words, tags, mentions) up to a message's first
    missing or mistyped field. Returns each distinct `file_name, line` with its number of `copies`.
    """
    base_folder = resolve_output_folder(spark, out_dir)
    collect(read_table(spark, data_dir, "search_pages"), base_folder, entities_field)
    lines = read_lines(pair_file_versions(base_folder).current())
    return lines.groupBy("file_name", "line").agg(count("*").alias("copies"))


def flatten_search_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write search pages as a typed table with one row per entry, so downstream jobs don't have to parse JSON.

    Reads `search_pages` and quarantines unreadable pages. Returns each `page_id, position` with the message's
    unmodified fields and the lengths of its tag and mention lists.
    """
    parsed = store(parse_pages(read_table(spark, data_dir, "search_pages"))).rows
    published = VersionedFolder(
        resolve_output_folder(spark, out_dir) / "messages"
    ).publish(
        messages=explode_page_messages(parsed),
        unreadable_pages=unreadable_pages(parsed),
    )
    return published["messages"].select(
        "page_id",
        "position",
        "message_id",
        "posted_at",
        "author_id",
        "author_location",
        "body",
        array_size("hashtags").cast("bigint").alias("tag_count"),
        array_size("mention_ids").cast("bigint").alias("mention_count"),
    )


def apply_paging_rule(
    pages: DataFrame, max_messages: int = MAX_MESSAGES_PER_RUN
) -> DataFrame:
    """Parse each run's pages up to the cap, adding whether each is accepted (`taken`) and the run's `stop_reason`.

    Every page counts as `PAGE_SIZE` messages. A run stops before an unreadable page ('broken'), after a
    page with no next-page link ('last') or at `max_messages` ('cap'); otherwise it is 'open'. Pages beyond
    the cap are dropped before parsing.
    """
    max_pages = -(-max_messages // PAGE_SIZE)
    capped_pages = parse_pages(
        top_k(pages, ["run_id"], ["fetched_at", "page_id"], max_pages)
    )
    is_unreadable = col("problem").isNotNull()
    stop_reason = (
        when(is_unreadable, "broken")
        .when(~col("has_next"), "last")
        .when(col("rank") == max_pages, "cap")
    )
    run_window = Window.partitionBy("run_id").orderBy("rank")
    already_stopped = (
        count(stop_reason).over(run_window.rowsBetween(Window.unboundedPreceding, -1))
        > 0
    )
    full_run_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return capped_pages.withColumns(
        {
            "taken": ~already_stopped & ~is_unreadable,
            "stop_reason": coalesce(
                first(stop_reason, ignorenulls=True).over(full_run_window), lit("open")
            ),
        }
    )


def filter_accepted_pages(
    pages: DataFrame, max_messages: int = MAX_MESSAGES_PER_RUN
) -> DataFrame:
    """Return the raw pages accepted by the paging rule."""
    return pages.join(
        apply_paging_rule(pages, max_messages).where("taken"), "page_id", "semi"
    )


def collect_capped_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the messages from each run's accepted pages, and report why and where each run stopped.

    Reads `search_pages`; see `apply_paging_rule`. Returns one row per run with `stop_reason`, `pages_taken`,
    `pages_left`, and the number of `entries` and distinct messages (`post_count`) on the accepted pages.
    """
    pages = read_table(spark, data_dir, "search_pages")
    capped_pages = store(apply_paging_rule(pages)).rows
    published = VersionedFolder(
        resolve_output_folder(spark, out_dir) / "capped_runs"
    ).publish(messages=explode_page_messages(capped_pages.where("taken")))
    stop_reasons = capped_pages.groupBy("run_id", "stop_reason").agg(
        count_if("taken").alias("pages_taken")
    )
    messages_by_run = published["messages"].groupBy("run_id")
    message_counts = messages_by_run.agg(
        count("*").alias("entries"), count_distinct("message_id").alias("post_count")
    )
    runs = (
        stop_reasons.join(pages.groupBy("run_id").count(), "run_id")
        .join(message_counts, "run_id", "left")
        .fillna(0)
    )
    pages_left = (col("count") - col("pages_taken")).alias("pages_left")
    return runs.select(
        "run_id", "stop_reason", "pages_taken", pages_left, "entries", "post_count"
    )


def _publish_next_batch(pair_folder: Folder) -> AbstractContextManager[Folder]:
    return pair_folder.publishing(
        f"batch={max(pair_folder.numbers_of('batch'), default=0) + 1}"
    )
