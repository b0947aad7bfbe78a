"""Data quality checks to run on the training data before building a model."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lower,
    sha2,
    size,
    sort_array,
    split,
    struct,
    to_json,
    unix_millis,
    when,
)

from tagcue.functions.text import URL_MARKER, clean_live_word, clean_token
from tagcue.functions.utc import MINUTE_MS, period_number
from tagcue.kinds import PLACEHOLDER, TAG, WORD
from tagcue.operators.downsampling import MAX_INTERACTIONS
from tagcue.operators.pairs import explode_tokens
from tagcue.operators.timelines import with_previous_value
from tagcue.sources.folders import VersionedFolder
from tagcue.sources.pages import parse_pages
from tagcue.sources.pair_files import (
    FILE_NAMES,
    read_lines,
    restore_pair_files,
    split_lines,
)
from tagcue.sources.scratch import resolve_output_folder, store
from tagcue.sources.tables import read_pairs, read_table


def audit_pair_lines(lines: DataFrame, reports: VersionedFolder) -> DataFrame:
    """Publish the lines that training would skip, and count lines, pairs and IDs per file."""
    parsed = split_lines(lines)
    num_fields = col("fields")
    reason = when(num_fields < 2, "too few fields").otherwise("too many fields")
    reports.publish(
        rejected_lines=parsed.where(num_fields != 2).select(
            "file_name", "line", reason.alias("reason")
        )
    )
    line_stats = parsed.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count_if(num_fields < 2).alias("too_few"),
        count_if(num_fields > 2).alias("too_many"),
        count_if(num_fields == 2).alias("valid"),
    )
    pairs = (
        parsed.where(num_fields == 2).select("file_name", "row_id", "token").distinct()
    )
    id_stats = pairs.groupBy("row_id", "file_name").agg(
        count("*").alias("pairs"),
        bool_or(col("token") == PLACEHOLDER).alias("has_placeholder"),
    )
    pair_stats = (
        _with_row_flag(id_stats, "tagged", col("file_name") == FILE_NAMES[TAG])
        .groupBy("file_name")
        .agg(
            F.sum("pairs").alias("pair_count"),
            count("*").alias("id_count"),
            count_if("has_placeholder").alias("none_ids"),
            count_if(~col("tagged")).alias("orphan_ids"),
        )
    )
    return line_stats.join(pair_stats, "file_name", "left").fillna(0)


def audit_pair_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """For each pair file, count malformed lines, duplicates, placeholders and IDs missing from the tag file.

    Reads `pair_lines` and writes each rejected line with a reason. Returns per-file counts of lines by number of
    fields, distinct pairs and IDs, and IDs with a placeholder (`none_ids`) or without a tag line
    (`orphan_ids`).
    """
    output_folder = resolve_output_folder(spark, out_dir)
    pair_folder = restore_pair_files(
        read_table(spark, data_dir, "pair_lines"), output_folder
    )
    return audit_pair_lines(
        read_lines(pair_folder), VersionedFolder(output_folder / "pair_audit")
    )


def audit_refetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stalled pagination by counting the new messages on each readable page, per run and overall.

    Reads `search_pages` in fetch order. Returns each page's distinct message count (`post_count`), how many are
    `new_in_run` and `new_overall`, and whether it duplicates the previous page (`repeats_previous`).
    """
    order_cols = ["fetched_at", "page_id"]
    parsed = parse_pages(read_table(spark, data_dir, "search_pages")).where(
        col("problem").isNull()
    )
    message_ids = sort_array(array_distinct(array_compact("messages.message_id")))
    pages = store(parsed.select("run_id", *order_cols, message_ids.alias("ids"))).rows

    occurrences = pages.select(
        "run_id", struct(*order_cols).alias("page"), explode("ids").alias("message_id")
    )
    first_in_run = occurrences.groupBy("message_id", "run_id").agg(
        F.min("page").alias("page")
    )
    first_overall = occurrences.groupBy("message_id").agg(F.min("page").alias("page"))

    def count_per_page(first_occurrences: DataFrame, output_col: str) -> DataFrame:
        return first_occurrences.groupBy("page.page_id").agg(
            count("*").alias(output_col)
        )

    digests = pages.withColumns(
        {"post_count": size("ids").cast("bigint"), "digest": sha2(to_json("ids"), 256)}
    )
    minute = period_number(unix_millis("fetched_at"), MINUTE_MS)
    is_duplicate = (col("post_count") > 0) & col("digest").eqNullSafe(
        col("previous_digest")
    )
    return (
        with_previous_value(
            digests, ["run_id"], minute, order_cols, col("digest"), "previous_digest"
        )
        .join(count_per_page(first_in_run, "new_in_run"), "page_id", "left")
        .join(count_per_page(first_overall, "new_overall"), "page_id", "left")
        .select(
            "page_id",
            "run_id",
            "post_count",
            "new_in_run",
            "new_overall",
            is_duplicate.alias("repeats_previous"),
        )
        .fillna(0)
    )


def tokenizer_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words and tags that fail to match their indicators because training and serving normalize them differently.

    Reads `posts`. Returns `kind, train_token, live_token` for each mismatch, with the number of affected posts.
    A token dropped during normalization appears as an empty string.
    """
    tokens_by_kind = {WORD: split("body", r"\s+"), TAG: col("hashtags")}
    raw_tokens = explode_tokens(
        read_table(spark, data_dir, "posts"), "post_id", tokens_by_kind
    )
    is_word = col("kind") == WORD
    cleaned = clean_token("token")
    normalized = raw_tokens.select(
        "row_id",
        "kind",
        when(is_word & cleaned.contains(URL_MARKER), "")
        .otherwise(cleaned)
        .alias("train_token"),
        when(is_word, clean_live_word("token"))
        .otherwise(lower("token"))
        .alias("live_token"),
    )
    mismatches = normalized.where(col("train_token") != col("live_token"))
    return mismatches.groupBy("kind", "train_token", "live_token").agg(
        count_distinct("row_id").alias("post_count")
    )


def interaction_matrix_shape(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each kind's binary post-by-token matrix and report its size, duplicates, and heavy rows and columns.

    Reads `interactions`. Returns one row per kind. Heavy posts and tokens are those above the downsampling
    threshold, and `outside_primary` counts the posts that training skips because they have no tag.
    """
    pair_counts = (
        read_pairs(spark, data_dir)
        .groupBy("row_id", "kind", "token")
        .agg(count("*").alias("copies"))
    )
    matrix_folder = VersionedFolder(
        resolve_output_folder(spark, out_dir) / "interaction_matrix"
    )
    cells = matrix_folder.publish(["kind"], cells=pair_counts)["cells"]
    exceeds_limit = col("length") > MAX_INTERACTIONS
    posts = cells.groupBy("row_id", "kind").agg(count("*").alias("length"))
    row_stats = (
        _with_row_flag(posts, "tagged", col("kind") == TAG)
        .groupBy("kind")
        .agg(
            count("*").alias("post_count"),
            count_if(~col("tagged")).alias("outside_primary"),
            F.max("length").alias("longest_row"),
            count_if(exceeds_limit).alias("heavy_posts"),
        )
    )
    tokens = cells.groupBy("kind", "token").agg(
        count("*").alias("length"), F.sum("copies").alias("copies")
    )
    column_stats = tokens.groupBy("kind").agg(
        count("*").alias("token_count"),
        F.sum("length").alias("cell_count"),
        F.sum(col("copies") - col("length")).alias("repeats"),
        F.max("length").alias("longest_column"),
        count_if(exceeds_limit).alias("heavy_tokens"),
    )
    count_cols = [
        "post_count",
        "token_count",
        "cell_count",
        "repeats",
        "outside_primary",
    ]
    return row_stats.join(column_stats, "kind").select(
        "kind",
        *count_cols,
        "longest_row",
        "longest_column",
        "heavy_posts",
        "heavy_tokens"
    )


def _with_row_flag(df: DataFrame, flag_col: str, condition: Column) -> DataFrame:
    """Flag whether any row with the same `row_id` meets `condition`. Expects one row per `row_id` and kind."""
    return df.withColumn(
        flag_col, bool_or(condition).over(Window.partitionBy("row_id"))
    )
