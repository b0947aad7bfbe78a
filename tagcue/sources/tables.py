"""Read the input tables. Each is a Parquet file or folder named `<name>.parquet` in a common data folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagcue.kinds import ALL_KINDS
from tagcue.session import get_micro_batch_options
from tagcue.sources.folders import Folder

SCHEMAS = {
    "search_pages": "page_id bigint, run_id bigint, fetched_at timestamp, response string",
    "posts": (
        "post_id bigint, author_id bigint, posted_at timestamp, fetched_at timestamp, search_term string, "
        "body string, author_location string, hashtags array<string>, mention_ids array<bigint>"
    ),
    "pair_lines": "file_name string, line string",
    "interactions": "post_id bigint, kind string, token string, collected_at timestamp",
    "live_feed": "record_id bigint, received_at timestamp, payload string",
    "word_queries": "query_id bigint, query_text string",
    "track_terms": "term_id bigint, term string",
    "model_dictionary": "ordinal bigint, kind string, token string",
    "model_cells": "tag_ordinal bigint, token_ordinal bigint, weight double",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint",
    "part": "p_partkey bigint, p_name string",
}

# Tables whose text costs far more to parse than to shuffle, and the on-disk bytes needed to keep one core busy.
TEXT_TABLES = ("search_pages", "posts", "live_feed")
TEXT_BYTES_PER_TASK = 256 * 2**10


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    table = _locate_table(spark, data_dir, table_name)
    return _repartition_small_text_table(
        spark.read.schema(SCHEMAS[table_name]).parquet(table.path), table, table_name
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a file stream with a bounded micro-batch size."""
    table = _locate_table(spark, data_dir, table_name)
    options = get_micro_batch_options(spark)
    # The file source requires a directory or a glob pattern; a glob also matches a single-file table.
    pattern = f"{data_dir}/{{{table_name}.parquet}}"
    return _repartition_small_text_table(
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**options)
        .parquet(pattern),
        table,
        table_name,
    )


def read_interactions(
    spark: SparkSession, data_dir: str, kinds: Sequence[str] = ALL_KINDS
) -> DataFrame:
    """Read interactions of the given kinds with non-null tokens, keeping duplicates. Rename `post_id` to `row_id`."""
    return (
        read_table(spark, data_dir, "interactions")
        .where(col("token").isNotNull() & col("kind").isin(*kinds))
        .withColumnRenamed("post_id", "row_id")
    )


def read_pairs(
    spark: SparkSession, data_dir: str, kinds: Sequence[str] = ALL_KINDS
) -> DataFrame:
    """Return `row_id, kind, token` from `read_interactions`, dropping the collection timestamp."""
    return read_interactions(spark, data_dir, kinds).drop("collected_at")


def _locate_table(spark: SparkSession, data_dir: str, table_name: str) -> Folder:
    table = Folder(spark, str(data_dir)) / f"{table_name}.parquet"
    if not table.exists():
        raise FileNotFoundError(f"there is no table at {table.path}")
    return table


def _repartition_small_text_table(
    df: DataFrame, table: Folder, table_name: str
) -> DataFrame:
    """Repartition a text table that is too small to have one row group per core. Larger tables are unchanged."""
    if table_name not in TEXT_TABLES:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_tasks = table.size() // TEXT_BYTES_PER_TASK
    return df.repartition(num_cores) if 1 < estimated_tasks < 2 * num_cores else df
