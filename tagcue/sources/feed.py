"""Read and parse live feed records (`record_id, received_at, payload`), whose payloads are JSON strings.

All transformations support both batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tagcue.functions.json_text import with_parsed_json
from tagcue.session import get_micro_batch_options

PAYLOAD_SCHEMA = """struct<
    id_str: string,
    timestamp_ms: string,
    text: string,
    user: struct<id_str: string>,
    place: struct<name: string>,
    entities: struct<hashtags: array<struct<text: string>>, user_mentions: array<struct<id_str: string>>>,
    delete: struct<status: struct<id_str: string>>,
    limit: struct<track: bigint>
>"""


def stream_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream feed records from text files in a landing folder, one payload per line.

    `record_id` is a hash of the file path and payload, so duplicate lines within a file share an ID.
    `received_at` is the file's modification time. Files of any size are split across tasks.
    """
    return (
        spark.readStream.options(**get_micro_batch_options(spark))
        .text(path)
        .select(
            xxhash64("_metadata.file_path", "value").alias("record_id"),
            col("_metadata.file_modification_time").alias("received_at"),
            col("value").alias("payload"),
        )
    )


def parse_feed(records: DataFrame) -> DataFrame:
    """Parse each record's payload into columns. Payload fields are null unless the record is `well_formed`."""
    return with_parsed_json(records, "json", "payload", PAYLOAD_SCHEMA).select(
        *records.columns,
        col("json").isNotNull().alias("well_formed"),
        col("json.id_str").alias("message_id"),
        col("json.user.id_str").alias("author"),
        col("json.timestamp_ms").try_cast("bigint").alias("event_ms"),
        col("json.text").alias("text"),
        col("json.place.name").alias("place"),
        col("json.entities.hashtags.text").alias("hashtags"),
        col("json.entities.user_mentions.id_str").alias("mentions"),
        col("json.delete").isNotNull().alias("is_delete"),
        col("json.delete.status.id_str").alias("deleted_id"),
        col("json.limit").isNotNull().alias("is_limit"),
    )


def live_messages(records: DataFrame, *required_cols: str) -> DataFrame:
    """Parse the records and drop those with a null in `text` or any of `required_cols`."""
    return parse_feed(records).dropna(subset=["text", *required_cols])
