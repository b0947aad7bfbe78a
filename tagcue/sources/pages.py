"""Parse search service responses. Each response is a JSON page of messages with this schema:

    {tweets: [{message: {id: string, postedTime: string, body: string,
                         actor: {id: bigint, location: {displayName: string}},
                         entities: {hashtags: [{text: string}], user_mentions: [{id: bigint}]}}}],
     related: {next: string}}

Entries are parsed individually, so a type mismatch affects only the message that contains it.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    exists,
    posexplode,
    regexp_replace,
    struct,
    transform,
    when,
    xxhash64,
)

from tagcue.functions.json_text import (
    as_integer,
    as_list,
    as_object,
    as_text,
    is_present,
    member,
    with_parsed_json,
)
from tagcue.functions.text import bare_id
from tagcue.kinds import LOCATION, MENTION, TAG, WORD

# Default name of the message field that holds hashtags and mentions.
ENTITIES_FIELD = "entities"

FieldParser = Callable[[Column], Column]


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read saved responses, one per file, into the `search_pages` schema. Each folder is treated as one run."""
    file_path = col("_metadata.file_path")
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        xxhash64(file_path).alias("page_id"),
        xxhash64(regexp_replace(file_path, r"/[^/]*\z", "")).alias("run_id"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("response"),
    )


def parse_pages(pages: DataFrame, entities_field: str = ENTITIES_FIELD) -> DataFrame:
    """Parse each page's response and add the `messages` and `has_next` columns.

    Malformed pages have null `messages` and an error reason in `problem`. Only those pages retain the raw `response`.
    """
    error_reason = (
        when(col("response").isNull(), "no response")
        .when(col("page").isNull(), "not a JSON object")
        .when(col("messages").isNull(), "no list of messages")
    )
    parsed_pages = with_parsed_json(
        pages, "page", "response", "tweets variant, related variant"
    ).withColumn(
        "messages",
        transform(
            as_list(col("page.tweets")),
            lambda entry: _parse_message(entry, entities_field),
        ),
    )
    status_columns = {
        "has_next": is_present(member(col("page.related"), "next")),
        "problem": error_reason,
        "response": when(error_reason.isNotNull(), col("response")),
    }
    return parsed_pages.withColumns(status_columns).drop("page")


def unreadable_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the malformed pages to quarantine, with the error reason and raw response."""
    return parsed_pages.where(col("problem").isNotNull()).select(
        "page_id", "run_id", "fetched_at", col("problem").alias("reason"), "response"
    )


def explode_page_messages(parsed_pages: DataFrame) -> DataFrame:
    """Flatten valid pages into one row per message entry.

    Missing fields and fields of the wrong type are null. `mistyped` holds the first token kind that depends on
    a field of the wrong type.
    """
    page_columns = ["page_id", "run_id", "fetched_at"]
    entries = parsed_pages.select(
        *page_columns, posexplode("messages").alias("position", "message")
    )
    return entries.select(*page_columns, col("position").cast("bigint"), "message.*")


def _parse_message(entry: Column, entities_field: str) -> Column:
    message = member(entry, "message")
    message_id, body, actor, entities = (
        member(message, name) for name in ("id", "body", "actor", entities_field)
    )
    location = member(actor, "location")
    location_name = member(location, "displayName")
    hashtags = member(entities, "hashtags")
    mentions = member(entities, "user_mentions")
    mistyped_kind = (
        when(
            _has_type_mismatch(as_object, entry, message, actor, location)
            | _has_type_mismatch(as_text, message_id, location_name),
            LOCATION,
        )
        .when(_has_type_mismatch(as_text, body), WORD)
        .when(
            _has_type_mismatch(as_object, entities)
            | _has_field_type_mismatch(hashtags, "text", as_text),
            TAG,
        )
        .when(_has_field_type_mismatch(mentions, "id", as_integer), MENTION)
    )
    return struct(
        bare_id(as_text(message_id)).alias("message_id"),
        as_text(member(message, "postedTime")).try_cast("timestamp").alias("posted_at"),
        as_object(actor).isNotNull().alias("has_author"),
        as_integer(member(actor, "id")).alias("author_id"),
        is_present(location).alias("has_location"),
        as_text(location_name).alias("author_location"),
        as_text(body).alias("body"),
        transform(as_list(hashtags), lambda tag: as_text(member(tag, "text"))).alias(
            "hashtags"
        ),
        transform(
            as_list(mentions), lambda mention: as_integer(member(mention, "id"))
        ).alias("mention_ids"),
        mistyped_kind.alias("mistyped"),
    )


def _has_type_mismatch(parser: FieldParser, *values: Column) -> Column:
    """Check whether any value is present but does not have the type that `parser` expects."""
    return reduce(or_, (is_present(value) & parser(value).isNull() for value in values))


def _has_field_type_mismatch(
    objects: Column, field_name: str, parser: FieldParser
) -> Column:
    """Apply `_has_type_mismatch` to an array of objects, its elements and the given field of each element."""
    has_element_mismatch = exists(
        as_list(objects),
        lambda item: _has_type_mismatch(as_object, item)
        | _has_type_mismatch(parser, member(item, field_name)),
    )
    return _has_type_mismatch(as_list, objects) | has_element_mismatch
