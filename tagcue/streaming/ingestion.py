"""Streaming ingestion of search pages and feed records into tables and training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    bool_or,
    broadcast,
    col,
    count_distinct,
    explode_outer,
    isnull,
    length,
    lit,
    posexplode,
    size,
    struct,
    timestamp_millis,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tagcue.functions.text import placeholder_if_empty, serving_words
from tagcue.functions.utc import utc_day
from tagcue.kinds import ALL_KINDS, TAG, WORD
from tagcue.operators.cooccurrence import select_top_indicators, score_cells
from tagcue.operators.pairs import (
    collected_pairs,
    explode_tokens,
    live_tokens,
    stopped_messages,
)
from tagcue.operators.running_counts import RunningCounts, SeenPairs
from tagcue.sources.feed import live_messages, parse_feed
from tagcue.sources.folders import Folder
from tagcue.sources.logs import MergedTable, publish_once
from tagcue.sources.pages import explode_page_messages, parse_pages, unreadable_pages
from tagcue.sources.pair_files import append_lines, to_lines
from tagcue.sources.scratch import resolve_output_folder, store
from tagcue.sources.tables import read_table, stream_table
from tagcue.streaming.job import MicroBatchJob, StreamJob

_PAIR_KEY = ["message_id", "kind", "token"]


class InteractionCollector(MicroBatchJob):
    """Upserts message-token pairs from incoming search pages into a table with one row per pair."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.interactions = MergedTable(
            folder / "interactions",
            "message_id string, kind string, token string, first_fetched_at timestamp, "
            "last_fetched_at timestamp, page_count bigint",
            lambda df: df.groupBy(*_PAIR_KEY).agg(
                F.min("first_fetched_at").alias("first_fetched_at"),
                F.max("last_fetched_at").alias("last_fetched_at"),
                F.sum("page_count").alias("page_count"),
            ),
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        parsed_pages = store(parse_pages(batch)).rows
        messages = explode_page_messages(parsed_pages)
        publish_once(
            self.folder / "unreadable_pages",
            batch_id,
            lambda dest: dest.write(unreadable_pages(parsed_pages)),
        )
        publish_once(
            self.folder / "stopped_messages",
            batch_id,
            lambda dest: dest.write(stopped_messages(messages)),
        )
        page_pairs = collected_pairs(messages, keep=["page_id", "fetched_at"]).where(
            col("token") != ""
        )
        pair_stats = page_pairs.groupBy(
            col("row_id").alias("message_id"), "kind", "token"
        ).agg(
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            count_distinct("page_id").alias("page_count"),
        )
        self.interactions.merge(batch_id, pair_stats, combined=True)

    def result(self) -> DataFrame:
        return self.interactions.read()


class TermRouter(StreamJob):
    """Writes one row per live message and matching tracked term. A match must contain every word of the term."""

    schema = "record_id bigint, term_id bigint, message_id string, term string, received_at timestamp, payload string"

    def __init__(self, folder: Folder, terms: DataFrame):
        super().__init__(folder)
        tokenised_terms = terms.withColumn("term_words", serving_words("term"))
        longest = array_max(
            transform(
                "term_words", lambda word: struct(length(word), word.alias("word"))
            )
        )
        self.terms = store(
            tokenised_terms.withColumn("word", longest.word).dropna(subset=["word"])
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Build the routing query. The join key is each term's longest word, which is likely its most selective."""
        terms = (
            broadcast(self.terms.rows) if self.terms.broadcastable else self.terms.rows
        )
        messages = live_messages(records).withColumn(
            "words", array_distinct(serving_words("text"))
        )
        candidates = messages.withColumn("word", explode_outer("words")).join(
            terms, "word"
        )
        matches = candidates.where(size(array_except("term_words", "words")) == 0)
        output = matches.select(
            "record_id", "term_id", "message_id", "term", "received_at", "payload"
        )
        return output.writeStream.format("parquet").option(
            "path", (self.folder / "matches").create().path
        )

    def result(self) -> DataFrame:
        return (self.folder / "matches").read(self.schema)


class LivePairCollector(MicroBatchJob):
    """Appends deduplicated pairs from live messages to the training pair files under `pairs`.

    Only redelivered messages need a lookup of previously seen pairs.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.seen = SeenPairs(folder / "seen", "string", "timestamp")

    def prepare(self, records: DataFrame) -> DataFrame:
        cleaned = live_tokens(ALL_KINDS, as_in_training=True)
        tokens = {
            kind: values if kind == WORD else placeholder_if_empty(values)
            for kind, values in cleaned.items()
        }
        return explode_tokens(
            live_messages(records, "message_id"), "message_id", tokens, ["received_at"]
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        new_pairs = self.seen.add(
            batch_id, batch.withColumnRenamed("received_at", "first_seen")
        ).where(isnull("before"))
        publish_once(
            self.folder / "pairs",
            batch_id,
            lambda dest: append_lines(to_lines(new_pairs), dest),
        )

    def result(self) -> DataFrame:
        return (
            self.seen.table.read()
            .drop("id_order")
            .toDF(*_PAIR_KEY, "first_received_at")
        )


class MessageTable(MicroBatchJob):
    """Deduplicates live messages, keeping the first delivery of each and excluding deleted messages.

    A delete notice leaves a tombstone with no content, which also suppresses later deliveries.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.messages = MergedTable(
            folder / "messages",
            "message_id string, deliveries bigint, withdrawn boolean, first struct<received_at: timestamp, "
            "record_id: bigint, author: string, posted_at: timestamp, text: string>",
            lambda df: df.groupBy("message_id").agg(
                F.sum("deliveries").alias("deliveries"),
                bool_or("withdrawn").alias("withdrawn"),
                when(~bool_or("withdrawn"), F.min("first")).alias("first"),
            ),
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        affected_ids = array(
            when(col("text").isNotNull(), col("message_id")), "deleted_id"
        )
        changes = parse_feed(batch).select(
            "*", posexplode(affected_ids).alias("role", "subject")
        )
        is_delete = col("role") == 1
        posted_at = timestamp_millis("event_ms").alias("posted_at")
        updates = changes.where(col("subject").isNotNull()).select(
            col("subject").alias("message_id"),
            (~is_delete).cast("bigint").alias("deliveries"),
            is_delete.alias("withdrawn"),
            struct("received_at", "record_id", "author", posted_at, "text").alias(
                "first"
            ),
        )
        self.messages.merge(batch_id, updates)

    def result(self) -> DataFrame:
        active_messages = self.messages.read().where(~col("withdrawn"))
        return active_messages.select("message_id", "first.*", "deliveries").drop(
            "received_at"
        )


class TagCooccurrenceCounter(MicroBatchJob):
    """Maintains running counts over all live messages so tag-to-tag indicators can be computed at any time."""

    # Synthetic token kind emitted once per message, so the token counts also give the total message count.
    _MESSAGE = "message"

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.counts = RunningCounts(folder, [TAG], "string")
        self.token_counts = MergedTable(
            folder / "tokens",
            "kind string, token string, token_rows bigint",
            lambda df: df.groupBy("kind", "token").agg(
                F.sum("token_rows").alias("token_rows")
            ),
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        messages = live_messages(batch, "message_id").withColumn(
            "day", utc_day("received_at")
        )
        tokens = live_tokens([TAG]) | {self._MESSAGE: lit([""])}
        new_pairs = self.counts.add(
            batch_id, explode_tokens(messages, "message_id", tokens, ["day"])
        )
        self.token_counts.merge(batch_id, new_pairs.withColumn("token_rows", lit(1)))

    def result(self) -> DataFrame:
        message_count = F.sum(when(col("kind") == self._MESSAGE, col("token_rows")))
        token_counts = store(self.token_counts.read(), messages=message_count)
        cooccurrences = self.counts.read().withColumn(
            "total_rows", lit(token_counts.metrics["messages"])
        )
        indicators = select_top_indicators(score_cells(cooccurrences, token_counts))
        return indicators.select(
            col("item").alias("tag"),
            col("token").alias("other_tag"),
            "together",
            "llr",
            "rank",
        )


def stream_collect_interactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally upsert pairs from incoming search pages into an interaction table.

    Streams `search_pages` and applies the same cleaning as `collect_pair_files`. Returns each `message_id, kind,
    token` with its first and last fetch times and the number of pages that contained it.
    """
    job = InteractionCollector(resolve_output_folder(spark, out_dir) / "collected")
    return job.catch_up(stream_table(spark, data_dir, "search_pages"))


def stream_track_terms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Filter the live feed by tracked keywords and route each message to every term that it matches.

    Streams `live_feed` and reads `track_terms`. Returns `record_id, term_id, message_id`.
    """
    job = TermRouter(
        resolve_output_folder(spark, out_dir) / "tracked",
        read_table(spark, data_dir, "track_terms"),
    )
    return job.catch_up(stream_table(spark, data_dir, "live_feed")).select(
        "record_id", "term_id", "message_id"
    )


def stream_harvest_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert live messages into pair files for training the next model.

    Streams `live_feed` and applies the collector's cleaning and placeholders. Returns each `message_id, kind, token`
    with its `first_received_at`.
    """
    job = LivePairCollector(resolve_output_folder(spark, out_dir) / "harvest")
    return job.catch_up(stream_table(spark, data_dir, "live_feed"))


def stream_message_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of current live messages, deduplicating redeliveries and applying deletes.

    Streams `live_feed`. Returns `message_id, record_id, author, posted_at, text` from each message's first delivery,
    and the number of `deliveries`.
    """
    job = MessageTable(resolve_output_folder(spark, out_dir) / "live_messages")
    return job.catch_up(stream_table(spark, data_dir, "live_feed"))


def stream_tag_indicators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train tag-to-tag indicators incrementally from the live feed instead of in a batch run.

    Streams `live_feed`. Tags are merged across deliveries of a message, and untagged messages count towards the
    total. Returns the top 100 indicators per tag as `tag, other_tag, together, llr, rank`.
    """
    job = TagCooccurrenceCounter(
        resolve_output_folder(spark, out_dir) / "live_tag_counts"
    )
    return job.catch_up(stream_table(spark, data_dir, "live_feed"))
