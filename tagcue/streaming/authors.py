"""Per-author streaming jobs: session-based recommendations and tracking of recommended tag adoption.

Records can arrive arbitrarily late and change earlier results. Spark's session windows and stream-stream
joins would drop records behind the watermark. These jobs persist their messages instead, and each micro-batch
recomputes only the affected time ranges.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    timestamp_millis,
    when,
)

from tagcue.functions.text import id_order
from tagcue.functions.utc import DAY_MS, MINUTE_MS, period_number
from tagcue.kinds import MODEL_KINDS, TAG
from tagcue.operators.joins import lookup, build_range_filter, filter_by_keys
from tagcue.operators.pairs import explode_tokens, live_tokens
from tagcue.operators.ranking import top_k
from tagcue.operators.scoring import Scorer
from tagcue.operators.timelines import with_previous_value
from tagcue.sources.feed import live_messages
from tagcue.sources.folders import Folder
from tagcue.sources.logs import MergedTable
from tagcue.sources.models import Model, read_serving_model
from tagcue.sources.scratch import Stored, resolve_output_folder, store
from tagcue.sources.tables import stream_table
from tagcue.streaming.job import MicroBatchJob
from tagcue.streaming.serving import MessageScorer

SESSION_GAP_MS = 30 * MINUTE_MS
ADOPTION_HORIZON_MS = DAY_MS

_REQUIRED_COLUMNS = ("message_id", "author", "event_ms")
_SESSION_KEY = ["author", "start_ms", "end_ms"]


class SessionRecommender(MicroBatchJob):
    """Maintains the top tags for each session: a run of one author's messages less than 30 minutes apart.

    Each session stores its tokens that are in the model's vocabulary, so it can be rescored without rereading
    earlier messages, even if it stays open indefinitely.
    """

    def __init__(self, folder: Folder, model: Model):
        super().__init__(folder)
        self.scorer = Scorer(model.of_kinds(MODEL_KINDS))
        self.known = store(self.scorer.cells.rows.select("kind", "token").distinct())
        self.messages = MergedTable(
            folder / "messages",
            "author string, slot bigint, message_id string",
            lambda df: df.distinct(),
        )
        self.sessions = MergedTable(
            folder / "sessions",
            "author string, start_ms bigint, end_ms bigint, revision bigint, "
            "tokens array<struct<kind: string, token: string>>, "
            "best array<struct<tag: string, score: double, rank: bigint>>",
            _keep_latest_revision("author", "start_ms"),
            sorted_by="end_ms",
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        slot = period_number(col("event_ms"), SESSION_GAP_MS)
        tokenized = live_messages(records, *_REQUIRED_COLUMNS).withColumns(
            {"slot": slot, **live_tokens()}
        )
        return tokenized.select(*_REQUIRED_COLUMNS, "slot", *MODEL_KINDS)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        new_messages = store(batch)
        self.messages.merge(batch_id, new_messages.rows)
        intervals = self._touched_stretches(new_messages.rows, batch_id)
        # A stored session that merges into an earlier-starting one is replaced by a tombstone (a row without tags).
        superseded = intervals.rows.where(
            isnull("slot") & (col("from_ms") != col("start_ms"))
        )
        tombstones = superseded.groupBy("author", col("from_ms").alias("start_ms")).agg(
            F.max("to_ms").alias("end_ms")
        )
        updates = self._score_sessions(new_messages, intervals).unionByName(
            tombstones, allowMissingColumns=True
        )
        self.sessions.merge(
            batch_id,
            updates.withColumn("revision", lit(batch_id).cast("bigint")),
            combined=True,
        )

    def result(self) -> DataFrame:
        sessions = store(
            self.sessions.read().where(isnotnull("best")).select(*_SESSION_KEY, "best")
        ).rows
        # A session has a message in every slot that it spans, and no slot is shared by two sessions.
        slot_range = sequence(
            *(
                period_number(col(bound), SESSION_GAP_MS)
                for bound in ("start_ms", "end_ms")
            )
        )
        session_slots = store(
            sessions.select(*_SESSION_KEY, explode(slot_range).alias("slot"))
        )
        session_messages = lookup(
            self.messages.uncombined(), session_slots, ["author", "slot"]
        )
        message_counts = session_messages.groupBy(_SESSION_KEY).agg(
            count_distinct("message_id").alias("message_count")
        )
        return (
            sessions.join(message_counts, _SESSION_KEY)
            .select("*", inline("best"))
            .select(
                "author",
                timestamp_millis("start_ms").alias("session_start"),
                "tag",
                timestamp_millis("end_ms").alias("session_end"),
                "message_count",
                "score",
                "rank",
            )
        )

    def _touched_stretches(self, new_messages: DataFrame, batch_id: int) -> Stored:
        """Sessionize activity intervals (`from_ms, to_ms`) and return those in sessions affected by this batch.

        New messages in the same 30-minute `slot` form one interval, so the time range bounds the row count even for
        skewed authors. The other intervals are stored sessions. Their stale revisions fall within the current
        revision and do not affect the result.
        """
        new_intervals = new_messages.groupBy("author", "slot").agg(
            F.min("event_ms").alias("from_ms"), F.max("event_ms").alias("to_ms")
        )
        range_filter = build_range_filter(
            new_messages, "event_ms", "start_ms", "end_ms", SESSION_GAP_MS
        )
        candidate_sessions = (
            self.sessions.uncombined(before=batch_id)
            .where(range_filter)
            .select(*_SESSION_KEY, "tokens")
        )
        intervals = new_intervals.unionByName(
            candidate_sessions.toDF("author", "from_ms", "to_ms", "tokens"),
            allowMissingColumns=True,
        )

        author_window = Window.partitionBy("author").orderBy("from_ms")
        previous_end_ms = F.max("to_ms").over(
            author_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        session_start_ms = when(
            col("from_ms") - previous_end_ms < SESSION_GAP_MS, None
        ).otherwise(col("from_ms"))
        session_window = Window.partitionBy("author", "start_ms")
        sessionized = (
            intervals.withColumn("opening", session_start_ms)
            .withColumn("start_ms", F.max("opening").over(author_window))
            .withColumns(
                {
                    "end_ms": F.max("to_ms").over(session_window),
                    "new_slots": count("slot").over(session_window),
                }
            )
        )
        return store(sessionized.where(col("new_slots") > 0))

    def _score_sessions(self, new_messages: Stored, intervals: Stored) -> DataFrame:
        session_slots = intervals.part(
            intervals.rows.select(*_SESSION_KEY, "slot").dropna()
        )
        session_messages = lookup(new_messages, session_slots, ["author", "slot"])
        new_tokens = explode_tokens(
            session_messages,
            "author",
            {kind: col(kind) for kind in MODEL_KINDS},
            _SESSION_KEY[1:],
        )
        known_tokens = lookup(
            new_tokens.withColumnRenamed("row_id", "author"),
            self.known,
            ["kind", "token"],
            "semi",
        )
        pairs = known_tokens.unionByName(
            intervals.rows.select(*_SESSION_KEY, inline("tokens"))
        )
        sessions = store(
            pairs.groupBy(_SESSION_KEY).agg(
                collect_set(struct("kind", "token")).alias("tokens")
            )
        ).rows
        recommendations_by_session = self.scorer.recommend(
            sessions.select(*_SESSION_KEY, inline("tokens"))
        ).groupBy(_SESSION_KEY)
        top_tags = recommendations_by_session.agg(
            collect_list(struct(col("item").alias("tag"), "score", "rank")).alias(
                "best"
            )
        )
        return (
            intervals.rows.select(_SESSION_KEY)
            .distinct()
            .join(sessions, _SESSION_KEY, "left")
            .join(top_tags, _SESSION_KEY, "left")
        )


class AdoptionTracker(MicroBatchJob):
    """Tracks which of each message's recommended tags its author used within the next 24 hours.

    Deliveries are stored by event day, and each message's first delivery is also stored by ID. A batch therefore
    reads only the days around its own messages, regardless of how long the job has run.
    """

    def __init__(self, folder: Folder, model: Model):
        super().__init__(folder)
        self.scorer = MessageScorer(model)
        self.deliveries = MergedTable(
            folder / "deliveries",
            "message_id string, received_at timestamp, record_id bigint, author string, period bigint, "
            "event_ms bigint, used array<string>, offered array<string>",
            lambda df: df,
            sorted_by="period",
        )
        self.firsts = MergedTable(
            folder / "first_deliveries",
            "id_order bigint, message_id string, received_at timestamp, record_id bigint, author string, period bigint",
            _deduplicate_deliveries,
            sorted_by="id_order",
        )
        self.adoptions = MergedTable(
            folder / "adoptions",
            "message_id string, revision bigint, "
            "adopted array<struct<tag: string, adopted_in: string, delay_ms: bigint>>",
            _keep_latest_revision("message_id"),
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        new_deliveries = store(
            self._score_deliveries(batch).select(
                "id_order", *self.deliveries.schema.names
            )
        ).rows
        self.deliveries.merge(batch_id, new_deliveries, combined=True)
        self.firsts.merge(batch_id, new_deliveries, combined=True)
        candidate_messages, affected_messages = (
            (new_deliveries, new_deliveries)
            if batch_id == 0
            else self._affected_by(new_deliveries, batch_id)
        )
        matches_by_message = _match_adoptions(
            offers=affected_messages, uses=candidate_messages
        ).groupBy("message_id")
        adoptions = matches_by_message.agg(
            collect_list(struct("tag", "adopted_in", "delay_ms")).alias("adopted")
        )
        revisions = affected_messages.select(
            "message_id", lit(batch_id).cast("bigint").alias("revision")
        )
        self.adoptions.merge(
            batch_id, revisions.join(adoptions, "message_id", "left"), combined=True
        )

    def result(self) -> DataFrame:
        return self.adoptions.read().select("message_id", inline("adopted"))

    def _score_deliveries(self, batch: DataFrame) -> DataFrame:
        messages = store(
            _deduplicate_deliveries(
                live_messages(batch, *_REQUIRED_COLUMNS).drop("payload")
            )
        ).rows
        top_tags = (
            self.scorer.recommend(messages)
            .groupBy("record_id")
            .agg(collect_list("tag").alias("best"))
        )
        used_tags = live_tokens([TAG])[TAG]
        return messages.join(top_tags, "record_id", "left").withColumns(
            {
                "id_order": id_order("message_id"),
                "period": period_number(col("event_ms"), ADOPTION_HORIZON_MS),
                "used": used_tags,
                "offered": array_except("best", used_tags),
            }
        )

    def _affected_by(
        self, new_deliveries: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the candidate messages to search for tag uses, and the messages whose adoptions must be recomputed.

        A period is as long as the adoption horizon, so a message can only adopt recommendations from its own or the
        previous period. Earlier deliveries of the batch's messages also count as changed, as the batch may supersede them.
        """
        first_deliveries = self.firsts.uncombined(before=batch_id).unionByName(
            new_deliveries.select(self.firsts.schema.names)
        )

        def get_delivery_versions(messages: DataFrame) -> DataFrame:
            message_keys = messages.select(
                id_order("message_id").alias("id_order"), "message_id"
            )
            return filter_by_keys(first_deliveries, message_keys)

        def expand_changed_periods(max_offset: int) -> DataFrame:
            period_range = sequence(col("period") - 1, col("period") + max_offset)
            return changed_periods.withColumn("period", explode(period_range))

        changed_periods = store(
            get_delivery_versions(new_deliveries).select("period", "author").distinct()
        ).rows
        candidate_deliveries = store(
            filter_by_keys(self.deliveries.read(), expand_changed_periods(1))
        ).rows
        candidate_messages = store(
            candidate_deliveries.join(
                _deduplicate_deliveries(get_delivery_versions(candidate_deliveries)),
                ["message_id", "record_id"],
                "semi",
            )
        )
        return candidate_messages.rows, lookup(
            candidate_messages,
            store(expand_changed_periods(0).distinct()),
            changed_periods.columns,
            "semi",
        )


def stream_session_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recommend the top four hashtags for each author session, based on all of its messages.

    Streams `live_feed` and reads the model tables. A 30-minute gap in event time ends a session. Returns
    each session's `author`, start, end and distinct message count, with `tag, score, rank`; open sessions are
    included.
    """
    job = SessionRecommender(
        resolve_output_folder(spark, out_dir) / "sessions",
        read_serving_model(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "live_feed"))


def stream_tag_adoption(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find recommended hashtags that the author adopted within 24 hours, and the message that first used each.

    Streams `live_feed` and reads the model tables; only a message's first delivery counts. Returns `message_id`,
    the recommended `tag` it did not contain, the first later message to use that tag (`adopted_in`), and `delay_ms`.
    """
    job = AdoptionTracker(
        resolve_output_folder(spark, out_dir) / "adoption",
        read_serving_model(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "live_feed"))


def _keep_latest_revision(*key_columns: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: top_k(df, key_columns, [desc("revision")], 1).drop("rank")


def _deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    return top_k(deliveries, ["message_id"], ["received_at", "record_id"], 1).drop(
        "rank"
    )


def _match_adoptions(offers: DataFrame, uses: DataFrame) -> DataFrame:
    """Match each recommended tag to the author's next use of it, using an as-of join in reverse time order.

    Recommendations sort before uses within the same millisecond, so only strictly later uses can match.
    """

    def explode_tag_events(messages: DataFrame, tags_column: str) -> DataFrame:
        return messages.select(
            "author", explode(tags_column).alias("tag"), "event_ms", "message_id"
        )

    first_uses = (
        explode_tag_events(uses, "used")
        .groupBy("author", "tag", "event_ms")
        .agg(F.min("message_id").alias("message_id"))
    )
    events = (
        explode_tag_events(offers, "offered")
        .withColumn("is_use", lit(False))
        .unionByName(first_uses.withColumn("is_use", lit(True)))
        .withColumn("reversed_ms", -col("event_ms"))
    )
    use_event = when(col("is_use"), struct("event_ms", "message_id"))
    minute_bucket = period_number(col("reversed_ms"), MINUTE_MS)
    matched = with_previous_value(
        events,
        ["author", "tag"],
        minute_bucket,
        ["reversed_ms", "is_use"],
        use_event,
        "next_use",
    )
    delay_ms = col("next_use.event_ms") - col("event_ms")
    return matched.where(~col("is_use") & (delay_ms <= ADOPTION_HORIZON_MS)).select(
        "message_id",
        "tag",
        col("next_use.message_id").alias("adopted_in"),
        delay_ms.alias("delay_ms"),
    )
