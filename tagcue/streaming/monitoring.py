"""Streaming jobs that monitor the live feed and the serving model."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
)

from tagcue.functions.text import serving_tags, training_tags
from tagcue.functions.utc import HOUR_MS, period_number, utc_hour
from tagcue.kinds import TAG
from tagcue.operators.holdout import (
    mask_tag_weights,
    build_test_cases,
    evaluate_predictions,
)
from tagcue.operators.joins import lookup, build_range_filter
from tagcue.operators.pairs import explode_tokens, live_tokens
from tagcue.operators.ranking import ranking_order, top_k
from tagcue.operators.scoring import Scorer
from tagcue.sources.feed import live_messages, parse_feed
from tagcue.sources.folders import Folder
from tagcue.sources.logs import BatchLog, MergedTable
from tagcue.sources.models import Model, read_serving_model
from tagcue.sources.scratch import resolve_output_folder, store
from tagcue.sources.tables import SCHEMAS, read_table, stream_table
from tagcue.streaming.job import MicroBatchJob, TwoPhaseJob

TOP_TAGS = 10
WINDOW_HOURS = 6
MAX_DELAY_MS = HOUR_MS
ALERT_AUTHORS = 3

_log = logging.getLogger(__name__)


class FeedHealthMonitor(MicroBatchJob):
    """Counts records per hour and category, and copies malformed records to the `quarantine` table."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.quarantine = BatchLog(folder / "quarantine", SCHEMAS["live_feed"])
        self.hours = MergedTable(
            folder / "hours",
            "hour_start timestamp, category string, record_count bigint, max_delay_ms bigint",
            lambda df: df.groupBy("hour_start", "category").agg(
                F.sum("record_count").alias("record_count"),
                F.max("max_delay_ms").alias("max_delay_ms"),
            ),
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        has_text = col("text").isNotNull()
        category = (
            when(col("payload").isNull() | ~col("payload").rlike(r"\S"), "blank")
            .when(~col("well_formed"), "malformed")
            .when(
                has_text & col("hashtags").isNotNull() & col("mentions").isNotNull(),
                "message",
            )
            .when(has_text, "partial")
            .when(col("is_delete"), "delete")
            .when(col("is_limit"), "limit")
            .otherwise("other")
        )
        return parse_feed(records).select(
            "record_id",
            "received_at",
            when(~col("well_formed"), col("payload")).alias("payload"),
            utc_hour("received_at").alias("hour_start"),
            category.alias("category"),
            lit(1).alias("record_count"),
            when(has_text, unix_millis("received_at") - col("event_ms")).alias(
                "max_delay_ms"
            ),
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        records = store(batch).rows
        self.quarantine.append(batch_id, records.where(col("category") == "malformed"))
        self.hours.merge(batch_id, records)

    def result(self) -> DataFrame:
        return self.hours.read()


class TopTagsMonitor(MicroBatchJob):
    """Counts distinct authors per tag in sliding event-time windows, and copies late records to `late`.

    Lateness compares a record's arrival time with its event time, so it is independent of batch boundaries. To
    deduplicate authors per window, a batch reads stored tag uses only for hours that share a window with its own.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.late = BatchLog(folder / "late", SCHEMAS["live_feed"])
        self.uses = MergedTable(
            folder / "uses",
            "hour bigint, tag string, author string",
            lambda df: df.distinct(),
            sorted_by="hour",
        )
        self.audiences = MergedTable(
            folder / "audiences",
            "window_start timestamp, tag string, authors bigint",
            lambda df: df.groupBy("window_start", "tag").agg(
                F.sum("authors").alias("authors")
            ),
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        is_late = unix_micros("received_at") > (col("event_ms") + MAX_DELAY_MS) * 1000
        return live_messages(records, "event_ms", "author").select(
            when(is_late, struct(records.columns)).alias("late"),
            period_number(col("event_ms"), HOUR_MS).alias("hour"),
            serving_tags("hashtags").alias("tags"),
            "author",
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        records = store(batch).rows
        self.late.append(batch_id, records.where(isnotnull("late")).select("late.*"))
        uses = records.where(isnull("late")).select(
            "hour", explode("tags").alias("tag"), "author"
        )
        self.uses.merge(batch_id, uses)
        prior_uses = self.uses.uncombined(before=batch_id).where(
            build_range_filter(uses, "hour", "hour", "hour", WINDOW_HOURS - 1)
        )
        new_authors = _explode_windows(uses).join(
            _explode_windows(prior_uses), ["window_start", "tag", "author"], "anti"
        )
        self.audiences.merge(batch_id, new_authors.withColumn("authors", lit(1)))

    def result(self) -> DataFrame:
        return top_k(
            self.audiences.read(),
            ["window_start"],
            ranking_order("authors", "tag"),
            TOP_TAGS,
        )


class HitRateMonitor(MicroBatchJob):
    """Holds out each tagged message's hashtags and counts per hour how often the model recommends one of them."""

    _COUNTS = ("cases", "answered", "hits")

    def __init__(self, folder: Folder, model: Model):
        super().__init__(folder)
        self.scorer = Scorer(mask_tag_weights(model.indicators))
        self.hours = MergedTable(
            folder / "hours",
            "hour_start timestamp, cases bigint, answered bigint, hits bigint",
            lambda df: df.groupBy("hour_start").agg(
                *(F.sum(name).alias(name) for name in self._COUNTS)
            ),
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return build_test_cases(live_messages(records)).withColumn(
            "hour_start", utc_hour("received_at")
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        cases = store(batch).rows
        pairs = explode_tokens(cases, "record_id", live_tokens(), ["hour_start"])
        hit_counts = evaluate_predictions(self.scorer, pairs, ["hour_start"])
        case_counts = cases.groupBy("hour_start").agg(count("*").alias("cases"))
        self.hours.merge(
            batch_id,
            case_counts.join(hit_counts, "hour_start", "left").fillna(0),
            combined=True,
        )

    def result(self) -> DataFrame:
        return self.hours.read().withColumn("hit_rate", col("hits") / col("cases"))


class UnknownTagMonitor(TwoPhaseJob):
    """Raises one alert for each out-of-vocabulary tag once three distinct authors have used it.

    Only the three earliest authors of a tag are retained. Alerts are append-only: if a late-arriving file changes
    an alert's timestamps, the updated values are written to the `corrections` table.
    """

    def __init__(self, folder: Folder, dictionary: DataFrame):
        super().__init__(folder)
        self.known = store(
            dictionary.where(col("kind") == TAG).select(col("token").alias("tag"))
        )
        self.pioneers = MergedTable(
            folder / "pioneers",
            "tag string, author string, used_at timestamp",
            _get_earliest_authors,
        )
        self.alerts, self.corrections = (
            BatchLog(
                folder / name, "tag string, first_seen_at timestamp, alert_at timestamp"
            )
            for name in ("alerts", "corrections")
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        uses = live_messages(batch, "author").select(
            explode(training_tags("hashtags")).alias("tag"),
            "author",
            col("received_at").alias("used_at"),
        )
        self.pioneers.merge(
            batch_id,
            lookup(_get_earliest_authors(uses), self.known, ["tag"], "anti"),
            combined=True,
        )

    def settle(self) -> None:
        batch_id = self.pioneers.latest()
        if batch_id == self.corrections.latest():
            return
        prior_alerts = self.alerts.read(before=batch_id)
        updates = store(
            _build_alerts(self.pioneers.read()).subtract(
                prior_alerts.union(self.corrections.read())
            )
        ).rows
        self.alerts.append(batch_id, updates.join(prior_alerts, "tag", "anti"))
        if correction_count := self.corrections.append(
            batch_id, updates.join(prior_alerts, "tag", "semi")
        ).count():
            _log.warning(
                "late records changed the times of %d alerts; see %s",
                correction_count,
                self.corrections.folder.path,
            )

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_feed_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report hourly counts of messages, notices, blank records and malformed records, along with arrival delay.

    Streams `live_feed`. A 'partial' message is missing its hashtag or mention list. Returns `record_count` per UTC
    arrival hour and `category`, plus `max_delay_ms` from event time to arrival for messages.
    """
    job = FeedHealthMonitor(resolve_output_folder(spark, out_dir) / "feed_health")
    return job.catch_up(stream_table(spark, data_dir, "live_feed"))


def stream_top_tags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the top ten hashtags by distinct author count in six-hour windows, as a fallback recommendation.

    Streams `live_feed`. Windows slide by one hour, and records more than an hour late are excluded and stored
    separately. Returns `window_start, tag, authors, rank`, including windows that are still open.
    """
    job = TopTagsMonitor(resolve_output_folder(spark, out_dir) / "top_tags")
    return job.catch_up(stream_table(spark, data_dir, "live_feed"))


def stream_hit_rate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the stored model's hourly hit rate against the hashtags that authors actually used.

    Streams `live_feed` and reads the model tables. For each UTC arrival hour, returns the number of tagged messages
    (`cases`), the number with a recommendation (`answered`), the top-four `hits`, and the `hit_rate`.
    """
    job = HitRateMonitor(
        resolve_output_folder(spark, out_dir) / "hit_rate",
        read_serving_model(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "live_feed"))


def stream_unknown_tags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Raise one alert for each trending hashtag that is missing from the stored model's dictionary.

    Streams `live_feed` and reads `model_dictionary`. Returns each such `tag` with the arrival times of its earliest
    use by its first author (`first_seen_at`) and by its third (`alert_at`).
    """
    dictionary = read_table(spark, data_dir, "model_dictionary")
    job = UnknownTagMonitor(
        resolve_output_folder(spark, out_dir) / "unknown_tags", dictionary
    )
    return job.catch_up(stream_table(spark, data_dir, "live_feed"))


def _explode_windows(uses: DataFrame) -> DataFrame:
    """Expand tag uses into their sliding windows and return distinct `window_start, tag, author` rows."""
    windows = uses.withColumn(
        "hour", explode(sequence(col("hour") - (WINDOW_HOURS - 1), "hour"))
    )
    return windows.select(
        timestamp_millis(col("hour") * HOUR_MS).alias("window_start"), "tag", "author"
    ).distinct()


def _get_earliest_authors(uses: DataFrame) -> DataFrame:
    first_uses = uses.groupBy("tag", "author").agg(F.min("used_at").alias("used_at"))
    return top_k(first_uses, ["tag"], ["used_at", "author"], ALERT_AUTHORS).drop("rank")


def _build_alerts(earliest_authors: DataFrame) -> DataFrame:
    tag_stats = earliest_authors.groupBy("tag").agg(
        F.min("used_at").alias("first_seen_at"),
        F.max("used_at").alias("alert_at"),
        count("*").alias("authors"),
    )
    return tag_stats.where(col("authors") == ALERT_AUTHORS).drop("authors")
