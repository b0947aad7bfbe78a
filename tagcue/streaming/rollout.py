"""Model rollout strategies: one-off deployment, hot reload on publish, and daily retraining."""

import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tagcue.functions.text import placeholder_if_empty
from tagcue.functions.utc import utc_day
from tagcue.kinds import MODEL_KINDS, TAG
from tagcue.operators.cooccurrence import train_indicators
from tagcue.operators.pairs import explode_tokens, live_tokens
from tagcue.operators.scoring import Scorer
from tagcue.plans.collection import collect
from tagcue.plans.training import train
from tagcue.sources.feed import live_messages
from tagcue.sources.folders import Folder
from tagcue.sources.logs import BatchLog, publish_once
from tagcue.sources.models import DailyModelStore, ModelStore
from tagcue.sources.pair_files import pair_file_versions
from tagcue.sources.scratch import (
    RollingScratch,
    resolve_output_folder,
    short_lived_scratch,
    store,
)
from tagcue.sources.tables import read_table, stream_table
from tagcue.streaming.job import TwoPhaseJob
from tagcue.streaming.serving import (
    MessageScorer,
    Recommender,
    ServingSettings,
    resolve_run_folder,
)

_log = logging.getLogger(__name__)


class ReloadingRecommender(Recommender):
    """A `Recommender` that checks for a newly published model before each micro-batch."""

    schema = (
        "record_id bigint, tag string, score double, rank bigint, model_version bigint"
    )

    def __init__(
        self,
        folder: Folder,
        models: ModelStore,
        settings: ServingSettings = ServingSettings(),
    ):
        self.models = models
        self.version = models.versions.current_number()
        self._loaded = RollingScratch(folder.spark)
        with self._loaded.next():
            super().__init__(folder, models.load(self.version), settings)

    def refresh(self) -> None:
        current_version = self.models.versions.current_number()
        if current_version != self.version:
            with self._loaded.next():
                self.scorer = MessageScorer(
                    self.models.load(current_version), self.scorer.settings
                )
            self.version = current_version

    def recommend(self, batch: DataFrame) -> DataFrame:
        return (
            super()
            .recommend(batch)
            .withColumn("model_version", lit(self.version).cast("bigint"))
        )


class DailyRecommender(TwoPhaseJob):
    """Scores each message with a model trained on the previous UTC day, processing days in order.

    Once a message from a later day is ingested, a day is closed and its model is published as a separate version.
    Records that arrive after that are still scored, but are excluded from training and logged to the `late` table.
    """

    _RECOMMENDATIONS = (
        "record_id bigint, tag string, model_day date, score double, rank bigint"
    )

    def __init__(self, folder: Folder):
        super().__init__(folder)
        token_fields = ", ".join(f"{kind} array<string>" for kind in MODEL_KINDS)
        self.messages = BatchLog(
            folder / "messages", f"record_id bigint, {token_fields}, day date", ["day"]
        )
        self.models = DailyModelStore(
            folder / "models",
            "day date, kind string, item string, token string, weight double",
        )
        self.served = (folder / "recommendations").create()

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        tokenised = live_messages(batch).withColumns(
            {"day": utc_day("received_at"), **live_tokens()}
        )
        self.messages.append(batch_id, tokenised)

    def settle(self) -> None:
        days = sorted(
            set(
                map(
                    datetime.date.fromisoformat,
                    self.messages.folder.values_of("batch=*/day"),
                )
            )
        )
        trained_days = self.models.days()
        days_to_train = [day for day in days[:-1] if day not in trained_days]
        indicators = store(self._train(days_to_train)).rows if days_to_train else None
        last_served_day = max(self.served.values_of("day"), default="")
        for day in days:
            with short_lived_scratch(self.folder.spark):
                self._serve(
                    day, closed=day in trained_days or day.isoformat() < last_served_day
                )
            if day in days_to_train:
                self.models.publish(indicators.where(col("day") == day), [day])

    def result(self) -> DataFrame:
        return self.served.read(self._RECOMMENDATIONS)

    def late(self) -> DataFrame:
        """Return `record_id, day` for messages that arrived after their day was closed."""
        return (self.folder / "late").create().read("record_id bigint, day date")

    def _train(self, days: list[datetime.date]) -> DataFrame:
        training_data = (
            self.messages.read()
            .where(col("day").isin(days))
            .withColumn(TAG, placeholder_if_empty(col(TAG)))
        )
        return train_indicators(
            _explode_message_pairs(training_data, ["day"]), by=["day"]
        )

    def _serve(self, day: datetime.date, closed: bool) -> None:
        """Score a day's pending messages, using the latest batch ID in its output partition as a high-water mark."""
        partition = f"day={day}"
        last_scored_batch_id = max(
            (self.served / partition).numbers_of("batch"), default=-1
        )
        batch_dirs = (
            path.split("/")[-2]
            for path in self.messages.folder.glob(f"batch=*/{partition}")
        )
        latest_batch_id = max(
            int(batch_dir.removeprefix("batch=")) for batch_dir in batch_dirs
        )
        if latest_batch_id == last_scored_batch_id:
            return
        pending = self.messages.read(after=last_scored_batch_id).where(
            col("day") == day
        )
        if closed:
            late_folder = publish_once(
                self.folder / "late" / partition,
                latest_batch_id,
                lambda dest: dest.write(pending.select("record_id")),
            )
            _log.warning(
                "records landed after %s was closed and are not in its model; see %s",
                day,
                late_folder.path,
            )
        model_day = day - datetime.timedelta(days=1)
        recommendations = Scorer(self.models.load([model_day]).drop("day")).recommend(
            _explode_message_pairs(pending)
        )
        output = recommendations.withColumnsRenamed(
            {"row_id": "record_id", "item": "tag"}
        ).withColumn("model_day", lit(model_day))
        publish_once(
            self.served / partition, latest_batch_id, lambda dest: dest.write(output)
        )


def run_all_stages(pages: DataFrame, feed: DataFrame, base_folder: Folder) -> DataFrame:
    """Run collection, training and serving under one base folder, skipping stages that have already completed."""
    if not pair_file_versions(base_folder).numbers():
        collect(pages, base_folder)
    models = ModelStore(base_folder)
    model = models.load() if models.versions.numbers() else train(base_folder)
    return Recommender(resolve_run_folder(base_folder, "serving"), model).catch_up(feed)


def pages_to_live_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run end to end: collect pairs from search pages, train a model, and score the live feed with it.

    Reads `search_pages` and streams `live_feed`. A rerun resumes from the first incomplete stage. Returns
    `record_id, tag, score, rank`.
    """
    pages = read_table(spark, data_dir, "search_pages")
    feed = stream_table(spark, data_dir, "live_feed")
    return run_all_stages(pages, feed, resolve_output_folder(spark, out_dir))


def stream_daily_model_swap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the live feed with a model that is retrained each midnight on the previous day's messages.

    Streams `live_feed`. A message gets no recommendations if the day before its arrival had no messages. Returns
    `record_id, tag, model_day, score, rank`.
    """
    job = DailyRecommender(resolve_output_folder(spark, out_dir) / "daily_serving")
    return job.catch_up(stream_table(spark, data_dir, "live_feed"))


def _explode_message_pairs(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return explode_tokens(
        messages, "record_id", {kind: col(kind) for kind in MODEL_KINDS}, keep
    )
