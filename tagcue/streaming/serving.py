"""Serving jobs that recommend hashtags for live messages using a model loaded once at startup."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    format_string,
    lit,
    lower,
    sort_array,
    struct,
    transform,
    when,
)

from tagcue.functions.text import has_any_term, serving_line
from tagcue.kinds import ALL_KINDS, LOCATION, MODEL_KINDS, WORD
from tagcue.operators.joins import lookup
from tagcue.operators.model_layouts import PruningCriteria
from tagcue.operators.pairs import explode_tokens, live_tokens
from tagcue.operators.scoring import (
    TAGS_PER_MESSAGE,
    TYPICAL_EXISTING_TAGS,
    Scorer,
    select_top_items,
    with_used_flags,
)
from tagcue.plans.archive import DEFAULT_KEYWORD
from tagcue.sources.feed import live_messages, parse_feed
from tagcue.sources.folders import Folder, VersionedFolder
from tagcue.sources.logs import BatchLog, publish_once
from tagcue.sources.models import Model, read_serving_model
from tagcue.sources.scratch import Stored, resolve_output_folder, store
from tagcue.sources.tables import stream_table
from tagcue.streaming.job import MicroBatchJob

# The dashed line above and below each report.
REPORT_SEPARATOR = "-" * 57

# Estimated number of tokens per message. Only used to size tasks.
TYPICAL_TOKEN_COUNT = 15


@dataclass(frozen=True)
class ServingSettings:
    """Configuration for scoring messages.

    `kind_weights` maps each token kind to use to its weight multiplier. `as_in_training` normalises live text the
    same way as the collector, avoiding the mismatches reported by the `tokenizer_mismatch` job. If `track` is
    non-empty, only messages containing one of its terms are served.
    """

    count: int = TAGS_PER_MESSAGE
    kind_weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(MODEL_KINDS, 1.0)
    )
    skip_used_tags: bool = False
    as_in_training: bool = False
    track: Sequence[str] = ()

    def tracked(self, records: DataFrame) -> DataFrame:
        """Filter parsed records by the tracked terms, if any are configured."""
        return (
            records.where(has_any_term("text", self.track)) if self.track else records
        )


class MessageScorer:
    """Scores parsed feed messages against a model, in streaming or batch mode."""

    def __init__(self, model: Model, settings: ServingSettings = ServingSettings()):
        kind_weight = coalesce(
            *(
                when(F.col("kind") == kind, x)
                for kind, x in settings.kind_weights.items()
            )
        )
        indicators = model.of_kinds(list(settings.kind_weights)).withColumn(
            "weight", F.col("weight") * kind_weight
        )
        self.scorer = Scorer(
            with_used_flags(indicators) if settings.skip_used_tags else indicators
        )
        self.settings = settings

    def tokens(self) -> dict[str, Column]:
        """Return the column expressions that tokenise a parsed message, keyed by kind."""
        kinds = ALL_KINDS if LOCATION in self.settings.kind_weights else MODEL_KINDS
        return live_tokens(kinds, self.settings.as_in_training)

    def recommend(
        self, messages: DataFrame, record_count: int = 0, **extra_aggs: Column
    ) -> DataFrame:
        """Return `record_id, tag, score, *extra_aggs, rank`, where `extra_aggs` aggregate a tag's matching cells.

        Pass `record_count`, if known, to score the messages in a single shuffle.
        """
        pairs = explode_tokens(
            self.settings.tracked(messages), "record_id", self.tokens()
        )
        return self.rank(pairs, record_count, **extra_aggs)

    def rank(
        self, pairs: DataFrame, record_count: int = 0, **extra_aggs: Column
    ) -> DataFrame:
        """Like `recommend`, but takes the pairs of already tokenised messages."""
        top_k = self.settings.count
        estimated_pairs = TYPICAL_TOKEN_COUNT * record_count
        if self.settings.skip_used_tags:
            criteria = PruningCriteria(best=top_k, own_tags=TYPICAL_EXISTING_TAGS)
            scores = self.scorer.scores(
                pairs, criteria, estimated_pairs, used=bool_or("used"), **extra_aggs
            )
            scores = scores.where(~F.col("used")).drop("used")
        else:
            scores = self.scorer.scores(
                pairs, PruningCriteria(best=top_k), estimated_pairs, **extra_aggs
            )
        return select_top_items(scores, top_k).withColumnsRenamed(
            {"row_id": "record_id", "item": "tag"}
        )


class Recommender(MicroBatchJob):
    """Appends each message's top tags to the `recommendations` table. Non-message records are skipped."""

    schema = "record_id bigint, tag string, score double, rank bigint"

    def __init__(
        self,
        folder: Folder,
        model: Model,
        settings: ServingSettings = ServingSettings(),
    ):
        super().__init__(folder)
        self.scorer = MessageScorer(model, settings)
        self.recommendations = BatchLog(folder / "recommendations", self.schema)

    def recommend(self, batch: DataFrame, **extra_aggs: Column) -> DataFrame:
        return self.scorer.recommend(live_messages(batch), batch.count(), **extra_aggs)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.recommendations.append(batch_id, self.recommend(batch))

    def result(self) -> DataFrame:
        return self.recommendations.read()


class PlaceRecommender(Recommender):
    """A `Recommender` that adds the message's location as a fourth signal and reports its score contribution."""

    schema = (
        "record_id bigint, tag string, score double, place_score double, rank bigint"
    )

    def __init__(self, folder: Folder, model: Model):
        super().__init__(
            folder, model, ServingSettings(kind_weights=dict.fromkeys(ALL_KINDS, 1.0))
        )

    def recommend(self, batch: DataFrame) -> DataFrame:
        place_weight = when(F.col("kind") == LOCATION, F.col("weight")).otherwise(0.0)
        return super().recommend(batch, place_score=F.sum(place_weight))


class ReportWriter(MicroBatchJob):
    """Writes one human-readable report per record to the `text` folder, and its fields to the `reports` table."""

    def __init__(
        self,
        folder: Folder,
        model: Model,
        settings: ServingSettings = ServingSettings(),
    ):
        super().__init__(folder)
        self.scorer = MessageScorer(model, settings)
        self.words = store(
            model.dictionary.where(F.col("kind") == WORD).select("token")
        )
        self.reports = BatchLog(
            folder / "reports",
            "record_id bigint, words string, known_words string, used_tags string, recommended string, "
            "report string",
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        records = self.scorer.settings.tracked(parse_feed(batch))
        is_message = F.col("text").isNotNull()
        fields = {
            "payload": F.col("payload"),
            "words": serving_line("text"),
            "used_tags": coalesce(
                array_join(transform("hashtags", lower), ", ", ""), lit("")
            ),
            **self.scorer.tokens(),
        }
        tokenised = records.select(
            "record_id",
            *(when(is_message, col).alias(name) for name, col in fields.items())
        )
        reports = self.reports.append(batch_id, self._describe(store(tokenised)))
        writer = reports.select("report").write.mode("append")
        publish_once(
            self.folder / "text", batch_id, lambda target: writer.text(target.path)
        )

    def _describe(self, records: Stored) -> DataFrame:
        """Build the report and its fields for each tokenised record. Non-message records get an empty report."""
        is_message = F.col("words").isNotNull()
        words = records.rows.select("record_id", explode(WORD).alias("token"))
        known_words = lookup(
            Stored(words, TYPICAL_TOKEN_COUNT * records.count),
            self.words,
            ["token"],
            "semi",
        )
        pairs = explode_tokens(
            records.rows,
            "record_id",
            {kind: F.col(kind) for kind in self.scorer.tokens()},
        )
        top_tags = self.scorer.rank(pairs, records.count).withColumn(
            "entry", struct("rank", "tag", "score")
        )
        aggregated = (
            known_words.unionByName(top_tags, allowMissingColumns=True)
            .groupBy("record_id")
            .agg(
                sort_array(collect_set("token")).alias("known"),
                sort_array(collect_list("entry")).alias("best"),
            )
        )
        joined = records.rows.join(aggregated, "record_id", "left")
        fields = {
            "known_words": concat_ws(" ", "known"),
            "recommended": concat_ws(" ", "best.tag"),
        }
        report = concat_ws(
            "\n",
            lit(REPORT_SEPARATOR),
            concat(lit("payload: "), "payload"),
            concat(lit("words: "), "words"),
            concat(lit("known words: "), "known_words"),
            concat(lit("hashtags used: "), "used_tags"),
            lit("hashtags recommended:"),
            transform(
                "best",
                lambda entry: format_string("(%s : %.6f)", entry.tag, entry.score),
            ),
            lit(REPORT_SEPARATOR),
        )
        enriched = joined.withColumns(
            {name: when(is_message, col) for name, col in fields.items()}
        )
        return enriched.withColumn("report", when(is_message, report).otherwise(""))

    def result(self) -> DataFrame:
        return self.reports.read()


def resolve_run_folder(base: Folder, name: str, fresh: bool = False) -> Folder:
    """Return a serving job's current run folder, starting a new run if `fresh` is set or none exists."""
    runs = VersionedFolder(base / name)
    if fresh or not runs.numbers():
        with runs.publishing():
            pass
    return runs.current()


def stream_recommend_tags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every live message against the stored model and recommend its top four hashtags.

    Streams `live_feed` and reads the model tables. Non-message records are skipped, and redelivered messages are
    scored again. Returns `record_id, tag, score, rank`.
    """
    job = Recommender(
        resolve_run_folder(resolve_output_folder(spark, out_dir), "serving"),
        read_serving_model(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "live_feed"))


def stream_recommend_tracked(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keyword: str = DEFAULT_KEYWORD,
) -> DataFrame:
    """Recommend four hashtags for each live message that matches the model's training keyword.

    Like `stream_recommend_tags`, but limited to messages that contain every word of `keyword`.
    """
    folder = resolve_run_folder(
        resolve_output_folder(spark, out_dir), "serving_tracked"
    )
    job = Recommender(
        folder, read_serving_model(spark, data_dir), ServingSettings(track=[keyword])
    )
    return job.catch_up(stream_table(spark, data_dir, "live_feed"))


def recommend_with_place(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recommend four hashtags per live message from its words, tags, mentions and location.

    Like `stream_recommend_tags`, with the location matrix added. `place_score` is its contribution to each score.
    """
    folder = resolve_run_folder(
        resolve_output_folder(spark, out_dir), "serving_with_place"
    )
    job = PlaceRecommender(folder, read_serving_model(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "live_feed"))


def stream_message_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, fresh: bool = False
) -> DataFrame:
    """Write a text report per live record: its words, known words, used tags and recommended tags.

    Streams `live_feed` and reads the model tables. `fresh` starts a new run that replaces earlier reports. Returns
    each record's `report` and its fields; non-message records get an empty report.
    """
    job = ReportWriter(
        resolve_run_folder(resolve_output_folder(spark, out_dir), "reports", fresh),
        read_serving_model(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "live_feed"))
