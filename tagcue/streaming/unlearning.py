"""Incremental unlearning: remove deleted posts from a model without retraining it from scratch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit

from tagcue.functions.text import id_number
from tagcue.kinds import MODEL_KINDS
from tagcue.operators.baskets import Baskets
from tagcue.operators.cooccurrence import select_top_indicators, score_cells
from tagcue.operators.joins import filter_by_keys
from tagcue.operators.pairs import archive_pairs
from tagcue.operators.ranking import with_ordinals
from tagcue.sources.feed import parse_feed
from tagcue.sources.folders import Folder
from tagcue.sources.logs import BatchLog, MergedTable
from tagcue.sources.models import Model, ModelStore
from tagcue.sources.scratch import resolve_output_folder, short_lived_scratch, store
from tagcue.sources.tables import read_table, stream_table
from tagcue.streaming.job import TwoPhaseJob

_CELL_KEY = ["kind", "item", "token"]
_INDICATOR_SCHEMA = "kind string, item string, token string, together bigint, withdrawn bigint, llr double, rank bigint"


class Unlearner(TwoPhaseJob):
    """Maintains an archive's co-occurrence counts, subtracts deleted posts from them, and republishes the model.

    In `counts`, rows with a null `item` hold per-token post counts, and the row with a null `token` holds the total
    post count. Its batch 0 is the archive, so streaming batch IDs are offset by one.
    """

    def __init__(self, folder: Folder, posts: DataFrame):
        super().__init__(folder)
        self.pairs = MergedTable(
            folder / "pairs",
            "row_id bigint, kind string, token string",
            lambda df: df.distinct(),
            "row_id",
        )
        self.deleted = MergedTable(
            folder / "deleted", "row_id bigint", lambda df: df.distinct(), "row_id"
        )
        self.counts = MergedTable(
            folder / "counts",
            "kind string, item string, token string, together bigint, withdrawn bigint",
            lambda df: df.groupBy(_CELL_KEY).agg(
                *(F.sum(name).alias(name) for name in ("together", "withdrawn"))
            ),
        )
        self.indicators = BatchLog(folder / "indicators", _INDICATOR_SCHEMA)
        self.models = ModelStore(folder)
        if self.counts.latest() < 0:
            with short_lived_scratch(folder.spark):
                archive = Baskets(archive_pairs(posts, "post_id"), MODEL_KINDS)
                tagged_pairs = archive.pairs().rows.where("has_item")
                self.pairs.merge(
                    0, tagged_pairs.repartitionByRange("row_id", "token"), combined=True
                )
                self.counts.merge(
                    0, _compute_count_deltas(archive, together=1, withdrawn=0)
                )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        deletes = store(
            parse_feed(batch)
            .select(id_number(col("deleted_id")).alias("row_id"))
            .dropna()
            .distinct()
        )
        already_deleted = filter_by_keys(
            self.deleted.uncombined(before=batch_id), deletes.rows
        )
        new_deletes = store(deletes.rows.join(already_deleted, "row_id", "anti")).rows
        self.deleted.merge(batch_id, new_deletes, combined=True)
        deleted_posts = Baskets(
            store(filter_by_keys(self.pairs.read(), new_deletes)).rows, MODEL_KINDS
        )
        self.counts.merge(
            batch_id + 1, _compute_count_deltas(deleted_posts, together=-1, withdrawn=1)
        )

    def settle(self) -> None:
        """Rescore all cells and publish the model, since a deletion changes the post count and thus every weight."""
        counts_version = self.counts.latest()
        if counts_version == self.indicators.latest():
            return
        remaining = self.counts.read().where(col("together") > 0)
        marginals = remaining.where(isnull("item")).select(
            "kind", "token", col("together").alias("token_rows")
        )
        tokens = store(marginals, posts=F.max("token_rows")).where(isnotnull("token"))
        cells = remaining.where(isnotnull("item")).withColumn(
            "total_rows", lit(tokens.metrics["posts"])
        )
        indicators = store(
            select_top_indicators(score_cells(cells, tokens)).select(
                self.indicators.schema.names
            )
        ).rows
        weights = indicators.select(*_CELL_KEY, col("llr").alias("weight"))
        self.models.publish(
            Model(weights, with_ordinals(tokens.rows.select("kind", "token")))
        )
        self.indicators.append(counts_version, indicators)

    def result(self) -> DataFrame:
        return self.indicators.read(
            after=self.indicators.latest() - 1
        ).withColumnRenamed("item", "tag")


def stream_unlearn_deleted_posts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Subtract deleted posts from a model's stored counts as delete notices arrive, and publish updated indicators.

    Counts the tagged `posts` once, without downsampling, and streams `live_feed`. Delete notices are deduplicated, so
    each post is subtracted only once. Returns each tag's top 100 indicators as `kind, tag, token`, the counts of
    remaining (`together`) and deleted (`withdrawn`) posts, `llr` and `rank`.
    """
    job = Unlearner(
        resolve_output_folder(spark, out_dir) / "unlearning",
        read_table(spark, data_dir, "posts"),
    )
    return job.catch_up(stream_table(spark, data_dir, "live_feed"))


def _compute_count_deltas(posts: Baskets, **deltas: int) -> DataFrame:
    """Return the count deltas for tagged posts: one row for each of their cells and tokens, and one per post."""
    token_keys = posts.pairs().rows.where("has_item").select("kind", lit(None), "token")
    total_keys = posts.rows().where("has_item").select([lit(None)] * len(_CELL_KEY))
    all_keys = (
        posts.matches(MODEL_KINDS).select(_CELL_KEY).union(token_keys).union(total_keys)
    )
    return all_keys.withColumns({name: lit(delta) for name, delta in deltas.items()})
