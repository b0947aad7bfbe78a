"""Two strategies for multiplying many sparse rows by a sparse model: broadcast a small model, shuffle a large one.

Joining a row's tokens to the model's cells yields far more matches than tokens. Both strategies avoid shuffling
individual matches by generating them in the task that aggregates them, which can also rank the results. If only the
top items are needed, a large model's cells are shuffled once per block of rows.
"""

import math
from collections.abc import Callable, Sequence
from contextvars import copy_context
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    explode,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    nth_value,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from tagcue.functions.statistics import round_half_up
from tagcue.kinds import TAG
from tagcue.operators.joins import find_hot_keys, lookup
from tagcue.operators.matrices import for_each_index
from tagcue.operators.products import top_k_dot_products
from tagcue.operators.ranking import ranking_order
from tagcue.session import tasks_for
from tagcue.sources.scratch import Stored, store

# Bounds both the length of a token's posting list and the number of matches per shard for a skewed row.
CELLS_PER_SHARD = 5_000_000

# Rows with more pairs than this are spread across shards instead of being assigned to a block.
LONG_ROW_PAIRS = 100_000

# The depths at which a row's posting list scan may terminate early, and the tolerance for score rounding error.
PREFIX_DEPTHS = (4, 6, 8, 12, 16, 24, 32, 64, 128, 512, 2048, 2**31 - 1)
ROUNDING_TOLERANCE = 2e-6


@dataclass(frozen=True)
class PruningCriteria:
    """Specifies which items the caller needs per row, so that the rest can be pruned. Defaults to no pruning.

    `best` is the number of top-scoring items required. `own_tags` is how many of the row's own tags the caller
    typically excludes first; rows with more are not pruned. Scores are rounded to `decimals`. `bias` names a column
    that is constant across an item's cells and is added once to its score.
    """

    best: int = 0
    own_tags: int = 0
    bias: str | None = None
    decimals: int = 6

    def score(self) -> Column:
        """Return the aggregate expression that scores the matches of one row and item."""
        return round_half_up(
            F.sum("weight") + F.max(self.bias) if self.bias else F.sum("weight"),
            self.decimals,
        )


class BroadcastLayout:
    """Layout for models small enough to broadcast, with integer IDs for items and tokens.

    Potentially long rows are first aggregated into one vector of token IDs each, bounded by the model size regardless
    of how much data was logged. Short rows are shuffled directly.
    """

    def __init__(self, cells: Stored, by: Sequence[str]):
        self.by = list(by)
        self.key = [*by, "kind", "token"]
        token_window = Window.partitionBy(*reversed(self.key))
        indexed = cells.rows.withColumn(
            "cell_id", monotonically_increasing_id()
        ).withColumns(
            {
                "item_id": F.min("cell_id").over(Window.partitionBy("item")),
                "place": row_number().over(
                    token_window.orderBy(*ranking_order("weight", "item"))
                ),
                "token_id": F.min("cell_id").over(token_window),
                "token_cells": F.count("*").over(token_window),
            }
        )
        # The average is an estimate that assumes tokens have the same frequency in the rows as in the cells.
        self.index = store(
            indexed,
            negative_weights=count_if(col("weight") < 0),
            cells_per_pair=avg("token_cells"),
        )

    def sum_up(
        self,
        pairs: DataFrame,
        row: Sequence[str],
        aggs: Sequence[Column],
        criteria: PruningCriteria,
        short_row_pairs: int = 0,
    ) -> DataFrame:
        """Aggregate the matches by `row` and `item`. One of `aggs` must produce the `score` column."""
        known_pairs = pairs.join(broadcast(self._tokens(criteria)), self.key)
        if short_row_pairs:
            num_partitions = tasks_for(
                pairs.sparkSession,
                short_row_pairs * (self.index.metrics["cells_per_pair"] or 0),
            )
            partitioned = (
                known_pairs.select(*row, "kind", "token_id", "bar")
                .repartition(num_partitions, *row)
                .distinct()
            )
            tokens = partitioned.withColumn(
                "bar",
                _score_threshold(
                    criteria, lambda agg: agg.over(Window.partitionBy(*row))
                ),
            )
        else:
            vectors = store(
                _build_row_vectors(known_pairs, row, criteria), matches=F.sum("matches")
            )
            partitioned = vectors.rows.repartition(
                tasks_for(pairs.sparkSession, vectors.metrics["matches"] or 0), *row
            )
            tokens = partitioned.withColumn("token_id", explode("token_ids"))
        matches = tokens.drop("kind").join(
            broadcast(self.index.rows.drop("item", *self.by)), "token_id"
        )
        scores = matches.groupBy(*row, "item_id").agg(*aggs, F.max("bar").alias("bar"))
        if (
            criteria.best
            and not criteria.bias
            and not self.index.metrics["negative_weights"]
        ):
            scores = scores.where(col("score") >= col("bar"))
        return self._named(scores)

    def sum_up_contenders(
        self, pairs: DataFrame, row: Sequence[str], count: int
    ) -> DataFrame:
        """Compute the `score` of at least the top `count` items per row. Requires non-negative weights.

        The prefixes of a row's posting lists provide its candidates and their score bounds (Turtle and Flood 1995).
        Only candidates that can still reach the top `count` are looked up in the remaining postings.
        """
        cells = self.index.rows
        tokens = broadcast(self._token_bounds(count))
        prefixes = store(
            _compute_prefix_depths(pairs.join(tokens, self.key), row),
            matches=F.sum("matches"),
        )
        partitioned = prefixes.rows.repartition(
            tasks_for(pairs.sparkSession, prefixes.metrics["matches"] or 0), *row
        )
        row_tokens = partitioned.withColumn("token_id", explode("token_ids")).join(
            tokens.drop("bar", *self.key), "token_id"
        )
        row_tokens = row_tokens.withColumn("rest", col("rests")[col("step")])
        positions = row_tokens.withColumn(
            "place", explode(sequence(lit(1), least("depth", "token_cells")))
        )
        prefix_matches = positions.join(
            broadcast(cells["token_id", "place", "item_id", "weight"]),
            ["token_id", "place"],
        )
        upper_bound = (
            F.sum(col("weight") - col("rest")) + F.max("slack") + ROUNDING_TOLERANCE
        )
        candidates = prefix_matches.groupBy(*row, "item_id").agg(
            F.sum("weight").alias("least"),
            upper_bound.alias("most"),
            F.max("bar").alias("bar"),
        )
        by_lower_bound = Window.partitionBy(*row).orderBy(desc("least"))
        threshold = nth_value("least", count).over(
            by_lower_bound.rowsBetween(Window.unboundedPreceding, 0)
        )
        ranked = candidates.where("most >= bar").withColumn("to_reach", threshold)
        top_candidates = ranked.where("to_reach IS NULL OR most >= to_reach").select(
            *row, "item_id", "least"
        )

        probes = top_candidates.join(
            row_tokens.where("token_cells > depth").hint("merge"), list(row), "left"
        )
        postings = broadcast(cells["token_id", "item_id", "place", "weight"])
        remaining_score = F.sum(
            when(col("place") > col("depth"), col("weight")).otherwise(0.0)
        )
        grouped = probes.join(postings, ["token_id", "item_id"], "left").groupBy(
            *row, "item_id"
        )
        return self._named(
            grouped.agg(round_half_up(F.max("least") + remaining_score).alias("score"))
        )

    def _named(self, scores: DataFrame) -> DataFrame:
        names = self.index.rows.where(col("cell_id") == col("item_id")).select(
            "item_id", "item"
        )
        return scores.join(broadcast(names), "item_id")

    def _token_bounds(self, count: int) -> DataFrame:
        """Return each token's `count`-th highest weight (`bar`) and the first weight after each prefix depth (`rests`)."""

        def weight_at(rank: int) -> Column:
            return F.max(when(col("place") == rank, col("weight")).otherwise(0.0))

        suffix_bounds = array(*(weight_at(depth + 1) for depth in PREFIX_DEPTHS))
        by_token = self.index.rows.groupBy(*self.key, "token_id", "token_cells")
        return store(
            by_token.agg(weight_at(count).alias("bar"), suffix_bounds.alias("rests"))
        ).rows

    def _tokens(self, criteria: PruningCriteria) -> DataFrame:
        """Return each token's `token_id`, cell count (`token_cells`) and score threshold (`bar`).

        The top n items of any token score at least its n-th highest weight, so the row's top n items must too.
        """
        rank = col("place")
        depth = criteria.best + criteria.own_tags
        nth_or_last = self.index.rows.where(
            rank == least(lit(max(depth, 1)), "token_cells")
        )
        threshold = when(
            rank == depth, round_half_up(col("weight"), criteria.decimals)
        ).otherwise(0.0)
        return nth_or_last.select(
            *self.key, "token_id", "token_cells", threshold.alias("bar")
        )


class ShardedLayout:
    """Layout for models of any size, sharded by item, with one posting list per token and shard.

    The posting lists for a row's tokens are sent to one task. Skewed rows are split across tasks by shard.
    """

    def __init__(self, cells: Stored, by: Sequence[str]):
        self.key = [*by, "kind", "token"]
        self.cells = cells
        self._context = copy_context()

    @cached_property
    def lists(self) -> Stored:
        """The posting lists, built lazily in the same scratch space as the cells so that they outlive a micro-batch."""
        num_shards = max(1, math.ceil(self.cells.count / CELLS_PER_SHARD))
        shard = pmod(xxhash64("item"), lit(num_shards)).alias("shard")
        cell = struct(
            *(name for name in self.cells.rows.columns if name not in self.key)
        )
        postings = self.cells.rows.groupBy(*reversed(self.key), shard).agg(
            collect_list(cell).alias("cells")
        )
        # This estimate assumes tokens have the same frequency in the rows as in the cells.
        matches_per_pair = (
            num_shards * F.sum(size("cells") ** 2) / max(self.cells.count, 1)
        )
        return self._context.run(store, postings, matches_per_pair=matches_per_pair)

    def sum_up(
        self,
        pairs: DataFrame,
        row: Sequence[str],
        aggs: Sequence[Column],
        criteria: PruningCriteria,
        short_row_pairs: int = 0,
    ) -> DataFrame:
        """Aggregate the matches as in `BroadcastLayout.sum_up`. No items are pruned if `criteria.own_tags` is set."""
        if not criteria.best or criteria.own_tags:
            return self._sum_up_all(pairs, row, aggs)
        stored_pairs = store(pairs)
        keyed = replace(
            stored_pairs, rows=stored_pairs.rows.withColumn("_row", _composite_key(row))
        )
        long_rows = store(
            keyed.rows.groupBy("_row").count().where(col("count") > LONG_ROW_PAIRS)
        )
        top_scores = self._sum_up_best(
            replace(keyed, rows=lookup(keyed, long_rows, ["_row"], "anti")),
            row,
            aggs,
            criteria,
        )
        if not long_rows.count:
            return top_scores
        long_row_scores = self._sum_up_all(
            lookup(keyed, long_rows, ["_row"], "semi").drop("_row"), row, aggs
        )
        return top_scores.unionByName(long_row_scores.drop("lane"))

    def _sum_up_best(
        self,
        pairs: Stored,
        row: Sequence[str],
        aggs: Sequence[Column],
        criteria: PruningCriteria,
    ) -> DataFrame:
        """Find the top items per row, joining them back to their cells only if more than the score is needed."""
        key_parts = [col(name).cast("string") for name in self.key]
        feature = concat(
            *(concat(length(part), lit(":"), part) for part in key_parts)
        ).alias("feature")
        entries = pairs.rows.select(
            col("_row").alias("row"), feature, lit(1.0).alias("value")
        )
        bias = [col(criteria.bias).alias("bias")] if criteria.bias else []
        cells = replace(
            self.cells, rows=self.cells.rows.select(feature, "item", "weight", *bias)
        )
        top_scores = top_k_dot_products(
            replace(pairs, rows=entries), cells, criteria.best, criteria.decimals
        )
        if len(row) == len(aggs) == 1:
            return top_scores.select(col("row").alias(row[0]), "item", "score")
        top_items = top_scores.select(col("row").alias("_winner"), "item").hint("merge")
        probes = (
            pairs.rows.distinct()
            .join(top_items, col("_row").eqNullSafe(col("_winner")))
            .drop("_row", "_winner")
        )
        return (
            lookup(probes, self.cells, [*self.key, "item"])
            .groupBy(*row, "item")
            .agg(*aggs)
        )

    def _sum_up_all(
        self, pairs: DataFrame, row: Sequence[str], aggs: Sequence[Column]
    ) -> DataFrame:
        unique_pairs = store(pairs.distinct())
        estimated_matches = unique_pairs.count * (
            self.lists.metrics["matches_per_pair"] or 0
        )
        salted = replace(
            unique_pairs,
            rows=unique_pairs.rows.join(
                find_hot_keys(unique_pairs, row), list(row), "left"
            ),
        )
        return (
            lookup(salted, self.lists, self.key)
            .withColumn("lane", pmod("shard", "salts"))
            .repartition(tasks_for(pairs.sparkSession, estimated_matches), *row, "lane")
            .select(*row, "lane", "kind", "token", inline("cells"))
            .groupBy(*row, "lane", "item")
            .agg(*aggs)
        )


def _composite_key(names: Sequence[str]) -> Column:
    """Combine the columns into a single key that matches when all of them match."""
    json_options = {
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    }
    return to_json(struct(*names), json_options) if names[1:] else col(names[0])


def _build_row_vectors(
    known_pairs: DataFrame, row: Sequence[str], criteria: PruningCriteria
) -> DataFrame:
    """Return each row's distinct `token_ids`, estimated number of `matches` and score threshold (`bar`)."""
    token_ids = collect_set("token_id")
    matches = size(token_ids) * avg("token_cells")
    return known_pairs.groupBy(*row).agg(
        token_ids.alias("token_ids"),
        matches.alias("matches"),
        _score_threshold(criteria).alias("bar"),
    )


def _compute_prefix_depths(known_pairs: DataFrame, row: Sequence[str]) -> DataFrame:
    """Find each row's smallest `depth` at which the maximum remaining score (`slack`) is below the threshold (`bar`).

    Duplicate pairs inflate `slack`, which only causes a deeper scan.
    """
    row_stats = known_pairs.groupBy(*row).agg(
        collect_set("token_id").alias("token_ids"),
        avg("token_cells").alias("usual_cells"),
        F.max("bar").alias("bar"),
        for_each_index("sum(rests[{i}])", len(PREFIX_DEPTHS)).alias("slacks"),
    )
    depth_index = size(
        F.filter(
            "slacks",
            lambda bound: (bound > 0) & (bound + ROUNDING_TOLERANCE >= col("bar")),
        )
    )
    depth = lit(list(PREFIX_DEPTHS))[col("step")]
    suffix_bound = col("slacks")[col("step")]
    matches = size("token_ids") * least("usual_cells", depth)
    return row_stats.withColumn("step", depth_index).select(
        *row,
        "token_ids",
        "bar",
        "step",
        depth.alias("depth"),
        suffix_bound.alias("slack"),
        matches.alias("matches"),
    )


def _score_threshold(
    criteria: PruningCriteria,
    apply_window: Callable[[Column], Column] = lambda agg: agg,
) -> Column:
    """Return the highest threshold among a row's tokens, or 0 if its tag count exceeds a non-zero `criteria.own_tags`."""
    within_tag_limit = (
        apply_window(count_if(col("kind") == TAG)) <= criteria.own_tags
        if criteria.own_tags
        else lit(True)
    )
    return when(within_tag_limit, apply_window(F.max("bar"))).otherwise(0.0)
