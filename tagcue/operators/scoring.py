"""Scoring: a row's score for an item is the sum of that item's indicator weights over the row's tokens.

The row key consists of all pair columns except `kind` and `token`. Duplicate pairs count once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tagcue.functions.statistics import round_half_up
from tagcue.kinds import TAG
from tagcue.operators.model_layouts import (
    BroadcastLayout,
    ShardedLayout,
    PruningCriteria,
)
from tagcue.operators.ranking import ranking_order, top_k
from tagcue.sources.scratch import store

# Default number of tags to recommend for a message and for a free-text query.
TAGS_PER_MESSAGE = 4
TAGS_PER_QUERY = 10

# Few messages have more tags than this. Those that do are scored the same, only with less pruning.
TYPICAL_EXISTING_TAGS = 4


class Scorer:
    """Prepares indicators (`*by, kind, item, token, weight`) once and scores batches of rows against them.

    The `by` columns identify one of several models. Input rows must have the same columns to select their model.
    """

    def __init__(self, indicators: DataFrame, by: Sequence[str] = ()):
        self.key = [*by, "kind", "token"]
        self.cells = store(indicators)
        self._layout = (BroadcastLayout if self.cells.broadcastable else ShardedLayout)(
            self.cells, by
        )

    def scores(
        self,
        pairs: DataFrame,
        criteria: PruningCriteria = PruningCriteria(),
        short_row_pairs: int = 0,
        **extra_aggs: Column
    ) -> DataFrame:
        """Return each row's exact `score` for at least the items meeting `criteria`, plus `extra_aggs` over their cells.

        If each row comes from one record, pass the approximate pair count as `short_row_pairs` to avoid a shuffle.
        """
        row_keys = get_row_key_columns(pairs)
        aggs = [
            criteria.score().alias("score"),
            *(expr.alias(name) for name, expr in extra_aggs.items()),
        ]
        return self._layout.sum_up(
            pairs, row_keys, aggs, criteria, short_row_pairs
        ).select(*row_keys, "item", "score", *extra_aggs)

    def recommend(
        self, pairs: DataFrame, count: int = TAGS_PER_MESSAGE, **extra_aggs: Column
    ) -> DataFrame:
        """Score each row and return its top `count` items, as ranked by `select_top_items`."""
        return select_top_items(
            self.scores(pairs, PruningCriteria(best=count), **extra_aggs),
            count,
            get_row_key_columns(pairs),
        )

    def recommend_from_heads(
        self, pairs: DataFrame, count: int = TAGS_PER_MESSAGE
    ) -> DataFrame:
        """Return the same rows as `recommend` using fewer matches. Faster when tokens map to very many items."""
        row_keys = get_row_key_columns(pairs)
        if (
            isinstance(self._layout, ShardedLayout)
            or self._layout.index.metrics["negative_weights"]
        ):
            return self.recommend(pairs, count)
        return select_top_items(
            self._layout.sum_up_contenders(pairs, row_keys, count).select(
                *row_keys, "item", "score"
            ),
            count,
            row_keys,
        )


def get_row_key_columns(pairs: DataFrame) -> list[str]:
    """Return the columns that identify which row a pair belongs to."""
    return [name for name in pairs.columns if name not in ("kind", "token")]


def sum_weights(condition: Column | None = None) -> Column:
    """Return an aggregate for the rounded sum of match weights, optionally filtered by `condition`."""
    return round_half_up(
        F.sum(
            "weight"
            if condition is None
            else when(condition, col("weight")).otherwise(0.0)
        )
    )


def select_top_items(
    scores: DataFrame, count: int = TAGS_PER_MESSAGE, row: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return each row's top `count` items with a positive `score`, along with their `rank`."""
    return top_k(scores, row, ranking_order("score", "item"), count).where(
        col("score") > 0
    )


def with_used_flags(indicators: DataFrame) -> DataFrame:
    """Add a zero-weight cell from each tag to itself, flagged as `used`.

    Aggregating with `bool_or("used")` then shows whether a row already has the tag, without an extra join.
    """
    tags = indicators.select("item").distinct()
    self_cells = tags.withColumns(
        {"kind": lit(TAG), "token": col("item"), "weight": lit(0.0), "used": lit(True)}
    )
    return indicators.withColumn("used", lit(False)).unionByName(self_cells)
