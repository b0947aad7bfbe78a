"""Cross-occurrence analysis: find items and tokens that co-occur more or less often than expected by chance.

Items are the tokens of one primary kind, normally tags. With A the row-by-item matrix and B the
row-by-token matrix of any kind, the counts are the sparse product A'B. Rows without an item are excluded.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tagcue.functions.statistics import (
    LLR_SIGNIFICANCE_THRESHOLD,
    attracts,
    log_likelihood_ratio,
)
from tagcue.kinds import MODEL_KINDS, PLACEHOLDER, TAG, WORD
from tagcue.operators.baskets import Baskets, is_other_token
from tagcue.operators.downsampling import (
    MAX_INTERACTIONS,
    SEED,
    is_in_downsample,
    with_token_pair_counts,
)
from tagcue.operators.joins import lookup
from tagcue.operators.ranking import ranking_order, top_k
from tagcue.session import tasks_for
from tagcue.sources.scratch import Stored, store

# Default number of tokens that a model keeps per item and kind.
MAX_INDICATORS = 100

# After downsampling, one task counts all cells of an item: up to the limit squared. Above this, disable downsampling.
MAX_INTERACTIONS_LIMIT = 5000


@dataclass(frozen=True)
class TrainingSettings:
    """Training input and model size settings. `max_interactions=None` disables downsampling."""

    primary: str = TAG
    kinds: Sequence[str] = MODEL_KINDS
    max_indicators: int = MAX_INDICATORS
    max_interactions: int | None = MAX_INTERACTIONS
    seed: int = SEED
    attracting_only: bool = False
    drop_placeholders: bool = False
    drop_words: Sequence[str] = ()

    def __post_init__(self):
        if (
            self.max_interactions is not None
            and not 0 < self.max_interactions <= MAX_INTERACTIONS_LIMIT
        ):
            raise ValueError(
                f"max_interactions must be from 1 to {MAX_INTERACTIONS_LIMIT}, or None to keep all pairs"
            )


class Interactions:
    """`*by, row_id, kind, token` pairs, prepared for counting item co-occurrences with `kinds` per `by` group."""

    def __init__(
        self,
        pairs: DataFrame,
        kinds: Sequence[str],
        primary: str = TAG,
        by: Sequence[str] = (),
    ):
        self.kinds = list(kinds)
        self.primary = primary
        self.by = list(by)
        self.baskets = Baskets(pairs, kinds, primary, by)

    @classmethod
    def for_training(
        cls, pairs: DataFrame, settings: TrainingSettings, by: Sequence[str] = ()
    ) -> "Interactions":
        """Build interactions for the kinds in `settings`, dropping placeholders and stop words as configured."""
        is_placeholder = (col("token") == PLACEHOLDER) & settings.drop_placeholders
        is_stop_word = (col("kind") == WORD) & col("token").isin(
            list(settings.drop_words)
        )
        return cls(
            pairs.where(~is_placeholder & ~is_stop_word),
            settings.kinds,
            settings.primary,
            by,
        )

    @cached_property
    def tokens(self) -> Stored:
        """Return `*by, kind, token, token_rows` for every token, counting only rows that have an item."""
        tokens = self.baskets.pairs().rows.groupBy(*self.by, "kind", "token")
        return store(tokens.agg(count_if("has_item").alias("token_rows")))

    def with_total_rows(self, df: DataFrame) -> DataFrame:
        """Add `total_rows`, the number of rows with an item in the same `by` group."""
        if not self.by:
            return df.withColumn(
                "total_rows", lit(self.baskets.rows_with_items).cast("bigint")
            )
        totals = (
            self.baskets.rows()
            .groupBy(self.by)
            .agg(count_if("has_item").alias("total_rows"))
        )
        return lookup(df, self.tokens.part(totals), self.by)

    def cell_counts(self, without: Stored | None = None) -> DataFrame:
        """Return co-occurrence counts as `*by, kind, item, token, together`, excluding the tokens in `without`."""
        cells = self.baskets.matches(self.kinds, without).groupBy(
            *self.by, "kind", "item", "token"
        )
        return cells.agg(count("*").alias("together"))

    def associations(self, without: Stored | None = None) -> DataFrame:
        """Return `cell_counts` with `item_rows, token_rows, total_rows, llr, attracts` added."""
        return score_cells(
            self.with_total_rows(self.cell_counts(without)),
            self.tokens,
            self.primary,
            self.by,
        )

    def pairs_to_cut(self, limit: int) -> DataFrame:
        """Return pairs from rows with an item, plus the counts `is_in_downsample` needs for limits >= `limit`."""
        pairs = (
            self.baskets.pairs()
            .where("has_item")
            .select(*self.by, "row_id", "kind", "token", "row_pairs")
        )
        return with_token_pair_counts(pairs, self.tokens, self.by, above=limit)

    def associations_after_cut(self, limit: int, seed: int = SEED) -> DataFrame:
        """Compute `associations` on the downsampled pairs. `total_rows` is unaffected by downsampling.

        Downsampling removes row, token and item skew. Counts can therefore be carried on the pairs without a
        join, and each item's row of A'B can be counted, scored and ranked in one task without shuffling cells.
        """
        pairs = self.pairs_to_cut(limit)
        token_window = Window.partitionBy("token", "kind", *self.by)
        sampled = pairs.where(is_in_downsample(limit, seed)).withColumn(
            "token_rows", count("*").over(token_window)
        )
        item = struct(col("token").alias("item"), col("token_rows").alias("item_rows"))
        token = struct("kind", "token", "token_rows")
        baskets = sampled.groupBy("row_id", *self.by).agg(
            collect_list(when(col("kind") == self.primary, item)).alias("items"),
            collect_list(when(col("kind").isin(self.kinds), token)).alias("tokens"),
        )
        cells = (
            baskets.select(*self.by, inline("items"), "tokens")
            .repartition(
                tasks_for(baskets.sparkSession, self.baskets.matches_within_baskets),
                "item",
                *self.by,
            )
            .select(*self.by, "item", "item_rows", inline("tokens"))
            .where(is_other_token(self.primary))
            .groupBy(*self.by, "kind", "item", "token", "item_rows", "token_rows")
            .agg(count("*").alias("together"))
        )
        return _with_statistics(self.with_total_rows(cells))

    def indicators(self, settings: TrainingSettings) -> DataFrame:
        """Build one model per group as `*by, kind, item, token, weight, rank`, using the LLR as the weight."""
        limit = settings.max_interactions
        associations = (
            self.associations()
            if limit is None
            else self.associations_after_cut(limit, settings.seed)
        )
        if settings.attracting_only:
            associations = associations.where("attracts")
        top_indicators = select_top_indicators(
            associations, settings.max_indicators, self.by
        )
        return top_indicators.select(
            *self.by, "kind", "item", "token", col("llr").alias("weight"), "rank"
        )


def train_indicators(
    pairs: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `Interactions.indicators` from `*by, row_id, kind, token` pairs, which may contain duplicates."""
    return Interactions.for_training(pairs, settings, by).indicators(settings)


def score_cells(
    cells: DataFrame, tokens: Stored, primary: str = TAG, by: Sequence[str] = ()
) -> DataFrame:
    """Add `item_rows, token_rows, llr, attracts` to cells that have `together` and `total_rows`."""
    items = tokens.rows.where(col("kind") == primary).select(
        *by, col("token").alias("item"), col("token_rows").alias("item_rows")
    )
    # Most tokens occur once. Excluding them keeps the lookup table broadcastable on larger inputs.
    repeated = tokens.part(tokens.rows.where(col("token_rows") > 1))
    with_counts = lookup(
        lookup(cells, tokens.part(items), [*by, "item"]),
        repeated,
        [*by, "kind", "token"],
        "left",
    )
    return _with_statistics(with_counts.fillna(1, ["token_rows"]))


def select_top_indicators(
    associations: DataFrame, limit: int = MAX_INDICATORS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `limit` tokens by positive `llr` for each item and kind, with their `rank`."""
    return top_k(
        associations, ["item", "kind", *by], ranking_order("llr", "token"), limit
    ).where(col("llr") > 0)


def filter_significant(associations: DataFrame) -> DataFrame:
    """Keep only statistically significant positive associations."""
    return associations.where(
        col("attracts") & (col("llr") >= LLR_SIGNIFICANCE_THRESHOLD)
    )


def _with_statistics(cells: DataFrame) -> DataFrame:
    count_cols = ("together", "item_rows", "token_rows", "total_rows")
    return cells.withColumns(
        {"llr": log_likelihood_ratio(*count_cols), "attracts": attracts(*count_cols)}
    )
