"""Sparse binary matrices, packed by row.

One shuffle deduplicates each row's tokens and collects them into a basket. Row sizes and item-token
combinations can then be computed without a join. Oversized rows, such as a bot's when rows are authors,
are salted by token hash into several baskets, so no task ever holds an unbounded row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tagcue.kinds import TAG
from tagcue.operators.joins import lookup, tiled_join
from tagcue.sources.scratch import Stored, store

# Rows with more pairs than this, including duplicates, are split across baskets.
BASKET_PAIRS = 4096


class Baskets:
    """Deduplicated `*by, row_id, kind, token` pairs of the given kinds. Tokens of the `primary` kind are items.

    The input is scanned twice: once to count pairs per row and detect oversized rows, and once to pack them.
    The per-row minimum of each column in `least` is carried through to all derived outputs.
    """

    def __init__(
        self,
        pairs: DataFrame,
        kinds: Sequence[str],
        primary: str = TAG,
        by: Sequence[str] = (),
        least: Sequence[str] = (),
    ):
        self.least = list(least)
        self.primary = primary
        self.kinds = list(dict.fromkeys([primary, *kinds]))
        self.key = [*by, "row_id"]
        packed = self._pack(
            pairs.select(*self.key, *least, "kind", "token").where(
                col("kind").isin(self.kinds)
            )
        )
        self.pair_count = packed.metrics["pairs"] or 0
        self.matches_within_baskets = packed.metrics["matches"] or 0
        self.rows_with_items = packed.metrics["rows_with_items"]

        sizes = {f"{kind}_pairs": F.size(kind).cast("bigint") for kind in self.kinds}
        self._whole = packed.rows.where(col("part").isNull()).withColumns(sizes)
        self._rows = self._whole.select(*self.key, *least, *sizes)
        self._split = None
        if packed.metrics["parts"]:
            salted = packed.rows.where(col("part").isNotNull())
            sums = (F.sum(size).alias(name) for name, size in sizes.items())
            totals = store(
                salted.groupBy(self.key).agg(*self._minima(), *sums),
                rows_with_items=count_if(self._has_item()),
            )
            self.rows_with_items += totals.metrics["rows_with_items"]
            self._rows = self._rows.union(totals.rows)
            self._split = lookup(salted.drop(*least), totals, self.key)

    def rows(self) -> DataFrame:
        """Return one `*by, row_id, has_item` record per row."""
        return self._rows.select(
            *self.key, *self.least, self._has_item().alias("has_item")
        )

    def pairs(self) -> Stored:
        """Return the distinct pairs with their row's `has_item`, its per-kind count `row_pairs`, and `spells_item`.

        `spells_item` flags tokens with the same text as an item in their row. Identical strings get the same
        salt, so they always share a basket.
        """
        baskets = (
            self._whole if self._split is None else self._whole.unionByName(self._split)
        )
        pairs = self._unpack(
            baskets.withColumn("has_item", self._has_item()),
            self.kinds,
            "has_item",
            self.primary,
        )
        flagged = pairs.withColumn(
            "spells_item", array_contains(self.primary, col("token"))
        )
        return Stored(flagged.drop(self.primary), self.pair_count)

    def matches(self, kinds: Sequence[str], without: Stored | None = None) -> DataFrame:
        """Return `*by, row_id, item, kind, token`, matching each token of `kinds` with every other item in its row.

        Pairs whose `kind, token` appears in `without` are filtered out before the fan-out.
        """

        def extract_pairs(baskets: DataFrame, *keep: str) -> DataFrame:
            pairs = self._unpack(baskets, kinds, *keep).drop("row_pairs")
            return (
                lookup(
                    Stored(pairs, self.pair_count), without, ["kind", "token"], "anti"
                )
                if without
                else pairs
            )

        item = explode(self.primary).alias("item")
        matches = (
            extract_pairs(self._whole, self.primary)
            .select("*", item)
            .drop(self.primary)
        )
        if self._split is not None:
            items = self._split.select(*self.key, item)
            matches = matches.unionByName(
                tiled_join(items, extract_pairs(self._split), self.key)
            )
        return matches.where(is_other_token(self.primary))

    def _pack(self, pairs: DataFrame) -> Stored:
        """Collect one token array per kind for each row and salt `part`, which is null for unsplit rows."""
        token_sets = [
            collect_set(when(col("kind") == kind, col("token"))).alias(kind)
            for kind in self.kinds
        ]
        size = sum(map(F.size, self.kinds)).cast("bigint")
        baskets = with_row_salt(pairs, self.key).groupBy(*reversed(self.key), "part")
        return store(
            baskets.agg(*self._minima(), *token_sets),
            pairs=F.sum(size),
            matches=F.sum(size * F.size(self.primary)),
            parts=count("part"),
            rows_with_items=count_if(col("part").isNull() & (F.size(self.primary) > 0)),
        )

    def _unpack(
        self, baskets: DataFrame, kinds: Sequence[str], *keep: str
    ) -> DataFrame:
        kind_structs = [
            struct(
                lit(kind).alias("kind"),
                col(kind).alias("tokens"),
                col(f"{kind}_pairs").alias("row_pairs"),
            )
            for kind in kinds
        ]
        row_cols = [*self.key, *self.least, *keep]
        by_kind = baskets.select(*row_cols, inline(array(*kind_structs)))
        return by_kind.select(
            *row_cols, "kind", explode("tokens").alias("token"), "row_pairs"
        )

    def _minima(self) -> list[Column]:
        return [F.min(name).alias(name) for name in self.least]

    def _has_item(self) -> Column:
        return col(f"{self.primary}_pairs") > 0


def with_row_salt(pairs: DataFrame, row: Sequence[str]) -> DataFrame:
    """Add `part`, a token-hash salt for oversized rows and null otherwise. Scans `pairs` twice."""
    salt_counts = pairs.groupBy(*row).agg(
        ceil(count("*") / BASKET_PAIRS).alias("parts")
    )
    oversized = store(salt_counts.where(col("parts") > 1))
    return (
        lookup(pairs, oversized, row, "left")
        .withColumn("part", pmod(xxhash64("token"), "parts"))
        .drop("parts")
    )


def is_other_token(primary: str) -> Column:
    """Check that `kind, token` is not the `item` itself. A word and a tag with the same text are distinct tokens."""
    return (col("kind") != primary) | (col("item") != col("token"))
