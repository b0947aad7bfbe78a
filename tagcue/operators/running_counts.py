"""Co-occurrence counts that are updated incrementally with each batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tagcue.functions.text import id_order
from tagcue.kinds import TAG
from tagcue.operators.baskets import is_other_token, with_row_salt
from tagcue.operators.joins import filter_by_keys, tiled_join
from tagcue.sources.folders import Folder
from tagcue.sources.logs import MergedTable
from tagcue.sources.scratch import Stored, store

_PAIR_KEYS = ["id_order", "row_id", "kind", "token"]
_CELL_KEYS = ["kind", "item", "token"]
_ITEM_COLUMN_RENAMES = {
    "changed": "item_changed",
    "token": "item",
    "first_seen": "item_seen",
    "before": "item_before",
}


class SeenPairs:
    """A table of distinct `row_id, kind, token` pairs and their `first_seen` times, sorted by row.

    Each batch reads existing pairs only for the row IDs it contains.
    """

    def __init__(self, folder: Folder, row_type: str, time_type: str):
        schema = f"id_order bigint, row_id {row_type}, kind string, token string, first_seen {time_type}"
        self.table = MergedTable(
            folder, schema, _deduplicate_pairs, sorted_by="id_order"
        )

    def add(self, batch_id: int, pairs: DataFrame) -> DataFrame:
        """Upsert a batch and return all pairs for its rows, with the previous time (`before`) and a `changed` flag."""
        return _explode_pairs(self.add_by_row(batch_id, pairs).rows)

    def add_by_row(self, batch_id: int, pairs: DataFrame) -> Stored:
        """Like `add`, but return one `pairs` array per row and salt (`part`). The salt is null unless the row is long."""
        incoming = store(pairs.select("row_id", "kind", "token", "first_seen")).rows
        all_pairs = incoming.withColumn("before", when(lit(False), col("first_seen")))
        if batch_id:
            keys = incoming.select(id_order("row_id").alias("id_order"), "row_id")
            existing = store(
                filter_by_keys(self.table.uncombined(before=batch_id), keys).drop(
                    "id_order"
                )
            ).rows
            all_pairs = all_pairs.unionByName(
                existing.withColumn("before", col("first_seen"))
            )
        # Repartition once so both aggregations share a single shuffle.
        grouped = (
            with_row_salt(all_pairs, ["row_id"])
            .repartition("row_id", "part")
            .groupBy("row_id", "part", "kind", "token")
        )
        deduplicated = grouped.agg(
            F.min("first_seen").alias("first_seen"), F.min("before").alias("before")
        )
        changed = (~col("first_seen").eqNullSafe(col("before"))).alias("changed")
        pair_array = collect_list(
            struct("kind", "token", "first_seen", "before", changed)
        ).alias("pairs")
        pairs_by_row = store(
            deduplicated.groupBy("row_id", "part").agg(pair_array), parts=count("part")
        )
        self.table.merge(
            batch_id, _explode_pairs(pairs_by_row.rows).where("changed"), combined=True
        )
        return pairs_by_row


class RunningCounts:
    """Counts of rows containing both a tag and a token, grouped by the later of their two first-seen days.

    A row's pairs may span batches, contain duplicates and arrive out of order. Only pairs that are new, or have
    an earlier date than the stored one, are matched against the other pairs in their row.
    """

    def __init__(self, folder: Folder, kinds: Sequence[str], row_type: str):
        self.kinds = kinds
        self.pairs = SeenPairs(folder / "pairs", row_type, "date")
        schema = "kind string, item string, token string, day date, together bigint"
        self.cells = MergedTable(folder / "cells", schema, _sum_and_sort_cells)

    def add(self, batch_id: int, pairs: DataFrame) -> DataFrame:
        """Update the counts with a batch of `row_id, kind, token, day` and return the previously unseen pairs."""
        pairs_by_row = self.pairs.add_by_row(
            batch_id, pairs.withColumnRenamed("day", "first_seen")
        )
        self.cells.merge(batch_id, self._increments(pairs_by_row))
        return _explode_pairs(pairs_by_row.rows).where(isnull("before"))

    def read(self) -> DataFrame:
        """Return `kind, item, token, together`, with the first and last day on which each count increased."""
        grouped = _sum_cells(self.cells.uncombined().repartition(*_CELL_KEYS)).groupBy(
            _CELL_KEYS
        )
        return grouped.agg(F.sum("together"), F.min("day"), F.max("day")).toDF(
            *_CELL_KEYS, "together", "first_day", "last_day"
        )

    def _increments(self, pairs_by_row: Stored) -> DataFrame:
        """Compute count deltas for tag-token matches where either side changed, retracting any previous count."""
        matches = _match_within_arrays(
            pairs_by_row.rows.where(isnull("part") & isnotnull("row_id"))
        )
        if pairs_by_row.metrics["parts"]:
            salted_matches = _match_by_join(
                _explode_pairs(pairs_by_row.rows.where(isnotnull("part")))
            )
            matches = matches.union(salted_matches.select(matches.columns))
        increment = struct(
            greatest("first_seen", "item_seen").alias("day"), lit(1).alias("together")
        )
        retraction = struct(
            greatest("before", "item_before").alias("day"), lit(-1).alias("together")
        )
        deltas = when(
            isnull("before") | isnull("item_before"), array(increment)
        ).otherwise(array(increment, retraction))
        return matches.where(
            col("kind").isin(*self.kinds) & is_other_token(TAG)
        ).select(*_CELL_KEYS, inline(deltas))


def _explode_pairs(pairs_by_row: DataFrame) -> DataFrame:
    return pairs_by_row.select(
        id_order("row_id").alias("id_order"), "row_id", inline("pairs")
    )


def _match_within_arrays(pairs_by_row: DataFrame) -> DataFrame:
    """Return tag-token matches where either side changed. Each row must be a single array, which avoids a join."""
    tags = pairs_by_row.select(
        explode(F.filter("pairs", lambda pair: pair.kind == TAG)).alias("tag"), "pairs"
    )
    item_cols = (
        col("tag")[name].alias(new_name)
        for name, new_name in _ITEM_COLUMN_RENAMES.items()
    )
    return tags.select(*item_cols, inline("pairs")).where("changed OR item_changed")


def _match_by_join(pairs: DataFrame) -> DataFrame:
    """Return tag-token matches where either side changed, using a join to support rows of any length."""
    items = (
        pairs.where(col("kind") == TAG)
        .select("row_id", *_ITEM_COLUMN_RENAMES)
        .withColumnsRenamed(_ITEM_COLUMN_RENAMES)
    )
    flags_to_match = when(col("changed"), lit([True, False])).otherwise(lit([True]))
    return tiled_join(
        items,
        pairs.withColumn("item_changed", explode(flags_to_match)),
        ["row_id", "item_changed"],
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(_PAIR_KEYS).agg(F.min("first_seen").alias("first_seen"))


def _sum_cells(cells: DataFrame) -> DataFrame:
    return (
        cells.groupBy(*_CELL_KEYS, "day")
        .agg(F.sum("together").alias("together"))
        .where(col("together") != 0)
    )


def _sum_and_sort_cells(cells: DataFrame) -> DataFrame:
    """Sum cells and sort within partitions, which improves compression on disk and in downstream shuffles."""
    return _sum_cells(cells).sortWithinPartitions("token", "kind", "item", "day")
