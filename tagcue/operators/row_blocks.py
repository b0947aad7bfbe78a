"""A row-partitioned sparse matrix that stays cached across the passes of an iterative algorithm.

The matrix is partitioned into blocks of whole rows once. Each pass transfers only the column vectors, at most once
per block. Row vectors are never shuffled.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    desc,
    inline,
    struct,
)
from pyspark.sql.types import StructType

from tagcue.operators.joins import lookup
from tagcue.session import choose_block_count
from tagcue.sources.scratch import Stored, get_broadcast_limit, store
from tagcue.tasks import assign_block, dictionary_encode, prepare_session

RESULTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Block:
    """COO entries that index into `rows` and `columns`. Dense matrices such as `vectors` have one row per dimension."""

    rows: pa.Array
    columns: pa.ChunkedArray
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    vectors: np.ndarray

    def times(self) -> np.ndarray:
        """Multiply the block by `vectors`, giving a weighted sum of column vectors for each row."""
        return np.array(
            [
                np.bincount(self.row, self.value * component[self.column])
                for component in self.vectors
            ]
        )

    def transposed_times(self, row_vectors: np.ndarray) -> pa.Table:
        """Multiply the transposed block by `row_vectors`, returning `column, vector` for each column."""
        sums = np.column_stack(
            [
                np.bincount(self.column, self.value * component[self.row])
                for component in row_vectors
            ]
        )
        offsets = np.arange(0, sums.size + 1, len(row_vectors), dtype=np.int32)
        return pa.table(
            {
                "column": self.columns,
                "vector": pa.ListArray.from_arrays(offsets, sums.ravel()),
            }
        )


@dataclass(frozen=True)
class RowBlocks:
    """Entries grouped into `lists` by block and column. Vectors are broadcast for `common` columns, shuffled for `rare`."""

    count: int
    lists: DataFrame
    common: Stored
    rare: Stored

    def entries(self) -> DataFrame:
        """Return the matrix entries as `column, row, value`."""
        return self.lists.select("column", inline(arrays_zip("row", "value")))

    def apply(
        self, vectors: DataFrame, func: Callable[[Block], pa.Table], schema: StructType
    ) -> DataFrame:
        """Apply `func` to each block. `vectors` must contain `column, vector` for every matrix column."""

        def process_block(entry_lists: pa.Table, *shuffled: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                func(_build_block(entry_lists, *shuffled)).to_batches(RESULTS_PER_BATCH)
            )

        common_vectors = (
            lookup(vectors, self.common, ["column"], "semi")
            if self.rare.count
            else vectors
        )
        blocks = _group_by_block(
            self.lists.join(broadcast(common_vectors), "column", "left")
        )
        if not self.rare.count:
            return blocks.applyInArrow(lambda table: process_block(table), schema)
        rare_vectors = self.rare.rows.join(
            vectors.hint("merge"), "column"
        ).repartitionById(self.count, "block")
        return blocks.cogroup(_group_by_block(rare_vectors)).applyInArrow(
            lambda left, right: process_block(left, right), schema
        )


def aggregate_over_row(aggregate: Column) -> Column:
    """Aggregate over each entry's matrix row. Adds no shuffle when used in the `value` argument of `row_blocks`."""
    return aggregate.over(Window.partitionBy("row", "block"))


@contextmanager
def row_blocks(
    entries: Stored, value: Column, width: int, entries_per_block: int
) -> Iterator[RowBlocks]:
    """Cache `row, column` entries and their `value` in blocks, for multiplication with vectors of length `width`."""
    spark = entries.rows.sparkSession
    prepare_session(spark)
    num_blocks = choose_block_count(spark, entries.count, entries_per_block)
    partitioned = entries.rows.withColumn(
        "block", assign_block("row", num_blocks)
    ).repartitionById(num_blocks, "block")
    with_values = partitioned.select(
        "block", "column", struct("row", value.alias("value")).alias("entry")
    )
    grouped = with_values.groupBy("column", "block").agg(
        collect_list("entry").alias("entries")
    )
    entry_lists = (
        grouped.select("block", "column", "entries.row", "entries.value")
        .sortWithinPartitions("block")
        .persist()
    )
    try:
        block_columns = store(entry_lists.select("block", "column"))
        fanout = store(block_columns.rows.groupBy("column").count())
        capacity = int(
            get_broadcast_limit(spark)
            / (8 * width + fanout.size / max(fanout.count, 1))
        )
        common = (
            fanout
            if capacity >= fanout.count
            else store(fanout.rows.orderBy(desc("count"), "column").limit(capacity))
        )
        yield RowBlocks(
            num_blocks,
            entry_lists,
            common,
            store(lookup(block_columns, common, ["column"], "anti")),
        )
    finally:
        entry_lists.unpersist()


def _group_by_block(df: DataFrame) -> GroupedData:
    """Group by block, aliasing columns to avoid ambiguity when both sides of a cogroup derive from the same vectors."""
    return df.select(*(col(name).alias(name) for name in df.columns)).groupBy("block")


def _build_block(entry_lists: pa.Table, *shuffled: pa.Table) -> Block:
    vector_tables = [
        table.select(["column", "vector"]).drop_null()
        for table in (entry_lists, *shuffled)
    ]
    keys = pa.chunked_array(
        [chunk for table in vector_tables for chunk in table["column"].chunks]
    )
    flat_vectors = np.concatenate(
        [pc.list_flatten(table["vector"]).to_numpy() for table in vector_tables]
    )
    vectors = flat_vectors.reshape(len(keys), -1)[
        pc.index_in(entry_lists["column"], keys.combine_chunks()).to_numpy()
    ]
    row_ids, row_idx = dictionary_encode(pc.list_flatten(entry_lists["row"]))
    col_idx = np.repeat(
        np.arange(len(entry_lists)), pc.list_value_length(entry_lists["row"]).to_numpy()
    )
    return Block(
        row_ids,
        entry_lists["column"],
        row_idx,
        col_idx,
        pc.list_flatten(entry_lists["value"]).to_numpy(),
        vectors.T.copy(),
    )
