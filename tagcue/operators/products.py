"""Top-k entries per row of the product of two large sparse matrices.

Rows are partitioned into blocks, and each block receives a feature's cells once, however many of its rows use it.
The matches, which are far larger than either matrix, are generated, summed and ranked in memory within each task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct
from pyspark.sql.types import StructType

from tagcue.session import choose_block_count
from tagcue.sources.scratch import Stored
from tagcue.tasks import assign_block, dictionary_encode, prepare_session

# A task holds one block of entries, one slice of the cells, and one chunk of their matches in memory.
ENTRIES_PER_BLOCK = 2_000_000
CELLS_PER_SLICE = 2_000_000
MATCHES_AT_ONCE = 100_000


def top_k_dot_products(
    entries: Stored, cells: Stored, k: int, decimals: int = 6
) -> DataFrame:
    """Return `row, item, score, shared` for the top `k` items per row, ranked by rounded score and then by name.

    `entries` has columns `row, feature, value` and duplicates count once; the caller must bound the row length.
    `cells` has columns `feature, item, weight` and an optional per-item `bias`, which is added once. Only items that
    share a feature with a row are ranked, and `shared` counts those features.
    """
    spark = entries.rows.sparkSession
    prepare_session(spark)
    num_blocks = choose_block_count(spark, entries.count, ENTRIES_PER_BLOCK)
    block_entries = entries.rows.select(
        assign_block("row", num_blocks).alias("block"), "row", "feature", "value"
    )
    item_slice = assign_block(
        "item", max(1, math.ceil(cells.count / CELLS_PER_SLICE))
    ).alias("slice")
    fields = [name for name in ("item", "weight", "bias") if name in cells.rows.columns]
    postings = cells.rows.groupBy("feature", item_slice).agg(
        sort_array(collect_list(struct(*fields))).alias("cell")
    )
    postings = postings.select(
        "feature", "slice", *(col("cell")[name].alias(name) for name in fields)
    )
    block_postings = (
        block_entries.select("block", "feature")
        .distinct()
        .join(postings.hint("merge"), "feature")
    )
    combined = block_entries.withColumn("slice", lit(-1)).unionByName(
        block_postings, allowMissingColumns=True
    )
    ordered = combined.repartitionById(num_blocks, "block").sortWithinPartitions(
        "slice"
    )
    schema = (
        StructType()
        .add("row", block_entries.schema["row"].dataType)
        .add("item", cells.rows.schema["item"].dataType)
    )
    return ordered.mapInArrow(
        _TopKSearch(k, decimals).in_block,
        schema.add("score", "double").add("shared", "long"),
    )


class _Sums(NamedTuple):
    """Scores for dictionary-encoded rows and items."""

    row: np.ndarray
    item: np.ndarray
    score: np.ndarray
    shared: np.ndarray

    def take(self, indices: np.ndarray) -> "_Sums":
        return _Sums(*(column[indices] for column in self))

    def best(self, k: int) -> "_Sums":
        order = np.lexsort((self.item, -self.score, self.row))
        sorted_rows = self.row[order]
        in_top_k = np.ones(len(order), bool)
        in_top_k[k:] = sorted_rows[k:] != sorted_rows[:-k]
        return self.take(order[in_top_k])


@dataclass(frozen=True)
class _TopKSearch:
    count: int
    decimals: int

    def in_block(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the top items for each row in a block.

        The entries must arrive first. Each subsequent slice holds all cells of its items, so its scores are final.
        """
        tables = _slice_batches(batches)
        entries = next(tables, None)
        if entries is None:
            return
        (rows, row_ids), (features, feature_ids) = dictionary_encode(
            entries["row"]
        ), dictionary_encode(entries["feature"])
        unique_idx = np.unique(
            row_ids * len(features) + feature_ids, return_index=True
        )[1]
        entries = row_ids, feature_ids, _ = (
            row_ids[unique_idx],
            feature_ids[unique_idx],
            entries["value"].to_numpy()[unique_idx],
        )
        top_scores = None
        top_items = []
        thresholds = np.full(len(rows), -np.inf)
        for postings in tables:
            slice_items = pc.list_flatten(postings["item"])
            items, item_ids = dictionary_encode(
                pa.chunked_array([*slice_items.chunks, *top_items])
            )
            candidates = (
                [top_scores._replace(item=item_ids[len(slice_items) :])]
                if top_items
                else []
            )
            candidates += [
                self._contenders(sums, thresholds)
                for sums in self._sums(*entries, features, postings, item_ids)
            ]
            top_scores = _Sums(*map(np.concatenate, zip(*candidates))).best(self.count)
            top_items = [items.take(top_scores.item)]
            starts, sizes = _find_runs(top_scores.row)
            kth_idx = starts[sizes == self.count] + self.count - 1
            thresholds[top_scores.row[kth_idx]] = top_scores.score[kth_idx]
        if top_items:
            result = pa.table(
                [
                    rows.take(top_scores.row),
                    *top_items,
                    top_scores.score,
                    top_scores.shared,
                ],
                names=_Sums._fields,
            )
            yield from result.to_batches(MATCHES_AT_ONCE)

    def _sums(
        self,
        row_ids: np.ndarray,
        feature_ids: np.ndarray,
        values: np.ndarray,
        features: pa.Array,
        postings: pa.Table,
        item_ids: np.ndarray,
    ) -> Iterator[_Sums]:
        """Score the entries against one slice, a chunk of rows at a time. The entries must be sorted by row."""
        fields = {"weight", "bias"}.intersection(postings.column_names)
        cells = {name: pc.list_flatten(postings[name]).to_numpy() for name in fields}
        lengths = pc.list_value_length(postings["item"]).to_numpy()
        extents = np.zeros((2, len(features)), np.int64)
        extents[:, pc.index_in(postings["feature"], features).to_numpy()] = (
            np.cumsum(lengths),
            lengths,
        )
        matched_idx = np.flatnonzero(extents[1][feature_ids])
        row_starts, _ = _find_runs(row_ids[matched_idx])
        match_counts = np.add.reduceat(extents[1][feature_ids[matched_idx]], row_starts)
        chunk_starts, _ = _find_runs(
            (np.cumsum(match_counts) - match_counts) // MATCHES_AT_ONCE
        )
        scale = 10.0**self.decimals
        for chunk in np.split(matched_idx, row_starts[chunk_starts[1:]]):
            ends, sizes = extents[:, feature_ids[chunk]]
            cell_idx = np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(
                sizes.sum()
            )
            match_rows = np.repeat(row_ids[chunk], sizes)
            group_keys = match_rows * len(item_ids) + item_ids[cell_idx]
            order = np.argsort(group_keys, kind="stable")
            starts, shared_counts = _find_runs(group_keys[order])
            scores = np.add.reduceat(
                (np.repeat(values[chunk], sizes) * cells["weight"][cell_idx])[order],
                starts,
            )
            first_cell_idx = cell_idx[order[starts]]
            if "bias" in cells:
                scores += cells["bias"][first_cell_idx]
            yield _Sums(
                match_rows[starts],
                item_ids[first_cell_idx],
                np.floor(scores * scale + 0.5) / scale,
                shared_counts,
            )

    def _contenders(self, sums: _Sums, thresholds: np.ndarray) -> _Sums:
        """Select the top candidates for each row.

        A row's scores are split into `count` segments. Scores below the smallest segment maximum are pruned before sorting.
        """
        starts, sizes = _find_runs(sums.row)
        segment_starts = (
            starts[:, None] + sizes[:, None] * np.arange(self.count) // self.count
        )
        segment_maxima = np.maximum.reduceat(
            sums.score, segment_starts.ravel()
        ).reshape(segment_starts.shape)
        cutoffs = np.maximum(segment_maxima.min(axis=1), thresholds[sums.row[starts]])
        return sums.take(np.flatnonzero(sums.score >= np.repeat(cutoffs, sizes))).best(
            self.count
        )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    def split_by_slice() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            slice_ids = batch["slice"].to_numpy()
            for start, end in pairwise([*_find_runs(slice_ids)[0], len(slice_ids)]):
                yield slice_ids[start], batch.slice(start, end - start)

    for _, group in groupby(split_by_slice(), itemgetter(0)):
        yield pa.Table.from_batches([sub_batch for _, sub_batch in group])


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], np.diff(boundaries)
