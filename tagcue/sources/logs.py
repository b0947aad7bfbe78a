"""Incremental tables written in numbered batches.

Writes are idempotent: writing a batch ID that already exists is a no-op. This turns the
at-least-once delivery of a restarted job into exactly-once output.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tagcue.sources.folders import Folder

PARTS_PER_COMPACTION = 8

# A lookup in a sorted table reads at least one Parquet page, so keep pages small.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}


def publish_once(
    folder: Folder, batch_id: int, write_batch: Callable[[Folder], object]
) -> Folder:
    """Publish a batch using `write_batch` unless an earlier attempt already did, and return the batch's subfolder."""
    partition_name = f"batch={batch_id}"
    if not (folder / partition_name).exists():
        with folder.publishing(partition_name) as staging:
            write_batch(staging)
    return folder / partition_name


class BatchLog:
    """An append-only Parquet table with one `batch=N` partition per batch."""

    def __init__(self, folder: Folder, schema: str, partition_by: Sequence[str] = ()):
        self.folder = folder.create()
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Append a batch idempotently and return it, read back from storage."""
        rows = rows.select(self.schema.names)
        batch_folder = publish_once(
            self.folder, batch_id, lambda folder: folder.write(rows, self.partition_by)
        )
        return batch_folder.read(self.schema)

    def latest(self) -> int:
        """Return the latest batch ID, or -1 if there is none."""
        return max(self.folder.numbers_of("batch"), default=-1)

    def read(self, before: float = math.inf, after: int = -1) -> DataFrame:
        """Read all batches, or only those with IDs strictly between `after` and `before`."""
        batches = self.folder.read(StructType(list(self.schema)).add("batch", "long"))
        return batches.where((batches.batch > after) & (batches.batch < before)).drop(
            "batch"
        )


class MergedTable:
    """A keyed table that merges batches using `combine`, an aggregation that can be reapplied to its own output.

    Each batch is written as a separate part, with tiered compaction: every 8th batch compacts the previous 7, every
    64th the previous 63, and so on. The part count and write amplification therefore grow only logarithmically.
    Set `sorted_by` to the column used for lookups to enable data skipping.

    Superseded parts written by this instance are deleted once no replay can need them. Those left by earlier
    runs are never read again and are listed by `superseded`.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        sorted_by: str | None = None,
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.combine = combine
        self.sorted_by = sorted_by
        self._written: set[Folder] = set()

    def latest(self) -> int:
        """Return the ID of the latest merged batch, or -1 if there is none."""
        return max(self.folder.numbers_of("batch"), default=-1)

    def merge(self, batch_id: int, rows: DataFrame, combined: bool = False) -> None:
        """Merge a batch into the table. Set `combined` if `rows` already has one row per key."""
        if batch_id <= self.latest():
            return
        for part in self._written.intersection(self.superseded()):
            part.discard()
            self._written.remove(part)
        rows = rows.select(self.schema.names)
        ids_to_compact = [
            part_id
            for part_id in self._current()
            if part_id >= _get_first_batch_id(batch_id)
        ]
        if ids_to_compact or not combined:
            rows = self.combine(rows.unionByName(self._scan(ids_to_compact)))
        if self.sorted_by:
            range_cols = dict.fromkeys([self.sorted_by, *self.schema.names])
            rows = (
                rows.repartitionByRange(*range_cols) if ids_to_compact else rows
            ).sortWithinPartitions(self.sorted_by)
        with self.folder.publishing(f"batch={batch_id}") as staging:
            rows.write.mode("append").options(
                **_SMALL_PAGE_OPTIONS if self.sorted_by else {}
            ).parquet(staging.path)
        self._written.add(self._part(batch_id))

    def read(self) -> DataFrame:
        """Read the table's current merged state."""
        part_ids = self._current()
        return (
            self.combine(self._scan(part_ids)).select(self.schema.names)
            if part_ids[1:]
            else self._scan(part_ids)
        )

    def uncombined(self, before: float = math.inf) -> DataFrame:
        """Read the parts active before batch `before` without combining them, so callers can filter first."""
        return self._scan(self._current(before))

    def superseded(self) -> list[Folder]:
        """Return the parts that have been compacted into later ones."""
        active_ids = self._current()
        return [
            self._part(part_id)
            for part_id in self.folder.numbers_of("batch")
            if part_id not in active_ids
        ]

    def _current(self, before: float = math.inf) -> list[int]:
        active_ids = []
        for part_id in reversed(self.folder.numbers_of("batch")):
            if part_id < before:
                active_ids.append(part_id)
                before = _get_first_batch_id(part_id)
        return active_ids

    def _part(self, part_id: int) -> Folder:
        return self.folder / f"batch={part_id}"

    def _scan(self, part_ids: Sequence[int]) -> DataFrame:
        rows = self.folder.spark.read.schema(self.schema).parquet(
            *(self._part(part_id).path for part_id in part_ids)
        )
        return rows if part_ids else rows.limit(0)


def _get_first_batch_id(part: int) -> int:
    """Return the ID of the first batch covered by a part."""
    num_batches = 1
    while (part + 1) % (num_batches * PARTS_PER_COMPACTION) == 0:
        num_batches *= PARTS_PER_COMPACTION
    return part + 1 - num_batches
