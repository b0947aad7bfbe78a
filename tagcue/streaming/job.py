"""Base classes for streaming jobs with an output folder, checkpointing and idempotent micro-batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagcue.sources.folders import Folder
from tagcue.sources.scratch import short_lived_scratch


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output in one folder and resumes from them on restart."""

    def __init__(self, folder: Folder):
        self.folder = folder

    @abstractmethod
    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Build the query from the input stream to its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output produced so far."""

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every `interval` (e.g. '10 seconds'); if unset, process available data and stop."""
        writer = self.writer(records).option(
            "checkpointLocation", (self.folder / "checkpoint").path
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return writer.trigger(**trigger).start()

    def catch_up(self, records: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the cumulative output."""
        self.start(records).awaitTermination()
        return self.result()


class MicroBatchJob(StreamJob):
    """A job that uses `foreachBatch` to run batch-only operations, such as ranking and merging."""

    def prepare(self, records: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before `foreachBatch`."""
        return records

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Write the output of one prepared micro-batch. Must be idempotent, as a failed batch is replayed."""

    def refresh(self) -> None:
        """Refresh long-lived state before each micro-batch. Scratch data from `absorb` lasts for one batch only."""

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return self.prepare(records).writeStream.foreachBatch(self._run_batch)

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.refresh()
        with short_lived_scratch(self.folder.spark):
            self.absorb(batch, batch_id)


class TwoPhaseJob(MicroBatchJob):
    """A job whose second phase needs the entire backlog, for example to process records in arrival order.

    Pending files may contain out-of-order rows. `absorb` persists them in bounded batches, and `settle` runs once
    the whole backlog is ingested. A continuously running job then calls `settle` after each subsequent batch.
    """

    _caught_up = False

    @abstractmethod
    def settle(self) -> None:
        """Update the output to reflect all ingested batches. Must be safe to call again with no new data."""

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Like `StreamJob.start`, but block until both phases have processed the backlog."""
        self._caught_up = False
        backlog_query = super().start(records)
        backlog_query.awaitTermination()
        self._caught_up = True
        self._settle_if_caught_up()
        return super().start(records, interval) if interval else backlog_query

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        super()._run_batch(batch, batch_id)
        self._settle_if_caught_up()

    def _settle_if_caught_up(self) -> None:
        if self._caught_up:
            with short_lived_scratch(self.folder.spark):
                self.settle()
