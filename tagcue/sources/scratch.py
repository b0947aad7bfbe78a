"""Materialize intermediate tables in the cluster's shared checkpoint folder.

Results that are read more than once are written there as Parquet. This truncates lineage, tolerates executor
loss, and collects size statistics during the write so that join strategies can be based on actual sizes.
"""

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tagcue.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.tagcue.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Application scratch paths keyed by shared folder, and the scratch path of the innermost active scope.
_application_scratch: dict[str, str] = {}
_block_scratch: ContextVar[str | None] = ContextVar("block_scratch", default=None)


@dataclass(frozen=True)
class Stored:
    """A DataFrame that is cheap to reread, with upper bounds on its row count and uncompressed size in bytes."""

    rows: DataFrame
    count: int
    size: float = math.inf
    metrics: dict[str, Any] = field(default_factory=dict)

    @property
    def broadcastable(self) -> bool:
        return self.size <= get_broadcast_limit(self.rows.sparkSession)

    def renamed(self, **column_mapping: str) -> "Stored":
        return replace(self, rows=self.rows.withColumnsRenamed(column_mapping))

    def select(self, *columns: str) -> "Stored":
        return replace(self, rows=self.rows.select(*columns))

    def where(self, condition: Column | str) -> "Stored":
        return replace(self, rows=self.rows.where(condition))

    def part(self, rows: DataFrame) -> "Stored":
        """Wrap a derived subset, materializing and measuring it only if this table is too large to broadcast."""
        return replace(self, rows=rows) if self.broadcastable else store(rows)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in uncompressed bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def store(rows: DataFrame, **metrics: Column) -> Stored:
    """Materialize `rows` in scratch storage, computing the `metrics` aggregates in the same pass."""
    observation = Observation()
    row_size = sum(
        _size(col(f"`{column.name.replace('`', '``')}`"), column.dataType)
        for column in rows.schema
    )
    observed = rows.observe(
        observation,
        F.count("*").alias("_count"),
        F.sum(row_size).alias("_size"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    materialized = (
        (_get_scratch_folder(rows.sparkSession) / uuid.uuid4().hex)
        .write(observed)
        .read(rows.schema)
    )
    observed_metrics = observation.get
    row_count = observed_metrics.pop("_count")
    size_bytes = observed_metrics.pop("_size") or 0
    # limit(0) lets the optimizer prune an empty table from downstream query plans.
    return Stored(
        materialized if row_count else materialized.limit(0),
        row_count,
        size_bytes,
        observed_metrics,
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data stored within this context on exit. Other scratch data is retained until the application ends."""
    with _get_scratch_folder(spark).temporary() as folder, _use_scratch_folder(folder):
        yield


class RollingScratch:
    """Scratch storage for data that is repeatedly replaced, such as the state of an iterative algorithm."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._current: Folder | None = None

    @contextmanager
    def next(self) -> Iterator[None]:
        """Use a new scratch folder within this context and delete the previous one on successful exit."""
        folder = (_get_scratch_folder(self._spark) / uuid.uuid4().hex).create()
        with _use_scratch_folder(folder):
            yield
        previous, self._current = self._current, folder
        if previous:
            previous.discard()


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the folder at `path`, or a new one under the shared checkpoint folder if no path is given."""
    return (
        Folder(spark, str(path))
        if path
        else get_shared_folder(spark) / f"tagcue-output-{uuid.uuid4().hex}"
    )


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint folder shared by all executors.

    It must be configured except in local mode, which falls back to a temporary folder deleted on application exit.
    """
    path = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        return _get_application_folder(Folder(spark, f"file://{tempfile.gettempdir()}"))
    return Folder(spark, path)


@contextmanager
def _use_scratch_folder(folder: Folder) -> Iterator[None]:
    reset_token = _block_scratch.set(folder.path)
    try:
        yield
    finally:
        _block_scratch.reset(reset_token)


def _get_scratch_folder(spark: SparkSession) -> Folder:
    scoped_path = _block_scratch.get()
    return (
        Folder(spark, scoped_path)
        if scoped_path
        else _get_application_folder(get_shared_folder(spark))
    )


def _get_application_folder(parent: Folder) -> Folder:
    if parent.path not in _application_scratch:
        _application_scratch[parent.path] = parent.kept_until_exit(
            "tagcue-scratch"
        ).path
    return Folder(parent.spark, _application_scratch[parent.path])


def _size(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size in bytes: a fixed 8-byte slot plus any variable-length data."""
    fixed_size = lit(8).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        variable_size = octet_length(value)
    elif isinstance(data_type, StructType):
        variable_size = sum(
            _size(value[struct_field.name], struct_field.dataType)
            for struct_field in data_type
        )
    elif isinstance(data_type, ArrayType):
        variable_size = _estimate_elements_size(value, data_type.elementType)
    else:
        return fixed_size
    return fixed_size + coalesce(variable_size, lit(0))


def _estimate_elements_size(values: Column, element_type: DataType) -> Column:
    """Estimate the total bytes of an array's elements. Flat arrays avoid lambdas, which Spark interprets per element."""
    fixed_size = array_size(values).cast("bigint") * 8
    if isinstance(element_type, StringType):
        return fixed_size + octet_length(concat_ws("", values))
    if isinstance(element_type, StructType | ArrayType):
        return aggregate(
            values,
            lit(0).cast("bigint"),
            lambda acc, element: acc + _size(element, element_type),
        )
    return fixed_size
