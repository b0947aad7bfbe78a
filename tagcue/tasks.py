"""Helpers for running Python code in Spark tasks on Arrow batches with bounded memory."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tagcue.session import get_shuffle_partitions
from tagcue.sources.scratch import get_shared_folder

# Number of rows converted to Python objects at a time. The rest of the batch stays in Arrow's compact format.
ROWS_PER_CHUNK = 256

# The executor and the Python worker each hold several batch-sized off-heap buffers, even when idle.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20


def make_row_udf(
    spark: SparkSession, func: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` once per row.

    `func` must be a module-level function or a model's bound method. It is broadcast with that model, so a worker
    loads it once for all its tasks. The caller must ensure that the model is small enough to broadcast.
    """
    prepare_session(spark)
    broadcast_func = spark.sparkContext.broadcast(func)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for start in range(0, len(columns[0]), ROWS_PER_CHUNK):
            values = (
                column.slice(start, ROWS_PER_CHUNK).to_pylist() for column in columns
            )
            results.append(
                pa.array(list(map(broadcast_func.value, *values)), arrow_type)
            )
        return pa.concat_arrays(results)

    # Marked nondeterministic only to stop the optimiser from duplicating the call in a filter on its result.
    return arrow_udf(process_batch, spark_type).asNondeterministic()


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition, as tuples, through a function that yields batches as dictionaries of columns."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(_iter_tuples(batches)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_blocks(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Group rows into blocks by `keys`, sort each block by its columns, and apply `func` to produce result rows.

    The caller must bound the block size. Many blocks share one Arrow batch, so millions of small blocks are cheap.
    """
    get_key = itemgetter(*map(df.columns.index, keys))
    output_columns = DataType.fromDDL(schema).names

    def process_partition(partition: Iterator[tuple]) -> Iterator[dict]:
        results = (
            result
            for _, block in groupby(partition, get_key)
            for result in func(list(block))
        )
        for batch in chunks(results, lambda _: 1, 16 * ROWS_PER_CHUNK):
            yield dict(zip(output_columns, zip(*batch)))

    shuffled = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return map_partitions(
        shuffled.sortWithinPartitions(*dict.fromkeys([*keys, *df.columns])),
        process_partition,
        schema,
    )


def chunks(
    items: Iterable, get_size: Callable[[Any], int], target_size: int
) -> Iterator[list]:
    """Yield lists of consecutive items, ending each list as soon as its total size reaches `target_size`."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += get_size(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def assign_block(key: str, num_blocks: int) -> Column:
    """Hash the `key` column to a zero-based block ID."""
    return pmod(xxhash64(key), lit(num_blocks)).cast("int")


def dictionary_encode(values: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in Spark's ascending order (nulls first), and each value's index into them."""
    distinct = pc.unique(values).sort(null_placement="at_start")
    return distinct, pc.index_in(values, distinct).to_numpy().astype(np.int64)


def prepare_session(spark: SparkSession) -> None:
    """Set the Arrow batch size, unless already configured, and ship this package to the executors."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_package(spark.sparkContext)


def _iter_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_CHUNK):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, ROWS_PER_CHUNK).columns
                )
            )


@cache
def _ship_package(context: SparkContext) -> None:
    """Distribute this package to the executors via the shared folder, so it does not need to be installed there."""
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive, which spark-submit has already distributed.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = get_shared_folder(SparkSession.active()).kept_until_exit("tagcue-code")
    context.addPyFile(folder.put(f"{folder.name}.zip", zip_buffer.getvalue()))
