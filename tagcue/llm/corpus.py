"""Corpus table readers and column helpers that are safe to use with arbitrary extra columns."""

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, isnull, lit, xxhash64

from tagcue.sources.folders import Folder
from tagcue.sources.scratch import Stored

# A file in this size range (bytes) is worth parallelising but usually has one row group, so only one task reads it.
SINGLE_ROW_GROUP_SIZE_RANGE = range(2**20, 128 * 2**20)


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`, repartitioning if it is likely to be a single large row group."""
    table = Folder(spark, str(data_dir)) / f"{name}.parquet"
    df = spark.read.parquet(table.path)
    if table.size() in SINGLE_ROW_GROUP_SIZE_RANGE and len(df.inputFiles()) == 1:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Sequence[str]
) -> DataFrame:
    """Add struct fields as top-level columns, overwriting any columns of the same name."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: col(temp_col)[name] for name in fields})
        .drop(temp_col)
    )


def row_key(*content_cols: str) -> Column:
    """Build a join key that identifies a row even if its `doc_id` is null or duplicated."""
    null_flags = [isnull(name) for name in content_cols]
    return F.struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(*content_cols, *null_flags).alias("content"),
    )


def with_join_hint(table: Stored) -> DataFrame:
    """Add a broadcast hint if the measured size allows. Otherwise the join shuffles, so its key must not be skewed."""
    return broadcast(table.rows) if table.broadcastable else table.rows
