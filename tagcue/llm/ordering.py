"""Global ordering without a global sort, using range partitioning with one window partition per range."""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    from_json,
    get,
    lit,
    row_number,
    sort_array,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tagcue.llm.corpus import temp_column_name
from tagcue.session import get_shuffle_partitions
from tagcue.sources.scratch import Stored

RANGES_PER_TASK = 8
SAMPLES_PER_RANGE = 8


def max_range_count(df: DataFrame) -> int:
    """Return the maximum number of ranges that `range_partition_id` can produce."""
    return RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession)


def range_partition_id(table: Stored, key: Column) -> Column:
    """Return the range partition id of a struct key. Ids increase with the key, and ranges have similar row counts.

    Boundaries come from a sample with a fixed size per task and are embedded in the plan as literals, so a retried
    task assigns every row to the same range. They affect only how work is distributed, never the result.
    """
    num_ranges = max_range_count(table.rows)
    fraction = min(1.0, num_ranges * SAMPLES_PER_RANGE / max(table.count, 1))
    sample = table.rows.select(key.alias("key")).sample(fraction, seed=0)
    sorted_keys = json.loads(
        sample.agg(to_json(sort_array(collect_list("key")))).first()[0]
    )
    stride = len(sorted_keys) // num_ranges + 1
    boundary_keys = sorted_keys[stride::stride]
    boundaries = from_json(
        lit(json.dumps(boundary_keys)), ArrayType(sample.schema["key"].dataType)
    )
    binary_search_steps = lit(
        [2**power for power in range(len(boundary_keys).bit_length(), -1, -1)]
    )
    return aggregate(
        binary_search_steps,
        lit(0),
        lambda acc, step: acc
        + when(get(boundaries, acc + step - 1) <= key, step).otherwise(0),
    )


def with_rank(table: Stored, key: Column) -> DataFrame:
    """Add a consecutive, 1-based `rank` column in ascending order of a struct key."""
    partition_col = temp_column_name()
    offset_col = temp_column_name()
    df = table.rows.withColumn(partition_col, range_partition_id(table, key))
    # This unpartitioned window sees only one row per range, regardless of the input size.
    preceding_count = F.sum("count").over(Window.orderBy(partition_col)) - col("count")
    offsets = (
        df.groupBy(partition_col)
        .count()
        .select(partition_col, preceding_count.alias(offset_col))
    )
    local_rank = row_number().over(Window.partitionBy(partition_col).orderBy(key))
    return (
        df.join(broadcast(offsets), partition_col)
        .withColumn("rank", col(offset_col) + local_rank)
        .drop(partition_col, offset_col)
    )
