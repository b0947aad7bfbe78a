"""Spark session configuration. The jobs run in any session; these settings only affect performance."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

BATCH_SIZE_SETTING = "spark.tagcue.maxBatchBytes"
BATCH_BYTES_PER_TASK = 256 * 2**20

# The minimum justifies a task's scheduling overhead; the maximum is what a task can aggregate in memory.
MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 1_000_000
MAX_TASK_WAVES = 64

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the recommended settings. Master and resources come from `settings` or spark-submit."""
    builder = SparkSession.builder.appName("tagcue")
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def build_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for local mode, where even files of a few megabytes are worth splitting."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.buffer.pageSize": "2m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session({**local_settings, **(settings or {})})


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, used as a proxy for cluster size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tasks_for(spark: SparkSession, num_rows: float) -> int:
    """Return the task count for a stage that fans out to `num_rows`. AQE would size it by its much smaller input."""
    num_partitions = get_shuffle_partitions(spark)
    num_waves = min(
        math.ceil(num_rows / (num_partitions * MAX_ROWS_PER_TASK)), MAX_TASK_WAVES
    )
    return max(
        1, min(math.ceil(num_rows / MIN_ROWS_PER_TASK), num_waves * num_partitions)
    )


def choose_block_count(spark: SparkSession, num_rows: int, rows_per_block: int) -> int:
    """Return the fewest blocks that fit in memory and keep the cores busy, since data is replicated per block."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / MIN_ROWS_PER_TASK)
    )
    return max(1, parallelism, math.ceil(num_rows / rows_per_block))


def get_micro_batch_options(spark: SparkSession) -> dict[str, str]:
    """Return file source options that cap the micro-batch size, so a backlog is committed incrementally."""
    default_bytes = BATCH_BYTES_PER_TASK * get_shuffle_partitions(spark)
    return {
        "maxBytesPerTrigger": spark.conf.get(BATCH_SIZE_SETTING, str(default_bytes))
    }
