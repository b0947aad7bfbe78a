"""Top-k ranking and contiguous ordinals within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from tagcue.session import get_shuffle_partitions

BUCKETS_PER_TASK = 8
WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def ranking_order(score_col: str, tiebreak_col: str) -> list[Column]:
    """Return the sort order used by all rankings: score descending, then a unique tie-breaker ascending."""
    return [desc(score_col), asc(tiebreak_col)]


def top_k(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a one-based `rank`.

    Spark pushes a small limit below the shuffle, so a skewed group sends only `k` rows per task. Larger limits are
    first applied to salted subgroups. Sorting is fastest if `partition_by` starts with its highest-cardinality column.
    """
    if k > int(df.sparkSession.conf.get(WINDOW_GROUP_LIMIT_CONF)):
        salt = pmod(xxhash64(*df.columns), lit(get_shuffle_partitions(df.sparkSession)))
        df = _rank_and_limit(df, [*partition_by, salt], order_by, k)
    return _rank_and_limit(df, partition_by, order_by, k)


def with_ordinals(tokens: DataFrame) -> DataFrame:
    """Add a contiguous, zero-based `ordinal` within each kind to distinct `kind, token` rows. Scans the input twice.

    Tokens are numbered within hash buckets and offset by the sizes of the preceding buckets, so no task
    sorts an entire kind and the ordinals do not depend on the input partitioning.
    """
    num_buckets = BUCKETS_PER_TASK * get_shuffle_partitions(tokens.sparkSession)
    bucketed = tokens.withColumn("bucket", pmod(xxhash64("token"), lit(num_buckets)))
    cumulative_count = F.sum("count").over(Window.partitionBy("kind").orderBy("bucket"))
    # Small enough to broadcast: one row per kind and bucket, regardless of the number of tokens.
    offsets = (
        bucketed.groupBy("kind", "bucket")
        .count()
        .select("kind", "bucket", (cumulative_count - col("count")).alias("offset"))
    )
    position = (
        row_number().over(Window.partitionBy("kind", "bucket").orderBy("token")) - 1
    )
    return (
        bucketed.withColumn("position", position)
        .join(broadcast(offsets), ["kind", "bucket"])
        .select(*tokens.columns, (col("offset") + col("position")).alias("ordinal"))
    )


def _rank_and_limit(
    df: DataFrame,
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    )
    return ranked.where(col("rank") <= k).withColumn("rank", col("rank").cast("bigint"))
