"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    log2,
    percentile_approx,
    pmod,
    sequence,
    signum,
    spark_partition_id,
    xxhash64,
)

from tagcue.session import get_shuffle_partitions, tasks_for
from tagcue.sources.scratch import Stored, store

# Hot keys are detected by sampling and salted so that each bucket is about a quarter of an average partition.
SAMPLED_ROWS_PER_TASK = 400
SAMPLED_ROWS_PER_SALT = 100

TILE_SIDE = 512


def lookup(
    facts: DataFrame | Stored, table: Stored, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts` to a lookup table with few rows per key. Supports inner, left, semi and anti joins.

    The table is broadcast if its measured size allows. Otherwise both sides are shuffled, salting the
    keys that are hot in `facts`.
    """
    if table.broadcastable:
        facts_df = facts.rows if isinstance(facts, Stored) else facts
        return facts_df.join(broadcast(table.rows), list(on), how)
    return salted_join(
        facts if isinstance(facts, Stored) else store(facts), table.rows, list(on), how
    )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a large log table to `keys`, whose first column must be numeric.

    If the log is sorted by that column, or the column increases over time, only rows near the keys are scanned.
    """
    key_table = store(keys.distinct())
    key_col = keys.columns[0]
    return lookup(
        df.where(build_range_filter(key_table.rows, key_col, key_col, key_col)),
        key_table,
        keys.columns,
        "semi",
    )


def build_range_filter(
    keys_df: DataFrame, key_col: str, low: str, high: str, margin: int = 0
) -> Column:
    """Build a scan predicate covering all rows whose `low` to `high` range is within `margin` of a `key_col` value.

    The predicate may also match other rows. It combines a few ranges that are narrower near the median, so an
    outlier, such as a late-arriving record, gets its own range instead of forcing a scan of everything in between.
    """
    offset = (
        col(key_col).cast("double")
        - keys_df.agg(percentile_approx(key_col, 0.5)).scalar()
    )
    # Log-scale buckets: at most two per bit of the offset, on each side of the median.
    bucket = signum(offset) * ceil(2 * log2(F.abs(offset) + 1))
    bounds = keys_df.groupBy(bucket).agg(F.min(key_col), F.max(key_col)).collect()
    ranges = [
        f"{high} >= {min_key - margin} AND {low} <= {max_key + margin}"
        for _, min_key, max_key in sorted(bounds)
    ]
    return expr(" OR ".join(ranges) or "false")


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join on deduplicated inputs. Both sides are scanned twice.

    Keys with many rows on both sides are slow because of output fan-out, which AQE skew handling does not detect.
    Their matches are split into tiles of about `TILE_SIDE` rows per side, and more tiles get more partitions.
    """
    join_keys, spark = list(on), left.sparkSession
    grids = store(
        _compute_tile_grids(left, right, join_keys), matches=F.sum("tiled_matches")
    )
    if grids.count:
        left = _assign_tiles(left, grids, join_keys, own="left", other="right")
        right = _assign_tiles(right, grids, join_keys, own="right", other="left")
        join_keys = [*join_keys, "left_tile", "right_tile"]
    partitions = max(
        get_shuffle_partitions(spark), tasks_for(spark, grids.metrics["matches"] or 0)
    )
    joined = left.repartition(partitions, *join_keys).join(
        right.repartition(partitions, *join_keys).hint("merge"), join_keys
    )
    return joined.drop("left_tile", "right_tile")


def find_hot_keys(facts: Stored, on: Sequence[str]) -> DataFrame:
    """Return the keys large enough to skew a partition, with the number of `salts` to spread each over.

    Keys are detected in a sample with a fixed number of rows per task. Only a few keys per task can be frequent
    in that sample, so the result is always small enough to broadcast.
    """
    sample_size = SAMPLED_ROWS_PER_TASK * get_shuffle_partitions(
        facts.rows.sparkSession
    )
    sample = facts.rows.select(*on).sample(
        min(1.0, sample_size / max(facts.count, 1)), seed=0
    )
    salt_counts = sample.groupBy(*on).agg(
        ceil(count("*") / SAMPLED_ROWS_PER_SALT).alias("salts")
    )
    return broadcast(store(salt_counts.where(col("salts") > 1)).rows)


def salted_join(
    facts: Stored, table: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Run `lookup` as a salted shuffle join, for a table that is known to grow with `facts`."""
    hot_keys = find_hot_keys(facts, on).withColumnRenamed("salts", "_salts")
    salt = _hash_salt("_salts", [*facts.rows.columns, spark_partition_id()])
    salted_facts = facts.rows.join(hot_keys, on, "left").select(
        *facts.rows.columns, salt.alias("_salt")
    )
    replicated_table = table.join(hot_keys, on, "left").select(
        *table.columns, _explode_salts("_salts").alias("_salt")
    )
    return salted_facts.join(replicated_table.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _compute_tile_grids(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Return tile counts for keys that need tiling. An empty side counts as one row, as the other is still shuffled."""
    sides = left.select(*on, lit(True).alias("is_left")).union(
        right.select(*on, lit(False))
    )
    row_counts = sides.groupBy(*on).agg(
        greatest(count_if("is_left"), lit(1)).alias("left"),
        greatest(count_if(~col("is_left")), lit(1)).alias("right"),
    )
    match_count = col("left").cast("double") * col("right")
    tile_counts = (
        ceil(col(side) / TILE_SIDE).alias(f"{side}_tiles") for side in ("left", "right")
    )
    return row_counts.where(match_count > TILE_SIDE**2).select(
        *on, *tile_counts, match_count.alias("tiled_matches")
    )


def _assign_tiles(
    rows: DataFrame, grids: Stored, on: list[str], own: str, other: str
) -> DataFrame:
    return lookup(rows, grids, on, "left").select(
        *rows.columns,
        _hash_salt(f"{own}_tiles", rows.columns).alias(f"{own}_tile"),
        _explode_salts(f"{other}_tiles").alias(f"{other}_tile"),
    )


def _hash_salt(parts: str, columns: Sequence[Column | str]) -> Column:
    """Compute a hash-based salt rather than a random one, so that task retries produce the same value."""
    return coalesce(pmod(xxhash64(*columns), parts), lit(0))


def _explode_salts(parts: str) -> Column:
    return explode(sequence(lit(0), coalesce(parts, lit(1)) - 1))
