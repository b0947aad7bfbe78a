"""Test range partitioning and global ranking."""

from pyspark.sql.functions import expr, struct

from tagcue.llm.ordering import max_range_count, range_partition_id, with_rank
from tagcue.sources.scratch import store


def test_ranks_follow_sort_key_and_range_partitions_are_balanced(spark):
    skewed_value = expr("CASE id % 3 WHEN 0 THEN 0.5 WHEN 1 THEN sin(id) END").alias(
        "value"
    )
    stored = store(spark.range(20_000).select("id", skewed_value))
    sort_key = struct("value", "id")
    ranked_rows = with_rank(stored, sort_key).orderBy("value", "id").collect()
    assert [row.rank for row in ranked_rows] == list(range(1, 20_001))
    sizes = dict(
        stored.rows.groupBy(range_partition_id(stored, sort_key)).count().collect()
    )
    assert max(sizes) < max_range_count(stored.rows) and max(
        sizes.values()
    ) < 3 * 20_000 / max_range_count(stored.rows)
