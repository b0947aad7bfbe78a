"""Tests for the shuffle volume of merging a batch into the running counts."""

from tagcue.kinds import MODEL_KINDS
from tagcue.operators.running_counts import RunningCounts
from tests.support import rows_of, measure_shuffle_writes


def test_batch_merge_shuffles_each_pair_once(spark, folder):
    pairs = spark.range(40_000).selectExpr(
        "id div 20 AS row_id",
        "if(id % 20 = 0, 'tag', 'word') AS kind",
        "string(id % 20) AS token",
        "date'2024' AS day",
    )
    counts = RunningCounts(folder, MODEL_KINDS, "bigint")
    _, _, shuffle_records = measure_shuffle_writes(spark, lambda: counts.add(0, pairs))
    assert rows_of(counts.read().select("together")) == [(2000,)] * 19
    assert shuffle_records < 1.2 * 40_000
