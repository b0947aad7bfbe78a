"""Tests for cosine nearest-neighbour search: shuffle volume and agreement between exhaustive and pruned search."""

from tagcue.operators import neighbours
from tests.support import assert_same_rows, rows_of, measure_shuffle_writes


def test_only_top_k_pairs_are_shuffled(spark):
    vectors = spark.range(2000).selectExpr(
        "id", "stack(2, -1 - id % 4, 1 + id / 2000, id, 1D)"
    )
    vectors = vectors.toDF("item", "feature", "value")
    nearest, _, shuffle_records = measure_shuffle_writes(
        spark, lambda: rows_of(neighbours.cosine_neighbours(vectors, 10))
    )
    assert len(nearest) == 20_000
    assert shuffle_records < 3 * len(nearest)


def test_pruned_search_matches_exhaustive_search(spark, monkeypatch):
    def find_neighbours(gain):
        monkeypatch.setattr(neighbours, "PRUNING_GAIN", gain)
        return rows_of(
            neighbours.cosine_neighbours(vectors.toDF("item", "feature", "value"), 3)
        )

    monkeypatch.setattr(neighbours, "LEADERS", 5)
    vectors = spark.range(60).selectExpr(
        "id", "stack(2, if(id < 45, -1, -id), sqrt(1 + id % 7), id % 23, 1D)"
    )
    assert_same_rows(find_neighbours(gain=2), find_neighbours(gain=1000))
