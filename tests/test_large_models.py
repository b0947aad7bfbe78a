"""Tests for recommendations from a model that is too large to broadcast."""

from pyspark.sql.functions import count

from tagcue.operators.scoring import Scorer
from tests.support import (
    assert_same_rows,
    rows_of,
    measure_shuffle_writes,
    without_broadcasts,
)
from tests.test_scoring import (
    CELL_SCHEMA,
    PAIR_SCHEMA,
    brute_force,
    make_model_and_pairs,
)


def test_model_cells_are_not_shuffled_per_matching_row(spark):
    session = without_broadcasts(spark)
    cells = session.range(8000).selectExpr(
        "'word'", "string(id % 2999)", "string(id % 20)", "sqrt(id + 1)"
    )
    scorer = Scorer(cells.toDF("kind", "item", "token", "weight"))
    pairs = session.range(10_000).selectExpr(
        "id div 5 AS row_id", "'word' AS kind", "string(id % 19) AS token"
    )
    recommendations, shuffle_bytes, _ = measure_shuffle_writes(
        session, lambda: rows_of(scorer.recommend(pairs))
    )
    assert len(recommendations) == 4 * 2000
    # Expect less than one shuffle byte per match between a token and a model cell.
    assert shuffle_bytes < 10_000 * 400


def test_blocking_slicing_and_long_rows_do_not_change_recommendations(
    spark, monkeypatch
):
    monkeypatch.setattr("tagcue.operators.products.ENTRIES_PER_BLOCK", 300)
    monkeypatch.setattr("tagcue.operators.products.CELLS_PER_SLICE", 100)
    monkeypatch.setattr("tagcue.operators.products.MATCHES_AT_ONCE", 50)
    monkeypatch.setattr("tagcue.operators.model_layouts.LONG_ROW_PAIRS", 7)
    session = without_broadcasts(spark)
    cells, pairs = make_model_and_pairs([-1.0, 0.0, 1.00000001, 1.00000002, 2.0])
    pairs += [
        (None, "word", "t1"),
        (None, "tag", "t2"),
        (1, "word", None),
        (-1, "word", "unknown"),
    ]
    scorer = Scorer(session.createDataFrame(cells, CELL_SCHEMA))
    pairs_df = session.createDataFrame(pairs, PAIR_SCHEMA)
    assert_same_rows(
        rows_of(scorer.recommend(pairs_df, 3)), brute_force(cells, pairs, 3)
    )
    broadcast_scorer = Scorer(spark.createDataFrame(cells, CELL_SCHEMA))
    expected = broadcast_scorer.recommend(
        spark.createDataFrame(pairs, PAIR_SCHEMA), 3, cells=count("*")
    )
    assert_same_rows(
        rows_of(scorer.recommend(pairs_df, 3, cells=count("*"))), rows_of(expected)
    )
