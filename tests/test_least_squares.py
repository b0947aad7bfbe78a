"""Tests for the shuffle volume of alternating least squares (ALS)."""

from tagcue.operators.least_squares import fit_implicit_als
from tagcue.sources.scratch import store
from tests.support import rows_of, measure_shuffle_writes, without_broadcasts


def test_factor_vectors_are_not_shuffled_per_rating(spark):
    session, rank = without_broadcasts(spark), 32
    triples = session.range(40_000).selectExpr(
        "id div 100", "id % 397", "double(8 + id % 5)"
    )
    ratings = store(triples.toDF("row", "column", "value"))
    factors, shuffle_bytes, _ = measure_shuffle_writes(
        session, lambda: list(map(rows_of, fit_implicit_als(ratings, rank, 2.0, 2)))
    )
    assert list(map(len, factors)) == [400, 397]
    # All four passes combined should shuffle less than half a factor vector per rating.
    assert shuffle_bytes < ratings.count * rank * 8 / 2
