"""Test the topic model against a dense NumPy implementation of the same EM algorithm."""

import numpy as np

from tagcue.operators.factorisation import WORD_SMOOTHING, fit_topic_mixture
from tagcue.sources.scratch import store
from tests.support import rows_of, measure_shuffle_writes, without_broadcasts


def test_fits_topics_without_shuffling_per_row_vectors(spark):
    session = without_broadcasts(spark)
    num_rows = 20_000
    num_cols = 53
    num_topics = 20
    triples = session.range(4 * num_rows).selectExpr(
        "id div 4", f"id % {num_cols}", "(1 + id % 3) / 3"
    )
    entries = store(triples.toDF("row", "column", "value"))
    (assignments, weights), shuffle_bytes, _ = measure_shuffle_writes(
        session, lambda: list(map(rows_of, fit_topic_mixture(entries, num_topics, 3)))
    )

    matrix, (row_indices, col_indices, values) = np.zeros((num_rows, num_cols)), zip(
        *rows_of(triples)
    )
    matrix[row_indices, col_indices] = values
    posteriors = np.eye(num_topics)[
        [
            topic
            for [topic] in session.range(num_rows)
            .selectExpr("pmod(xxhash64(id), 20)")
            .collect()
        ]
    ]
    for _ in range(3):
        counts = matrix.T @ posteriors + WORD_SMOOTHING
        likelihoods = np.exp(matrix @ np.log(counts / counts.sum(axis=0)))
        posteriors = likelihoods / likelihoods.sum(axis=1, keepdims=True)
    assert sorted(assignments) == list(enumerate(posteriors.argmax(axis=1)))
    assert np.allclose(
        [vector for _, vector in sorted(weights)],
        counts / counts.sum(axis=0),
        rtol=1e-9,
        atol=0,
    )
    assert shuffle_bytes < num_rows * num_topics * 8
