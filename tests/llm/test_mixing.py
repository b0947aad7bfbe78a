"""Test the cube method's invariants, and check source mixtures against targets computed with exact fractions."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tagcue.llm import cube, jobs, mixing
from tagcue.llm.mixing import SourceMixture, round_robin_weights, fixed_weights
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, reference_words
from tests.support import query, rows_of


def exact_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if scale * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def misses(shares, texts_by_source):
    """Assert the mixture's invariants and return each source's absolute deviation from its target, in words."""
    sizes, sampled_words = Counter(), Counter()
    for source, text in texts_by_source:
        sizes[source] += len(reference_words(text))
    targets = exact_targets(sizes)
    assert len(shares) == len(texts_by_source)
    for row in shares:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert (
            row.taken == row.copies * row.size
            and abs(row.copies - row.target / max(row.source_size, 1)) < 1
        )
        sampled_words[row.source] += row.taken
    return {
        source: abs(sampled_words[source] - target)
        for source, target in targets.items()
    }


@pytest.mark.parametrize(
    "sizes",
    [np.arange(30) ** 2, np.full(30, 7), np.zeros(30), np.append(900, np.ones(29))],
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    rng = np.random.default_rng(1)
    balancing_vars = np.array([sizes, np.ones(30)])
    probs = np.linspace(0.05, 0.95, 30)
    samples = np.array(
        [cube.run_flight_phase(probs, balancing_vars, rng) for _ in range(600)]
    )
    assert np.allclose(samples @ balancing_vars.T, balancing_vars @ probs)
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= cube.MAX_LANDING_UNITS
    assert np.abs(samples.mean(axis=0) - probs).max() < 0.07


def test_sample_corpus_mixture_is_close_to_targets(spark, large_tables):
    shares = jobs.mix_sources(spark, large_tables).collect()
    deviations = misses(
        shares, query(large_tables, "SELECT source, text FROM documents")
    )
    assert max(deviations.values()) < 100


def test_multilevel_sampling_with_skewed_and_capped_sources(cramped_spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_UNITS", 64)
    rng = random.Random(4)
    sources = rng.choices(["hot", "B", "a", "é", None], [300, 2, 60, 35, 10], k=3000)
    rows = [
        (doc_id, "w " * rng.randrange(200), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    docs = documents(cramped_spark, rows)
    shares = SourceMixture(docs, round_robin_weights([1, 2, 3])).shares().collect()
    assert (
        max(misses(shares, [(source, text) for _, text, _, source in rows]).values())
        < 30
    )
    hot_source_rows = [row for row in shares if row.source == "hot"]
    assert (
        abs(sum(row.copies - row.target / row.source_size for row in hot_source_rows))
        < cube.MAX_LANDING_UNITS
    )
    assert set(
        SourceMixture(docs.repartition(5), round_robin_weights([1, 2, 3]))
        .shares()
        .collect()
    ) == set(shares)


def test_fixed_weights_with_budget(spark):
    docs = documents(
        spark, [(doc_id, "a b", "en", "xyz"[doc_id % 3]) for doc_id in range(300)]
    )
    mixed_df = SourceMixture(
        docs,
        fixed_weights(expr("CASE source WHEN 'x' THEN 5 WHEN 'y' THEN 1 END")),
        budget=0.5,
    ).documents()
    assert rows_of(mixed_df.groupBy("source").count()) == [("x", 125), ("y", 25)]


def test_edge_case_documents(odd_documents):
    mixture = SourceMixture(odd_documents, round_robin_weights([1, 2, 3]))
    shares = mixture.shares().collect()
    mixed_df = mixture.documents()
    misses(shares, [(source, text) for _, text, _, source in EDGE_CASE_DOCUMENTS])
    assert mixed_df.dtypes == odd_documents.dtypes and set(rows_of(mixed_df)) <= set(
        rows_of(odd_documents)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        r.doc_id for r in shares for _ in range(r.copies)
    )


def test_blank_documents_and_empty_input(spark, no_documents):
    blank_mixture = SourceMixture(
        documents(spark, [(1, None), (2, " ")]), round_robin_weights([1])
    )
    assert rows_of(blank_mixture.shares()) == [
        (doc_id, 0, 0, 0.0, 0, 0, "web") for doc_id in (1, 2)
    ]
    empty_mixture = SourceMixture(no_documents, round_robin_weights([1]))
    assert rows_of(empty_mixture.shares()) == rows_of(empty_mixture.documents()) == []
