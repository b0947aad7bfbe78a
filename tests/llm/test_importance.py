"""Test importance weights against reference counts, and sampling against its distribution and held-out labels."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from tagcue.llm import jobs
from tagcue.llm.corpus import read_corpus
from tagcue.llm.importance import (
    BUCKET_BITS,
    ImportanceModel,
    fit_importance,
    ngram_buckets,
    resample,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import query, rows_of

BUCKETS = 2**BUCKET_BITS


def test_weight_is_target_to_raw_likelihood_ratio(spark):
    texts = [generate_text(i, 30, "de" if i % 3 else "en") for i in range(12)]
    docs = documents(spark, list(enumerate(texts)))
    model = fit_importance(docs.where("doc_id % 3 = 0"), docs, smoothing=0.01)
    buckets = [ngram_buckets(text.encode()).tolist() for text in texts]
    raw = Counter(sum(buckets, []))
    target = Counter(sum(buckets[::3], []))

    def log_ratio(bucket):
        raw_prob = (raw[bucket] + 0.5) / (raw.total() + 0.5 * BUCKETS)
        return math.log(
            (target[bucket] + 0.01 * BUCKETS * raw_prob)
            / (target.total() + 0.01 * BUCKETS)
            / raw_prob
        )

    sample_df = resample(docs, model, share=1 / 3)
    assert dict(rows_of(sample_df["doc_id", "log_weight"])) == pytest.approx(
        {
            doc_id: sum(map(log_ratio, doc_buckets))
            for doc_id, doc_buckets in enumerate(buckets)
        }
    )
    assert rows_of(sample_df.where("selected").select("doc_id")) == [
        (0,),
        (3,),
        (6,),
        (9,),
    ]


def test_samples_documents_in_proportion_to_weight(spark):
    log_ratios = np.zeros(BUCKETS)
    log_ratios[ngram_buckets(b"heavy")] = math.log(3)
    docs = (
        spark.range(40_000)
        .toDF("doc_id")
        .withColumn("text", expr("if(doc_id % 2 = 0, 'heavy', 'light')"))
    )
    sample_df = resample(docs, ImportanceModel(log_ratios), share=0.02).where(
        "selected"
    )
    assert sample_df.count() == 800
    assert sample_df.where("doc_id % 2 = 0").count() / 800 == pytest.approx(
        0.75, abs=0.05
    )
    assert rows_of(sample_df) == rows_of(
        resample(docs.repartition(7), ImportanceModel(log_ratios), 0.02).where(
            "selected"
        )
    )


def test_selection_agrees_with_held_out_labels(spark, large_tables):
    docs = read_corpus(spark, large_tables)
    labels_df = read_corpus(spark, large_tables, "labels")
    model = fit_importance(
        docs.join(labels_df.where("doc_id % 4 > 0 AND quality = 1"), "doc_id"), docs
    )
    held_out_df = resample(docs, model, share=0.85).join(
        labels_df.where("doc_id % 4 = 0"), "doc_id"
    )
    selection_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("selected").cast("int"))).collect()
    )
    assert selection_rates[1] > 0.95 and selection_rates[0] < 0.2


def test_job_selection_rate_matches_positive_label_rate(spark, tables):
    [(positive_rate, total)] = query(
        tables, "SELECT avg(quality), (SELECT count(*) FROM documents) FROM labels"
    )
    selected = [
        row.selected for row in jobs.select_by_importance(spark, tables).collect()
    ]
    assert (len(selected), sum(selected)) == (total, math.ceil(positive_rate * total))


def test_edge_case_documents(odd_documents):
    rows = resample(
        odd_documents,
        fit_importance(odd_documents.where("lang = 'de'"), odd_documents),
        1.0,
    ).collect()
    assert sorted(row.rank for row in rows) == list(
        range(1, len(EDGE_CASE_DOCUMENTS) + 1)
    )
    assert [
        (row.doc_id, row.log_weight)
        for row in sorted(rows, key=lambda row: row.rank)
        if not row.selected
    ] == [(doc_id, None) for doc_id in (None, 1, 2, 3)]
    first_rank, second_rank = sorted(row.rank for row in rows if row.doc_id == 6)
    assert second_rank == first_rank + 1


def test_empty_inputs(odd_documents, no_documents):
    assert np.allclose(fit_importance(no_documents, odd_documents).log_ratios, 0)
    assert (
        rows_of(resample(no_documents, fit_importance(no_documents, no_documents), 0.5))
        == []
    )
