"""Test the pipeline stage by stage and end to end, on a synthetic corpus with one test case per stage."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from tagcue.llm.token_files import TokenFiles
from tagcue.sources.folders import Folder
from tagcue.sources.scratch import store
from tests.llm.support import documents, generate_text, table
from tests.support import rows_of

PASSAGE = generate_text(900, 30)
CLEAN_DOCUMENTS = [
    (doc_id, generate_text(doc_id, 100), "en", "ab"[doc_id % 2]) for doc_id in range(60)
]
DIRTY_DOCUMENTS = [
    (100, "123 456", "en", "a"),
    (101, CLEAN_DOCUMENTS[1][1], "en", "a"),
    (102, f"{CLEAN_DOCUMENTS[2][1]} one more", "en", "b"),
    (103, f"{generate_text(103, 100)} {PASSAGE}", "en", "a"),
    (104, PASSAGE, "en", "b"),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, CLEAN_DOCUMENTS + DIRTY_DOCUMENTS).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    table(spark, [(1, PASSAGE)], "item_id bigint, text string").write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, corpus):
    results = [documents(spark, CLEAN_DOCUMENTS + DIRTY_DOCUMENTS)]
    for _, stage in STAGES:
        results.append(store(stage(spark, results[-1], corpus)).rows)
    assert all(docs.dtypes == results[0].dtypes for docs in results[:-1])
    _, filtered, deduplicated, decontaminated, mixed, encoded = (
        Counter(row.doc_id for row in docs.collect()) for docs in results
    )
    assert sorted(filtered.elements()) == [*range(60), 101, 102, 103, 104]
    assert sorted(deduplicated.elements()) == [*range(60), 103, 104]
    assert rows_of(results[3]) == rows_of(
        documents(
            spark, [*CLEAN_DOCUMENTS, (103, f"{generate_text(103, 100)} \n", "en", "a")]
        )
    )
    assert rows_of(results[4].groupBy("source").count()) == [("a", 20), ("b", 41)]
    assert encoded == mixed and mixed.keys() <= decontaminated.keys()

    pipeline_df = run(spark, corpus)
    assert rows_of(pipeline_df.drop("folder")) == rows_of(results[-1].drop("folder"))
    assert (
        TokenFiles(Folder(spark, pipeline_df.first().folder)).documents().count() == 61
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("name", dict(STAGES))
def test_edge_case_documents_and_empty_input(
    spark, corpus, odd_documents, no_documents, name
):
    stage = dict(STAGES)[name]
    assert rows_of(stage(spark, no_documents, corpus)) == []
    result_df = stage(spark, odd_documents, corpus)
    if name == STAGES[-1][0]:
        assert result_df.count() == odd_documents.count()
    else:
        assert result_df.dtypes == odd_documents.dtypes and set() < set(
            rows_of(result_df)
        ) <= set(rows_of(odd_documents))
