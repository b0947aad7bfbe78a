"""Test LZ78 phrase fingerprints against the exact Jaccard similarity of the phrase sets."""

import pytest
from pyspark.sql.functions import lit

from tagcue.cli import main
from tagcue.llm import jobs
from tagcue.llm.fingerprints import (
    likeness,
    extract_lz78_phrases,
    signature,
    with_fingerprint,
    with_similarity,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import assert_same_rows, get_physical_plan, rows_of


def test_each_lz78_phrase_is_shortest_unseen_prefix():
    assert extract_lz78_phrases("abababaé") == {"a", "b", "ab", "aba", "é"}


@pytest.mark.parametrize("kept", [0, 0.25, 0.5, 0.9, 1])
def test_fingerprint_similarity_estimates_phrase_jaccard_similarity(kept):
    text = generate_text(1, 2000)
    prefix_length = int(kept * len(text))
    edited = (
        text[:prefix_length] + generate_text(2, 2000, "ru")[: len(text) - prefix_length]
    )
    jaccard = len(extract_lz78_phrases(text) & extract_lz78_phrases(edited)) / len(
        extract_lz78_phrases(text) | extract_lz78_phrases(edited)
    )
    assert likeness(signature(text), signature(edited)) == pytest.approx(
        jaccard, abs=0.09
    )


def test_edge_case_fingerprints_depend_only_on_text(odd_documents):
    fingerprinted_df = with_fingerprint(odd_documents)
    assert (
        fingerprinted_df.columns == odd_documents.columns
        and "Exchange" not in get_physical_plan(fingerprinted_df)
    )
    expected = [
        (doc_id, signature(text or "")) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(
        rows_of(fingerprinted_df.select("doc_id", "fingerprint")), expected
    )


def test_similarity_is_one_for_empty_texts_and_null_for_null_fingerprint(odd_documents):
    fingerprinted_df = with_fingerprint(odd_documents.where("doc_id IN (1, 2, 5)"))
    empty = lit(signature(""))
    missing = lit(None).cast("binary")
    similarity_df = with_similarity(
        fingerprinted_df,
        to_empty=("fingerprint", empty),
        to_missing=("fingerprint", missing),
    )
    assert rows_of(similarity_df["doc_id", "to_empty", "to_missing"]) == [
        (1, 1.0, None),
        (2, 1.0, None),
        (5, 0.0, None),
    ]


def test_empty_input(no_documents):
    assert rows_of(with_fingerprint(no_documents)) == []


def test_job_runs_from_cli(spark, tmp_path):
    documents(spark, [(1, "some text")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(
        [
            "run",
            "fingerprint_documents",
            str(tmp_path),
            "--save",
            str(tmp_path / "result"),
        ],
        own_jobs=jobs,
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "result"))) == [
        (1, signature("some text"))
    ]
