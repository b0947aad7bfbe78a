"""Test the suffix automaton against a brute-force search of every window. All benchmark items are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagcue.llm import decontamination, jobs, jobs_sql
from tagcue.llm.decontamination import Benchmark
from tagcue.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text, table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    rows_of,
)

ITEM_SCHEMA = "item_id bigint, text string"
WORDS = st.text("abc", max_size=14)


@settings(deadline=None, derandomize=True, max_examples=1000)
@given(st.lists(WORDS, max_size=5), st.text("abcd", max_size=40), st.integers(1, 5))
def test_automaton_finds_all_matching_windows_and_longest_match(items, text, window):
    expected = {
        (start, start + size, item_id)
        for item_id, item in enumerate(items)
        if (size := min(window, len(item)))
        for start in range(len(text) - size + 1)
        if text[start : start + size] in item
    }
    longest_match, matches = SuffixAutomaton(list(enumerate(items)), window).scan(text)
    assert {
        (start, stop, item_id)
        for start, stop, item_ids in matches
        for item_id in item_ids
    } == expected
    substrings = [text[start:stop] for _, stop, _ in expected for start in range(stop)]
    assert longest_match == max(
        (len(s) for s in substrings if any(s in item for item in items)), default=0
    )


def test_benchmark_overlap_matches_sql(spark, tables):
    assert (
        assert_matches_sql(
            jobs.find_benchmark_overlap(spark, tables),
            jobs_sql.BENCHMARK_OVERLAP,
            tables,
        )
        > 0
    )


@pytest.mark.parametrize("automaton_bytes", [2**20, 80])
def test_short_items_shared_windows_and_span_removal_with_one_or_more_automata(
    spark, monkeypatch, automaton_bytes
):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", automaton_bytes)
    items = [
        (9, "a b c d e"),
        (10, "C, D; e f"),
        (10, "c d e f"),
        (2, "Été 42"),
        (3, "?!"),
        (4, None),
        (None, "zz"),
    ]
    benchmark = Benchmark(table(spark, items, ITEM_SCHEMA), window=3)
    texts = [
        "1 2 3 4 A_b c-D e f. 5 6 7",
        "a b, été 42",
        "ÉTé 42! ü zz ö ä",
        "b c d x",
        "1 2 3 a b zz c 4 5",
    ]
    docs = documents(spark, list(enumerate(texts)))
    findings_df = benchmark.with_findings(docs)[
        "doc_id", "n_words", "n_hit", "longest_match", "items"
    ]
    assert rows_of(findings_df) == [
        (0, 13, 6, 5, ["10", "9"]),
        (1, 4, 0, 0, []),
        (2, 6, 3, 2, ["2"]),
        (3, 4, 3, 3, ["9"]),
        (4, 9, 1, 1, []),
    ]
    expected = [(0, "1 2 3 4 \n. 5 6 7"), (1, texts[1]), (2, "\n! ü \n ö ä")]
    assert rows_of(benchmark.decontaminate(docs)) == rows_of(documents(spark, expected))


def test_edge_case_documents(spark, odd_documents):
    suffix = " ".join(generate_text(11, 120_000).split()[-12:])
    benchmark = Benchmark(
        table(spark, [(1, generate_text(6, 60)), (2, suffix)], ITEM_SCHEMA)
    )
    findings_df = benchmark.with_findings(odd_documents)
    assert "Exchange" not in get_physical_plan(findings_df)
    hits = {6: 60, 7: 60, 2**63 - 1: 12}
    assert_same_rows(
        rows_of(findings_df["doc_id", "n_hit"]),
        [(i, hits.get(i, 0)) for i, *_ in EDGE_CASE_DOCUMENTS],
    )
    cleaned_df = benchmark.decontaminate(odd_documents)
    assert cleaned_df.dtypes == odd_documents.dtypes
    expected = [
        (i, text and text.replace(suffix, "\n"), "extra")
        for i, text, *_ in EDGE_CASE_DOCUMENTS
        if i not in (6, 7)
    ]
    assert_same_rows(rows_of(cleaned_df["doc_id", "text", "n_hit"]), expected)


def test_empty_inputs(spark, odd_documents, no_documents):
    empty_benchmark = Benchmark(table(spark, [], ITEM_SCHEMA))
    assert rows_of(empty_benchmark.decontaminate(odd_documents)) == rows_of(
        odd_documents
    )
    assert rows_of(empty_benchmark.with_findings(no_documents)) == []
