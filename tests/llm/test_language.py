"""Test rank-order language profiles against a reference implementation and on held-out documents."""

import random
import string
import zlib
from collections import Counter

import pytest

from tagcue.llm import jobs, language
from tagcue.llm.corpus import read_corpus
from tagcue.llm.language import (
    filter_known_languages,
    fit_language_profiles,
    with_language,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, SYLLABLES, documents, generate_text
from tests.support import assert_same_rows, query, rows_of

TRAINING_DOCUMENTS = [
    (i, generate_text(i, 200, lang), lang, "web")
    for i, lang in enumerate([*SYLLABLES] * 3)
]


def reference_profile(text, size):
    words = "".join(char if char.isalpha() else " " for char in text.lower()).split()
    ngram_counts = Counter(
        f" {word} "[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) + 3 - n)
    )
    del ngram_counts[" "]
    return sorted(
        ngram_counts, key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram)
    )[:size]


def test_scores_match_out_of_place_distance_regardless_of_chunking(spark, monkeypatch):
    profiles = fit_language_profiles(
        documents(spark, TRAINING_DOCUMENTS), size=120, text_size=50
    )
    expected_profiles = {
        lang: reference_profile(
            " ".join(row[1] for row in TRAINING_DOCUMENTS if row[2] == lang), 120
        )
        for lang in SYLLABLES
    }
    monkeypatch.setattr(language, "CHARACTERS_AT_ONCE", 17)
    for text in (
        "Schung, THE-ing!",
        generate_text(20, 30, "ru"),
        f"{generate_text(21, 9)}\n{generate_text(22, 40, 'de')}",
    ):
        text_profile = reference_profile(text, 50)
        distance, nearest_lang = min(
            (
                sum(
                    (
                        abs(lang_profile.index(ngram) - rank)
                        if ngram in lang_profile
                        else 120
                    )
                    for rank, ngram in enumerate(text_profile)
                ),
                lang,
            )
            for lang, lang_profile in expected_profiles.items()
        )
        assert profiles.identify(text) == (
            nearest_lang,
            pytest.approx(1 - distance / (120 * len(text_profile))),
        )


def test_held_out_accuracy(spark, tables):
    labels = dict(query(tables, "SELECT doc_id, lang FROM documents"))
    rows = jobs.identify_languages(spark, tables).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        i: zlib.crc32(b"%d" % i) % 4 == 2 for i in labels
    }
    correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(correct) / len(correct) > 0.98 and all(
        0 <= row.score <= 1 for row in rows
    )


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    langs = {
        doc_id: "ru" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else "en"
        for doc_id in range(20)
    }
    docs = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 20, lang), lang, "web")
            for doc_id, lang in langs.items()
        ],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        row.lang_pred for row in jobs.identify_languages(spark, str(tmp_path)).collect()
    } == {"en"}


def test_breaks_ties_alphabetically_and_rejects_unknown_script(spark):
    profiles = fit_language_profiles(
        documents(spark, [(1, "same text", "b", "web"), (2, "same text", "a", "web")])
    )
    assert profiles.identify("same text") == ("a", 1.0)
    filtered_df = filter_known_languages(
        documents(spark, [(1, "text"), (2, "κείμενο")]), profiles
    )
    assert rows_of(filtered_df.select("doc_id")) == [(1,)]


def test_filter_drops_gibberish_and_keeps_sample_documents(spark, tables):
    docs = read_corpus(spark, tables)
    gibberish = "".join(
        random.Random(1).choices(string.ascii_lowercase + "     ", k=2000)
    )
    filtered_df = filter_known_languages(
        docs.union(documents(spark, [(-1, gibberish)])), fit_language_profiles(docs)
    )
    assert rows_of(filtered_df.select("doc_id")) == rows_of(docs.select("doc_id"))


def test_edge_case_documents(spark, odd_documents):
    assert fit_language_profiles(odd_documents).languages == ["de", "en"]
    predictions_df = with_language(
        odd_documents, fit_language_profiles(documents(spark, TRAINING_DOCUMENTS))
    )
    undetermined_df = predictions_df.where("lang_pred = 'und'").select(
        "doc_id", "score"
    )
    assert_same_rows(
        rows_of(undetermined_df), [(doc_id, 0.0) for doc_id in (1, 2, 3, 4, None)]
    )
    assert (
        rows_of(predictions_df.where("doc_id IN (6, 8)").select("lang_pred"))
        == [("de",)] * 2 + [("en",)] * 2
    )
    assert predictions_df.count() == len(EDGE_CASE_DOCUMENTS)


def test_empty_input(no_documents):
    profiles = fit_language_profiles(no_documents)
    assert profiles.identify("some text") == ("und", 0.0)
    assert rows_of(with_language(no_documents, profiles)) == []
