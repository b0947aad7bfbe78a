"""Test that token IDs round-trip losslessly through grammar compression and token files."""

import random
import zlib
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tagcue.llm import jobs, word_table
from tagcue.llm.corpus import get_tokenizer_path
from tagcue.llm.grammar import Grammar
from tagcue.llm.token_files import ID_DTYPE, Encoder, WordEncoder, write_token_files
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import assert_same_rows, query, rows_of

WORD_BPE = get_tokenizer_path("word_bpe_49k.json")
TRICKY_PIECES = [
    *"aJSΣİßàíÉÿ×ª.,!'1 \n\x1c\x85\xa0\u030c\u0338",
    "'re",
    "<|endoftext|>",
]


@cache
def encoder(kind):
    return kind.from_file(WORD_BPE, end_id=1)


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 5), min_size=1), st.integers(1, 300)),
        min_size=1,
    ),
    st.data(),
)
def test_grammar_extracts_any_slice_of_original_ids(repeats, data):
    max_id = data.draw(st.sampled_from([5, 61_439, 65_535, 200_000]))
    ids = max_id - np.concatenate(
        [np.tile(phrase, count) for phrase, count in repeats]
    ).astype(ID_DTYPE)
    grammar = Grammar.unpack(Grammar.of(ids).pack())
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert np.array_equal(grammar.extract(0, len(ids)), ids)
    assert np.array_equal(grammar.extract(start, stop), ids[start:stop])


@pytest.mark.parametrize("period", [1, 700, 30_000])
def test_repeats_compress_into_nested_rules_up_to_capacity(period):
    ids = np.resize(
        np.random.default_rng(0).integers(0, 60_000, period), 210_000
    ).astype(ID_DTYPE)
    grammar = Grammar.of(ids)
    assert np.array_equal(grammar.extract(0, len(ids)), ids)
    assert len(grammar.symbols) < len(ids) / (1 if period > 5000 else 100)


@settings(deadline=None, derandomize=True, max_examples=500)
@given(st.lists(st.sampled_from(TRICKY_PIECES) | st.text(max_size=3)))
def test_word_encoder_matches_full_text_encoder(pieces):
    text = "".join(pieces).encode()
    assert encoder(WordEncoder).encode(text) == encoder(Encoder).encode(text)


def test_small_word_id_cache_handles_collisions_resets_and_long_words(monkeypatch):
    def encode_word(word):
        return np.array(list(word), ID_DTYPE).tobytes()

    monkeypatch.setattr(word_table, "SLOT_BITS", 2)
    monkeypatch.setattr(word_table, "MOST_IDS", 300)
    word_cache = word_table.WordIdCache(encode_word)
    rng = random.Random(1)
    for trial in range(200):
        texts = [
            b"".join(rng.choices([b"\0", b"a", b"a" * 8, b" ", b"\r"], k=size))
            for size in range(trial % 15)
        ]
        assert word_cache.encode(texts) == [
            encode_word(b"".join(text.split())) for text in texts
        ]


def test_exported_ids_match_reference_tokenizer(spark, tables):
    tokenizer = Tokenizer.from_file(WORD_BPE)
    expected = []
    start = 0
    for doc_id, text in query(
        tables, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert_same_rows(rows_of(jobs.export_token_ids(spark, tables)), expected)


def test_random_access_across_partitions_and_shards(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 5)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    byte_encoder = Encoder.from_file(
        get_tokenizer_path("byte_bpe_50k.json"), end_id=50256
    )
    rows = [(3 * i, generate_text(i, 50)) for i in range(200)]
    files = write_token_files(
        documents(session, rows[::-1]), byte_encoder, folder, shard_tokens=1000
    )
    encoded = [byte_encoder.encode(text.encode()) for _, text in rows]
    assert (
        files.shards().select("part").distinct().count() == 5
        and files.shards().count() > 15
    )
    assert (
        b"".join(ids for _, ids in sorted(rows_of(files.stretch(990, 9000))))
        == b"".join(encoded)[3960:36_000]
    )
    subset_df = files.documents(between=(100, 200)).select("doc_id", "ids")
    assert_same_rows(rows_of(subset_df), [(3 * i, encoded[i]) for i in range(34, 67)])


def test_edge_case_documents(odd_documents):
    rows = sorted(
        rows_of(jobs.encode_corpus(odd_documents).documents()), key=lambda row: row[1]
    )
    expected = [
        (doc_id, encoder(Encoder).encode((text or "").encode()))
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows([(doc_id, ids) for doc_id, _, _, ids in rows], expected)
    doc_ids, starts, lengths, _ = zip(*rows)
    assert doc_ids == (None, None, *sorted(doc_ids[2:])) and starts == (
        0,
        *np.cumsum(lengths)[:-1],
    )


def test_empty_input(no_documents):
    assert rows_of(jobs.encode_corpus(no_documents).documents()) == []
