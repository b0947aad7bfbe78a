"""Test count-only Viterbi tokenization against the unigram model from the tokenizers library."""

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tagcue.llm import jobs
from tagcue.llm.corpus import get_tokenizer_path
from tagcue.llm.memo import WordCache
from tagcue.llm.token_counts import SPACE_MARKER, UnigramVocabulary, with_token_count
from tests.llm.support import EDGE_CASE_DOCUMENTS, generate_text
from tests.support import assert_same_rows, query, rows_of

PIECE_BPE = get_tokenizer_path("piece_bpe_32k.model")


def make_reference_counter(vocabulary):
    """Build a reference token counter. The library matches reserved pieces in text, so test inputs must avoid them."""
    reserved = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = [*((piece, 0.0) for piece in reserved), *vocabulary.scores.items()]
    model = Unigram(pieces, 0, vocabulary.byte_fallback)
    return lambda text: (
        len(model.tokenize(SPACE_MARKER + text.replace(" ", SPACE_MARKER)))
        if text
        else 0
    )


@settings(deadline=None, derandomize=True, max_examples=1000)
@given(
    st.dictionaries(
        st.text(f"ab{SPACE_MARKER}", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.booleans(),
    st.text("aab é\n", max_size=30),
)
def test_ties_and_unknown_characters_in_small_vocabularies(scores, byte_fallback, text):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    assert vocabulary.count(text) == make_reference_counter(vocabulary)(text)


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {
        f"{SPACE_MARKER}ab": -2.0,
        "c": -1.0,
        SPACE_MARKER: -1.0,
        "a": -1.0,
        "bc": -1.0,
    }
    assert UnigramVocabulary(scores).count("abc") == 3


def test_sample_document_token_counts_match_reference(spark, tables):
    reference_count = make_reference_counter(
        UnigramVocabulary.from_sentencepiece(PIECE_BPE)
    )
    expected = [
        (doc_id, reference_count(text))
        for doc_id, text in query(tables, "SELECT doc_id, text FROM documents")
    ]
    assert_same_rows(rows_of(jobs.count_tokens(spark, tables)), expected)


def test_per_word_counts_match_sentencepiece():
    """Compare per word: across words, SentencePiece's float32 sums lose precision as this model scores a lone space -1e9."""
    vocabulary = UnigramVocabulary.from_sentencepiece(PIECE_BPE)
    # Append a protobuf field that sets the model type to unigram.
    unigram_processor = SentencePieceProcessor(
        model_proto=vocabulary.model.serialized_model_proto() + b"\x12\x02\x18\x01"
    )
    words = [
        word
        for lang in ("en", "de", "ru")
        for word in generate_text(0, 2000, lang).split()
    ]
    assert list(map(vocabulary.count, words)) == list(
        map(len, unigram_processor.encode(words))
    )


def test_edge_case_documents_and_empty_input(odd_documents, no_documents):
    vocabulary = UnigramVocabulary.from_sentencepiece(PIECE_BPE)
    reference_count = make_reference_counter(vocabulary)
    counts_df = with_token_count(odd_documents, vocabulary).select("doc_id", "n_tokens")
    assert_same_rows(
        rows_of(counts_df),
        [(doc_id, reference_count(text)) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS],
    )
    assert rows_of(with_token_count(no_documents, vocabulary)) == []


def test_word_cache_respects_capacity_and_max_word_length():
    cache = WordCache(len, capacity=8, longest=5)
    words = [*map(str, range(100)), "too long"]
    assert [cache[word] for word in words] == list(map(len, words))
    assert len(cache) <= 8 and "0" in cache and "too long" not in cache
