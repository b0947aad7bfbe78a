"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from tagcue.llm import confirmation, jobs, jobs_sql
from tagcue.llm.minhash import ShingleSimilarity
from tagcue.llm.near_duplicates import NearDuplicates
from tagcue.tasks import map_blocks
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    reference_words,
    generate_text,
)
from tests.support import assert_matches_sql, assert_same_rows, rows_of


def shingles(text, width):
    words = reference_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(texts, similarity):
    shingle_sets = [shingles(text, similarity.words) for text in texts]
    labels = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= similarity.percent * len(a | b):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_near_duplicate_texts():
    """Generate copies of varying similarity, a long edit chain, and unrelated texts and pairs sharing boilerplate."""
    rng = random.Random(3)
    base = generate_text(1, 150)
    boilerplate = generate_text(2, 80)
    chain = [generate_text(3, 120)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    prefixed = [f"{boilerplate} {generate_text(100 + i, 25)}" for i in range(80)]
    variants = [apply_random_edits(base, rng.randrange(1, 8), rng) for _ in range(150)]
    texts = [
        *variants,
        *variants[:20],
        *chain,
        *prefixed,
        *(apply_random_edits(text, 1, rng) for text in prefixed[:15] + variants[:30]),
    ]
    rng.shuffle(texts)
    return texts


def test_near_duplicate_groups_match_sql(spark, tables):
    assert (
        assert_matches_sql(
            jobs.group_near_duplicates(spark, tables),
            jobs_sql.NEAR_DUPLICATE_GROUPS,
            tables,
        )
        > 0
    )


@pytest.mark.parametrize(
    ("similarity", "block"),
    [(ShingleSimilarity(3, 85), 20_000), (ShingleSimilarity(), 9000)],
)
def test_groups_spanning_multiple_blocks_match_brute_force(
    cramped_spark, monkeypatch, similarity, block
):
    monkeypatch.setattr(confirmation, "BLOCK_SHINGLES", block)
    texts = make_near_duplicate_texts()
    groups_df = NearDuplicates(
        documents(cramped_spark, list(enumerate(texts))), similarity
    ).groups()
    assert_same_rows(rows_of(groups_df), brute_force(texts, similarity))


@pytest.fixture
def compared(monkeypatch):
    """Return a list that records how many texts each pass sends to comparison tiles."""

    def map_blocks_spy(tiles_df, *args):
        counts.append(tiles_df.count())
        return map_blocks(tiles_df, *args)

    counts = []
    monkeypatch.setattr(confirmation, "map_blocks", map_blocks_spy)
    return counts


def test_many_edited_copies_need_few_tiles_per_text(spark, compared, monkeypatch):
    monkeypatch.setattr(confirmation, "BLOCK_SHINGLES", 2**17)
    rng = random.Random(5)
    base = generate_text(1, 150)
    texts = [apply_random_edits(base, rng.randrange(1, 10), rng) for _ in range(8000)]
    assert (
        2000
        < NearDuplicates(documents(spark, list(enumerate(texts))))
        .groups()
        .where("kept")
        .count()
        < 7000
    )
    assert sum(compared) < 4 * len(texts)


def test_texts_sharing_only_boilerplate_are_rarely_compared(spark, compared):
    texts = [
        f"{generate_text(0, 80)} {generate_text(seed, 30, 'de')}"
        for seed in range(1, 2001)
    ]
    assert (
        NearDuplicates(documents(spark, list(enumerate(texts))))
        .groups()
        .where("kept")
        .count()
        == 2000
    )
    assert sum(compared) < 100


def test_threshold_is_inclusive_and_only_ascii_case_and_whitespace_are_normalized(
    spark,
):
    words = [f"w{i}" for i in range(102)]
    other_words = [f"v{i}" for i in range(102)]
    texts = [
        *map(" ".join, [words, words[:87], other_words, other_words[:86]]),
        "A\tb",
        "a  B",
        "a\xa0b",
        "É",
        "é",
        "a b a b a",
    ]
    actual = rows_of(
        NearDuplicates(
            documents(spark, list(enumerate(texts))), ShingleSimilarity(3, 85)
        ).groups()
    )
    assert_same_rows(actual, brute_force(texts, ShingleSimilarity(3, 85)))
    assert [doc_id for doc_id, *_, kept in actual if not kept] == [1, 5]


def test_half_key_collision_rate_matches_theory():
    similarity = ShingleSimilarity(words=1)
    collisions = []
    for trial in range(200):
        first, second = (
            " ".join(f"{trial}-{n}" for n in range(start, start + 90)).encode()
            for start in (0, 10)
        )
        collisions += list(similarity.sketch(first)[2] == similarity.sketch(second)[2])
    assert sum(collisions) / len(collisions) == pytest.approx(0.8**3, abs=0.025)


def test_edge_case_documents(odd_documents):
    near_duplicates = NearDuplicates(odd_documents)
    expected = [
        (i, len(shingles(text, 5)), 6 if i == 7 else i, i != 7)
        for i, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(rows_of(near_duplicates.groups()), expected)
    assert_same_rows(
        rows_of(near_duplicates.survivors()),
        rows_of(odd_documents.where("NOT doc_id <=> 7").distinct()),
    )


def test_empty_input(no_documents):
    near_duplicates = NearDuplicates(no_documents)
    assert (
        rows_of(near_duplicates.groups()) == rows_of(near_duplicates.survivors()) == []
    )
