"""Tests for graph, nearest-neighbour and ordinal operators on cases the sample tables do not cover."""

import random

import numpy as np
from pyspark.sql.functions import collect_list, sort_array

from tagcue.operators import graphs, neighbours
from tagcue.operators.ranking import with_ordinals
from tagcue.plans import author_factors
from tests.support import assert_same_rows, rows_of


def test_connected_components_of_long_chains(spark):
    chains = [list(range(300)), list(range(300, 340)), [340]]
    forward_edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    edges = spark.createDataFrame(
        forward_edges + [edge[::-1] for edge in forward_edges], ["source", "target"]
    )
    labelled = graphs.connected_components(spark.range(341).toDF("node"), edges)
    components = (
        labelled.groupBy("label").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(members for _, members in components) == chains


def test_assigns_nearest_seed_and_breaks_ties_by_smallest_seed(spark):
    edges = spark.createDataFrame(
        list(map(tuple, ["ax", "bx", "by", "xy", "yz", "zb", "qa"])),
        ["source", "target"],
    )
    nearest_seeds = graphs.find_nearest_seeds(
        spark.createDataFrame([["a"], ["b"]], ["node"]), edges
    )
    assert rows_of(nearest_seeds) == [
        ("a", 0, "a"),
        ("b", 0, "b"),
        ("x", 1, "a"),
        ("y", 1, "b"),
        ("z", 2, "b"),
    ]


def test_neighbours_stay_exact_when_all_items_share_a_feature(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEADERS", 5)
    rng = np.random.default_rng(2)
    matrix = rng.random((60, 12)) * (rng.random((60, 12)) < 0.2)
    matrix[:, 0] = rng.random(60) / 4
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = (unit_vectors @ unit_vectors.T).round(6).tolist()
    shared_counts = (np.sign(matrix) @ np.sign(matrix).T).astype(int).tolist()
    expected = [
        (
            item,
            neighbour,
            cosines[item][neighbour],
            shared_counts[item][neighbour],
            rank,
        )
        for item in range(60)
        for rank, neighbour in enumerate(
            sorted(set(range(60)) - {item}, key=lambda j: (-cosines[item][j], j))[:3], 1
        )
    ]
    entries = [
        (int(item), int(feature), float(matrix[item, feature]))
        for item, feature in zip(*matrix.nonzero())
    ]
    actual = neighbours.cosine_neighbours(
        spark.createDataFrame(entries, ["item", "feature", "value"]), 3
    )
    assert_same_rows(rows_of(actual), expected)


def test_factor_search_finds_top_tags_outside_initial_candidates(spark, monkeypatch):
    monkeypatch.setattr(author_factors, "TAGS_PER_FACTOR", 2)
    rng = np.random.default_rng(4)
    num_factors = author_factors.FACTORS
    author_vectors = rng.random((20, num_factors))
    tag_vectors = rng.random((200, num_factors)) * rng.random((200, 1))
    tag_vectors[0] = 0
    used_tags = [
        (author, f"t{tag}") for author in range(20) for tag in range(author, 200, 7)
    ]

    def make_factors_df(key_col, keys, vectors):
        return spark.createDataFrame(
            list(zip(keys, range(len(vectors)), vectors.tolist())),
            [key_col, "id", "features"],
        )

    actual = author_factors.recommend_by_factors(
        spark.createDataFrame(used_tags, ["author_id", "tag"]),
        make_factors_df("author_id", range(20), author_vectors),
        make_factors_df("tag", [f"t{tag}" for tag in range(200)], tag_vectors),
    )
    expected = []
    for author, scores in enumerate(author_vectors @ tag_vectors.T):
        unused_tags = [
            tag for tag in np.argsort(-scores) if (author, f"t{tag}") not in used_tags
        ]
        expected += [
            (author, f"t{tag}", float(scores[tag]), rank)
            for rank, tag in enumerate(unused_tags[:10], 1)
        ]
    assert_same_rows(rows_of(actual), expected)


def test_ordinals_are_dense_and_do_not_depend_on_row_order(spark):
    tokens = [
        (kind, f"t{i}")
        for kind, size in (("tag", 3), ("word", 200))
        for i in range(size)
    ]
    indexed_tokens = rows_of(
        with_ordinals(spark.createDataFrame(tokens, ["kind", "token"]))
    )
    random.Random(1).shuffle(tokens)
    assert (
        rows_of(
            with_ordinals(
                spark.createDataFrame(tokens, ["kind", "token"]).repartition(5)
            )
        )
        == indexed_tokens
    )
    assert sorted(
        ordinal for kind, _, ordinal in indexed_tokens if kind == "word"
    ) == list(range(200))
