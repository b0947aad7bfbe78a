"""Test scoring, especially pruning, against a brute-force Python implementation."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import bool_or, col, lit

from tagcue.operators import model_layouts
from tagcue.operators.model_layouts import PruningCriteria
from tagcue.operators.scoring import Scorer, select_top_items, with_used_flags
from tagcue.plans.estimates import approx_recommend_tags
from tagcue.plans.recommendations import best_posts_per_tag
from tagcue.sources.feed import live_messages
from tagcue.sources.models import Model
from tagcue.sources.scratch import BROADCAST_SETTING
from tagcue.sources.tables import SCHEMAS, read_table
from tagcue.streaming.serving import MessageScorer, ServingSettings
from tests import guarantees
from tests.expected import assert_job_result
from tests.odd_rows import feed_time, live_message
from tests.support import assert_same_rows, rows_of

CELL_SCHEMA = "kind string, item string, token string, weight double"
PAIR_SCHEMA = "row_id bigint, kind string, token string"
TAG_NAMES = [f"t{i}" for i in range(14)]


def make_model_and_pairs(weights):
    rng = random.Random(11)
    tokens = [(kind, name) for kind in ("tag", "word") for name in TAG_NAMES]
    cells = [
        (kind, item, token, rng.choice(weights))
        for item in TAG_NAMES
        for kind, token in rng.sample(tokens, 20)
    ]
    return cells, [
        (row_id, *token)
        for row_id in range(150)
        for token in rng.choices(tokens, k=1 + row_id % 9)
    ]


def brute_force(cells, pairs, k, skip_own=False):
    for row_id in {pair[0] for pair in pairs}:
        tokens, scores = {pair[1:] for pair in pairs if pair[0] == row_id}, Counter()
        for kind, item, token, weight in cells:
            if (kind, token) in tokens and not (skip_own and ("tag", item) in tokens):
                scores[item] += weight
        ranked = sorted(
            (-round(score, 6), item)
            for item, score in scores.items()
            if round(score, 6) > 0
        )
        yield from (
            (row_id, item, -neg_score, rank)
            for rank, (neg_score, item) in enumerate(ranked[:k], 1)
        )


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "weights",
    [
        pytest.param([1.7**power for power in range(20)], id="spread"),
        pytest.param([0.0, 0.1, 0.2, 0.3], id="tied"),
        pytest.param([1.00000001, 1.00000002, 1.00000003], id="tied once rounded"),
        pytest.param([-9.0, -1.0, 2.0, 5.0], id="negative"),
    ],
)
def test_pruning_preserves_recommendations(spark, weights):
    cells, pairs = make_model_and_pairs(weights)
    scorer = Scorer(with_used_flags(spark.createDataFrame(cells, CELL_SCHEMA)))
    pairs_df = spark.createDataFrame(pairs, PAIR_SCHEMA)
    assert_same_rows(
        rows_of(scorer.recommend(pairs_df, 3)), brute_force(cells, pairs, 3)
    )
    unflagged_scorer = Scorer(spark.createDataFrame(cells, CELL_SCHEMA))
    assert_same_rows(
        rows_of(unflagged_scorer.recommend_from_heads(pairs_df, 3)),
        brute_force(cells, pairs, 3),
    )

    scores_df = scorer.scores(
        pairs_df, PruningCriteria(best=2, own_tags=1), used=bool_or("used")
    )
    unused_tags_df = scores_df.where(~col("used")).drop("used")
    assert_same_rows(
        rows_of(select_top_items(unused_tags_df, 2)),
        brute_force(cells, pairs, 2, skip_own=True),
    )


def test_truncating_long_posting_lists_reduces_matches(spark, monkeypatch):
    match_counts, rng = [], random.Random(2)
    monkeypatch.setattr(
        model_layouts,
        "tasks_for",
        lambda spark, num_rows: match_counts.append(num_rows) or 1,
    )
    items = [f"i{i}" for i in range(400)]
    cells = [
        ("word", item, name, 99 / rank)
        for name in TAG_NAMES
        for rank, item in enumerate(rng.sample(items, 300), 1)
    ]
    pairs = [
        (row_id, "word", name)
        for row_id in range(40)
        for name in rng.sample(TAG_NAMES, 3)
    ]
    scorer = Scorer(spark.createDataFrame(cells, CELL_SCHEMA))
    pairs_df = spark.createDataFrame(pairs, PAIR_SCHEMA)
    assert_same_rows(
        rows_of(scorer.recommend_from_heads(pairs_df)),
        rows_of(scorer.recommend(pairs_df)),
    )
    assert match_counts[0] < match_counts[1] / 10


def test_approx_recommendations_are_unaffected_by_unknown_tokens_and_broadcast_limit(
    spark, small_tables, tmp_path
):
    for name in ("model_cells", "model_dictionary"):
        read_table(spark, small_tables, name).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    unknown_tokens_df = spark.range(100_000).select(
        "id", lit("word"), lit("unheard_of"), lit(feed_time(0))
    )
    interactions_df = read_table(spark, small_tables, "interactions").withColumn(
        "post_id", col("post_id") + 4
    )
    interactions_df.union(unknown_tokens_df).write.parquet(
        str(tmp_path / "interactions.parquet")
    )
    rows = rows_of(approx_recommend_tags(spark, str(tmp_path)))
    no_broadcast_session = spark.newSession()
    guarantees.approx_recommend_tags(rows, tmp_path)
    no_broadcast_session.conf.set(BROADCAST_SETTING, 0)
    assert_same_rows(
        rows_of(approx_recommend_tags(no_broadcast_session, str(tmp_path))), rows
    )


def test_pilot_run_threshold_preserves_best_posts(spark, tables):
    assert_job_result("best_posts_per_tag", best_posts_per_tag(spark, tables), tables)


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (ServingSettings(), {"oven": 5.0, "dough": 3.0}),
        (ServingSettings(count=1), {"oven": 5.0}),
        (ServingSettings(count=1, skip_used_tags=True), {"dough": 3.0}),
        (
            ServingSettings(as_in_training=True),
            {"oven": 5.0, "dough": 3.0, "stone": 4.0},
        ),
        (
            ServingSettings(kind_weights={"tag": 10, "location": 0.5}),
            {"dough": 20.0, "rome": 3.5},
        ),
        (ServingSettings(track=["calzone"]), {}),
    ],
)
def test_serving_options(spark, settings, expected):
    cells = [
        ("word", "oven", "pizza", 5.0),
        ("word", "dough", "pizza", 1.0),
        ("tag", "dough", "oven", 2.0),
        ("word", "stone", "hot_stone", 4.0),
        ("location", "rome", "roma", 7.0),
    ]
    scorer = MessageScorer(
        Model(spark.createDataFrame(cells, CELL_SCHEMA), dictionary=None), settings
    )
    record = (
        1,
        feed_time(0),
        live_message(1, "Pizza pizza hot_stone", ["Oven"], place="Roma"),
    )
    recommendations_df = scorer.recommend(
        live_messages(spark.createDataFrame([record], SCHEMAS["live_feed"]))
    )
    assert {row.tag: row.score for row in recommendations_df.collect()} == expected
