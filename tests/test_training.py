"""Test training against a pure Python reference implementation."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, size, when

from tagcue.operators import baskets
from tagcue.operators.cooccurrence import TrainingSettings, train_indicators
from tests.support import assert_same_rows, rows_of

SCHEMA = "row_id bigint, kind string, token string"


def random_pairs():
    """Generate skewed random pairs, with about a third of them in row 0."""
    rng = random.Random(3)
    tokens = ["None", "rt", *(f"t{i}" for i in range(40))]
    kinds = ["tag", "word", "word", "mention", "location"]
    return [
        (
            max(0, rng.randrange(-40, 80)),
            rng.choice(kinds),
            tokens[int(42 * rng.random() ** 3)],
        )
        for _ in range(900)
    ]


def g_statistic(count_ab, count_a, count_b, total):
    cells = [
        (count_ab, count_a * count_b),
        (count_a - count_ab, count_a * (total - count_b)),
        (count_b - count_ab, (total - count_a) * count_b),
        (total - count_a - count_b + count_ab, (total - count_a) * (total - count_b)),
    ]
    return round(
        2
        * sum(
            observed * math.log(observed * total / margin_product)
            for observed, margin_product in cells
            if observed
        ),
        6,
    )


def downsample_pairs(pairs, limit, seed):
    row_counts = Counter(pair[:2] for pair in pairs)
    token_counts = Counter(pair[1:] for pair in pairs)
    for row_id, kind, token in pairs:
        hash_fraction = (
            int(hashlib.md5(f"{seed}|{row_id}|{token}".encode()).hexdigest()[:8], 16)
            / 4294967295
        )
        if limit is None or hash_fraction <= limit / max(
            row_counts[row_id, kind], token_counts[kind, token]
        ):
            yield row_id, kind, token


def brute_force(pairs, settings):
    pairs = {
        pair for pair in pairs if not (settings.drop_placeholders and pair[2] == "None")
    }
    pairs = {
        pair
        for pair in pairs
        if not (pair[1] == "word" and pair[2] in settings.drop_words)
    }
    row_ids = {row_id for row_id, kind, _ in pairs if kind == settings.primary}
    inverted_index = defaultdict(lambda: defaultdict(set))
    for row_id, kind, token in downsample_pairs(
        [pair for pair in pairs if pair[0] in row_ids],
        settings.max_interactions,
        settings.seed,
    ):
        inverted_index[kind][token].add(row_id)
    for kind in settings.kinds:
        for item, item_rows in inverted_index[settings.primary].items():
            scored = sorted(
                (
                    -g_statistic(
                        len(item_rows & token_rows),
                        len(item_rows),
                        len(token_rows),
                        len(row_ids),
                    ),
                    token,
                )
                for token, token_rows in inverted_index[kind].items()
                if item_rows & token_rows and token_rows is not item_rows
                if not settings.attracting_only
                or len(item_rows & token_rows) * len(row_ids)
                > len(item_rows) * len(token_rows)
            )
            ranked = enumerate(scored[: settings.max_indicators], 1)
            yield from (
                (kind, item, token, -neg_score, rank)
                for rank, (neg_score, token) in ranked
                if neg_score < 0
            )


@pytest.mark.concurrent
@pytest.mark.parametrize("cramped", [False, True])
@pytest.mark.parametrize(
    "settings",
    [
        TrainingSettings(max_interactions=6, max_indicators=3, seed=9),
        TrainingSettings(
            max_interactions=None, attracting_only=True, kinds=["tag", "location"]
        ),
        TrainingSettings(
            primary="mention", kinds=["word"], drop_placeholders=True, drop_words=["rt"]
        ),
    ],
)
def test_training_options(spark, cramped_spark, cramped, settings):
    pairs = random_pairs()
    indicators = train_indicators(
        (cramped_spark if cramped else spark).createDataFrame(pairs, SCHEMA), settings
    )
    assert_same_rows(rows_of(indicators), brute_force(pairs, settings))


@pytest.mark.parametrize("limit", [0, -1, 10**6])
def test_rejects_out_of_range_max_interactions(limit):
    with pytest.raises(ValueError, match="max_interactions"):
        TrainingSettings(max_interactions=limit)


def test_hot_row_is_split_across_baskets(spark, monkeypatch):
    original_store, stored_tables = baskets.store, []

    def store_spy(df, **metrics):
        stored_tables.append(original_store(df, **metrics))
        return stored_tables[-1]

    monkeypatch.setattr(baskets, "store", store_spy)
    row_id = when(col("id") % 3 == 0, -1).otherwise(floor(col("id") / 6))
    pairs = (
        spark.range(90_000)
        .select(row_id, lit("tag"), col("id").cast("string"))
        .toDF("row_id", "kind", "token")
    )
    tag_baskets = baskets.Baskets(pairs, ["tag"])

    assert (tag_baskets.pair_count, tag_baskets.rows_with_items) == (90_000, 15_001)
    assert rows_of(tag_baskets.pairs().rows.groupBy("row_pairs").count()) == [
        (30_000, 30_000),
        (4, 60_000),
    ]
    assert (
        stored_tables[1].rows.agg(F.max(size("tag"))).first()[0]
        < 1.1 * baskets.BASKET_PAIRS
    )
