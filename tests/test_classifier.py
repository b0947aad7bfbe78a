"""Tests for the tag classifier with a model that is too large to broadcast. All posts are synthetic."""

import datetime

from tagcue.operators.holdout import DEFAULT_SPLIT
from tagcue.plans.learning import learn_tag_classifier
from tests.odd_rows import write_tables
from tests.support import (
    assert_same_rows,
    rows_of,
    measure_shuffle_writes,
    without_broadcasts,
)


def test_non_broadcast_classifier_gives_same_predictions_without_shuffling_matches(
    spark, tmp_path
):
    train_time = DEFAULT_SPLIT - datetime.timedelta(days=1)
    interactions = [
        (post_id, "tag", f"t{post_id}", train_time) for post_id in range(3000)
    ]
    interactions += [
        (post_id, "word", f"w{post_id % 29}", train_time) for post_id in range(3000)
    ]
    interactions += [
        (3000 + i // 8, "word", f"w{i % 29}", DEFAULT_SPLIT) for i in range(24_000)
    ]
    data_dir = write_tables(tmp_path, interactions=interactions)
    session = without_broadcasts(spark)
    predictions, shuffle_bytes, _ = measure_shuffle_writes(
        session, lambda: rows_of(learn_tag_classifier(session, data_dir))
    )
    assert_same_rows(predictions, rows_of(learn_tag_classifier(spark, data_dir)))
    # Expect less than one shuffle byte per match between a token and a model cell.
    assert shuffle_bytes < 24_000 * 100
