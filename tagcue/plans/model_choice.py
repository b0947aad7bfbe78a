"""Offline evaluation on recorded traffic to select the serving model and text cleaning mode."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tagcue.kinds import MENTION, WORD
from tagcue.operators.cooccurrence import TrainingSettings, train_indicators
from tagcue.operators.holdout import (
    mask_tag_weights,
    build_test_cases,
    evaluate_predictions,
    with_hit_rate,
)
from tagcue.operators.pairs import explode_tokens, live_tokens
from tagcue.operators.scoring import Scorer
from tagcue.operators.variants import explode_literals, build_variant_report
from tagcue.sources.feed import live_messages
from tagcue.sources.models import read_serving_model
from tagcue.sources.pair_files import to_pairs
from tagcue.sources.scratch import store
from tagcue.sources.tables import read_table

# Maps each cleaning mode for live text to whether it applies the collector's (training-time) cleaning.
CLEANING_MODES = {"serving": False, "training": True}


def compare_models_on_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether retraining, or applying training-time cleaning to live text, improves the hit rate.

    The stored model and a model trained on the pair lines predict the held-out tags of the same live messages.

    Reads `live_feed`, `pair_lines` and the model tables. Returns `model, cleaning, cases, answered, hits,
    hit_rate`.
    """
    pairs = to_pairs(read_table(spark, data_dir, "pair_lines"))
    models = {
        "stored": read_serving_model(spark, data_dir).indicators,
        "retrained": store(
            train_indicators(pairs, TrainingSettings(kinds=[WORD, MENTION])).drop(
                "rank"
            )
        ).rows,
    }
    scorer = Scorer(
        _union_with_labels(
            "model", {name: mask_tag_weights(cells) for name, cells in models.items()}
        ),
        by=["model"],
    )
    test_cases = store(
        build_test_cases(live_messages(read_table(spark, data_dir, "live_feed")))
    )
    tokens_by_mode = {
        name: explode_tokens(
            test_cases.rows, "record_id", live_tokens(as_in_training=as_in_training)
        )
        for name, as_in_training in CLEANING_MODES.items()
    }
    features = _union_with_labels("cleaning", tokens_by_mode).withColumn(
        "model", explode_literals(list(models))
    )
    variants = {"model": list(models), "cleaning": list(CLEANING_MODES)}
    return with_hit_rate(
        build_variant_report(
            variants, evaluate_predictions(scorer, features, list(variants))
        ),
        test_cases.count,
    )


def _union_with_labels(label_col: str, dfs_by_label: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (df.withColumn(label_col, lit(label)) for label, df in dfs_by_label.items()),
    )
