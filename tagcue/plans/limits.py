"""Parameter sweeps over the indicator and interaction limits, comparing size reduction with impact on results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    lit,
    when,
)

from tagcue.kinds import MODEL_KINDS, TAG, WORD
from tagcue.operators.cooccurrence import (
    Interactions,
    select_top_indicators,
    score_cells,
)
from tagcue.operators.downsampling import is_in_downsample
from tagcue.operators.joins import tiled_join
from tagcue.operators.ranking import ranking_order, top_k
from tagcue.operators.scoring import Scorer, select_top_items, sum_weights
from tagcue.operators.variants import explode_literals, build_variant_report
from tagcue.sources.models import read_serving_model
from tagcue.sources.scratch import store
from tagcue.sources.tables import read_pairs

INDICATOR_LIMITS = (5, 10, 25, 50, 100)
INTERACTION_LIMITS = (100, 500, 2500)
UNLIMITED = 2**63 - 1


def indicator_limit_sweep(
    spark: SparkSession, data_dir: str, limits: Sequence[int] = INDICATOR_LIMITS
) -> DataFrame:
    """Report the model size and the retained recommendations after pruning to each indicator limit.

    The baseline uses a limit high enough to prune nothing. All variants share one join, with a separate sum
    per limit.

    Reads `interactions` and the model tables. Returns, per limit, the number of cells, `recommendations`,
    recommendations `retained` from the baseline, and posts whose top tag is unchanged.
    """
    indicators = read_serving_model(spark, data_dir).of_kinds(MODEL_KINDS)
    max_indicator_count = (
        indicators.groupBy("item", "kind").count().agg(F.max("count")).first()[0]
    )
    baseline_limit = max(*limits, max_indicator_count or 0)
    scorer = Scorer(
        top_k(
            indicators,
            ["item", "kind"],
            ranking_order("weight", "token"),
            baseline_limit,
        )
    )
    rank_counts = (
        scorer.cells.rows.groupBy("rank")
        .count()
        .withColumn("max_indicators", explode_literals(sorted({*limits})))
    )
    model_sizes = (
        rank_counts.where("rank <= max_indicators")
        .groupBy("max_indicators")
        .agg(F.sum("count").alias("cell_count"))
    )

    score_map_args = (
        expr
        for limit in {*limits, baseline_limit}
        for expr in (lit(limit), sum_weights(col("rank") <= limit))
    )
    scores = scorer.scores(
        read_pairs(spark, data_dir, MODEL_KINDS), by_limit=create_map(*score_map_args)
    )
    scores_by_limit = scores.select(
        "row_id", "item", explode("by_limit").alias("max_indicators", "score")
    )
    recommendations = select_top_items(
        scores_by_limit.where(col("score") > 0), row=["row_id", "max_indicators"]
    )
    baseline_rank = F.max(when(col("max_indicators") == baseline_limit, col("rank")))
    with_baseline = recommendations.withColumn(
        "usual_rank", baseline_rank.over(Window.partitionBy("row_id", "item"))
    )
    retention = with_baseline.groupBy("max_indicators").agg(
        count("*").alias("recommendations"),
        count("usual_rank").alias("retained"),
        count_if((col("rank") == 1) & (col("usual_rank") == 1)).alias("same_first"),
    )
    return build_variant_report({"max_indicators": limits}, model_sizes, retention)


def interaction_cut_effect(
    spark: SparkSession, data_dir: str, limits: Sequence[int] = INTERACTION_LIMITS
) -> DataFrame:
    """Report how many of the full dataset's word indicators are retained at each downsampling limit.

    Samples are nested: a pair kept at one limit is kept at all higher limits. Each pair is therefore annotated
    with the `lowest` limit that keeps it, so a single join yields the co-occurrence counts for all limits.

    Reads `interactions`. Returns, per limit, the number of `kept_pairs`, `indicators`, and indicators
    `retained` from training without downsampling.
    """
    interactions = Interactions(read_pairs(spark, data_dir), [WORD])
    lowest_limit = coalesce(
        *(when(is_in_downsample(limit), limit) for limit in sorted(limits)),
        lit(UNLIMITED)
    )
    pairs_with_counts = interactions.pairs_to_cut(min(limits))
    annotated_pairs = store(
        pairs_with_counts.select(
            "row_id", "kind", "token", lowest_limit.alias("lowest")
        )
    ).rows
    token_counts = store(
        _count_at_each_limit(annotated_pairs, limits, ["kind", "token"], "token_rows")
    )
    sample_sizes = token_counts.rows.groupBy("max_interactions").agg(
        F.sum("token_rows").alias("kept_pairs")
    )

    tags = annotated_pairs.where(col("kind") == TAG).withColumnsRenamed(
        {"token": "item", "lowest": "item_lowest"}
    )
    tag_word_pairs = tiled_join(
        tags.drop("kind"), annotated_pairs.where(col("kind") == WORD), ["row_id"]
    )
    cooccurrences = tag_word_pairs.withColumn(
        "lowest", greatest("lowest", "item_lowest")
    )
    cells = interactions.with_total_rows(
        _count_at_each_limit(
            cooccurrences, limits, ["kind", "item", "token"], "together"
        )
    )
    indicators = select_top_indicators(
        score_cells(cells, token_counts, by=["max_interactions"]),
        by=["max_interactions"],
    )

    retention = (
        indicators.groupBy("item", "token")
        .agg(collect_list("max_interactions").alias("limits"))
        .withColumn("max_interactions", explode("limits"))
        .groupBy("max_interactions")
        .agg(
            count("*").alias("indicators"),
            count_if(array_contains("limits", UNLIMITED)).alias("retained"),
        )
    )
    return build_variant_report({"max_interactions": limits}, sample_sizes, retention)


def _count_at_each_limit(
    df: DataFrame, limits: Sequence[int], group_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Count the rows with `lowest <= max_interactions` per group and limit, including `UNLIMITED`."""
    return (
        df.groupBy(*group_cols, "lowest")
        .count()
        .withColumn("max_interactions", explode_literals([*limits, UNLIMITED]))
        .where(col("lowest") <= col("max_interactions"))
        .groupBy("max_interactions", *group_cols)
        .agg(F.sum("count").alias(count_col))
    )
