"""Scalability tests: skew handling, size-checked broadcasts and scan pruning."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, lit, spark_partition_id, when

from tagcue.kinds import MODEL_KINDS
from tagcue.operators import joins, model_layouts, neighbours
from tagcue.operators.joins import lookup, tiled_join
from tagcue.operators.ranking import ranking_order, top_k
from tagcue.operators.scoring import Scorer
from tagcue.plans import author_factors, evaluation, learning, limits, training
from tagcue.session import MAX_TASK_WAVES, tasks_for
from tagcue.sources.feed import live_messages, stream_feed_files
from tagcue.sources.folders import Folder
from tagcue.sources.scratch import BROADCAST_SETTING, Stored, _use_scratch_folder, store
from tagcue.sources.tables import read_pairs, read_table
from tests.support import get_physical_plan, rows_of

TASKS = 32


@pytest.fixture
def wide_spark(spark):
    """Return a session with AQE and automatic broadcasts disabled, so Spark cannot mitigate skew itself."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", TASKS)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def make_skewed_df(spark, num_rows, id_col):
    """Build a DataFrame in which key 0 holds a third of the rows."""
    return (
        spark.range(num_rows)
        .select(when(col("id") % 3 == 0, 0).otherwise(col("id")), "id")
        .toDF("key", id_col)
    )


def max_partition_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_lookup_broadcasts_only_tables_within_size_limit(wide_spark):
    table = store(
        wide_spark.range(10).select(
            col("id").alias("key"), array(lit("x" * 1000)).alias("texts")
        )
    )
    for limit, expected in ((11_000, True), (10_000, False)):
        wide_spark.conf.set(BROADCAST_SETTING, limit)
        assert (
            "Broadcast"
            in get_physical_plan(
                lookup(wide_spark.range(50).toDF("key"), table, ["key"])
            )
        ) is expected


def test_shuffle_lookup_balances_hot_key(wide_spark):
    wide_spark.conf.set(BROADCAST_SETTING, 0)
    facts = store(make_skewed_df(wide_spark, 30_000, "fact"))
    table = store(wide_spark.range(0, 30_000, 2).toDF("key"))
    assert max_partition_share(lookup(facts, table, ["key"], "left")) < 3 / TASKS
    for how in ("inner", "left", "semi", "anti"):
        assert rows_of(lookup(facts, table, ["key"], how)) == rows_of(
            facts.rows.join(table.rows, "key", how)
        )


def test_shuffle_lookup_balances_duplicate_rows(wide_spark):
    wide_spark.conf.set(BROADCAST_SETTING, 0)
    duplicates = Stored(
        wide_spark.range(30_000, numPartitions=60).select(lit(0).alias("key")), 30_000
    )
    assert (
        max_partition_share(
            lookup(duplicates, store(wide_spark.range(9).toDF("key")), ["key"])
        )
        < 6 / TASKS
    )


def test_sharded_model_balances_hot_row_matches(wide_spark, monkeypatch):
    monkeypatch.setattr(model_layouts, "CELLS_PER_SHARD", 200)
    monkeypatch.setattr(model_layouts, "tasks_for", lambda spark, num_rows: TASKS)
    wide_spark.conf.set(BROADCAST_SETTING, 0)
    pairs = (
        make_skewed_df(wide_spark, 9000, "token")
        .withColumnRenamed("key", "row_id")
        .withColumn("kind", lit("word"))
    )
    cells = pairs.select(
        "kind", col("token").alias("item"), "token", lit(1.0).alias("weight")
    )
    assert max_partition_share(Scorer(cells).scores(pairs)) < 3 / TASKS


def test_tiled_join_balances_hot_key_matches(wide_spark):
    joined = tiled_join(
        make_skewed_df(wide_spark, 9000, "left_id"),
        make_skewed_df(wide_spark, 9000, "right_id"),
        ["key"],
    )
    assert joined.count() == 3000**2 + 6000
    assert max_partition_share(joined) < 5 / TASKS


def test_tiled_join_balances_unmatched_hot_key_before_joining(wide_spark, monkeypatch):
    left = make_skewed_df(wide_spark, 9000, "left_id")
    right = wide_spark.range(1, 100).toDF("key")
    original_repartition = type(left).repartition
    repartitioned_dfs = []

    def repartition_spy(df, *args):
        repartitioned_dfs.append(original_repartition(df, *args))
        return repartitioned_dfs[-1]

    monkeypatch.setattr(joins, "TILE_SIDE", 16)
    monkeypatch.setattr(type(left), "repartition", repartition_spy)
    assert tiled_join(left, right, ["key"]).count() == 66
    assert max_partition_share(repartitioned_dfs[0]) < 3 / TASKS


def test_task_count_scales_with_row_count(wide_spark):
    expected = {0: 1, 2e5: 4, 3e7: TASKS, 9e7: 3 * TASKS, 1e15: MAX_TASK_WAVES * TASKS}
    assert {
        num_rows: tasks_for(wide_spark, num_rows) for num_rows in expected
    } == expected


def test_top_k_applies_partial_limit_before_shuffle(wide_spark):
    plan = get_physical_plan(
        top_k(
            make_skewed_df(wide_spark, 100, "score"),
            ["key"],
            ranking_order("score", "key"),
            4,
        )
    )
    assert "row_number(), 4, Partial" in plan


def test_scan_pushes_down_kind_filter_and_prunes_columns(spark, small_tables):
    plan = get_physical_plan(read_pairs(spark, small_tables, ["tag"]))
    assert "EqualTo(kind,tag)" in plan
    assert "ReadSchema: struct<post_id:bigint,kind:string,token:string>" in plan


def test_payload_is_parsed_once(spark, small_tables):
    messages = live_messages(
        read_table(spark, small_tables, "live_feed"), "author", "event_ms"
    )
    assert get_physical_plan(messages).count('_values":[') == 1


def test_large_feed_file_is_split_across_partitions(wide_spark, tmp_path):
    (tmp_path / "feed").write_text("".join(f'{{"text": "{i}"}}\n' for i in range(1000)))
    wide_spark.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    partition_shares = []
    writer = stream_feed_files(wide_spark, str(tmp_path)).writeStream.trigger(
        availableNow=True
    )
    writer.foreachBatch(
        lambda batch_df, _: partition_shares.append(max_partition_share(batch_df))
    ).start().awaitTermination()
    assert max(partition_shares) < 0.2


def spy_on_join_counts(monkeypatch, module):
    """Patch the module's `tiled_join` and return a list that collects the output row count of each call."""

    def tiled_join_spy(*args):
        joined = tiled_join(*args)
        join_counts.append(joined.count())
        return joined

    join_counts = []
    monkeypatch.setattr(module, "tiled_join", tiled_join_spy)
    return join_counts


@pytest.mark.parametrize("strength", ["1 + id / 4000", "1 + id % 3"])
def test_cosine_candidates_per_tag_are_bounded_when_all_tags_share_a_word(
    spark, monkeypatch, strength
):
    monkeypatch.setattr(neighbours, "LEADERS", 16)
    join_counts = spy_on_join_counts(monkeypatch, neighbours)
    vectors = spark.range(4000).selectExpr(
        "id", f"stack(2, -1L, double({strength}), id, 1D)"
    )
    assert (
        neighbours.cosine_neighbours(
            vectors.toDF("item", "feature", "value"), 10
        ).count()
        == 40_000
    )
    # Each tag joins with itself, and at most twice with each top-weighted tag: as a candidate, then to complete the score.
    assert sum(join_counts) <= (1 + 2 * 16) * 4000


def test_jaccard_candidates_per_tag_are_bounded_when_all_tags_share_an_author(
    spark, monkeypatch
):
    join_counts = spy_on_join_counts(monkeypatch, neighbours)
    for num_tags in (1000, 4000):
        tag_authors = spark.range(num_tags).selectExpr(
            "id", "explode(array_append(sequence(4 * id, 4 * id + 3), -1))"
        )
        assert (
            neighbours.jaccard_neighbours(
                tag_authors.toDF("item", "feature"), 5
            ).count()
            == 5 * num_tags
        )
    assert join_counts[1] < 4.4 * join_counts[0]


def test_factor_recommendations_prune_candidates_even_with_similar_vector_norms(
    spark, monkeypatch
):
    def make_vectors(key_col, num_rows):
        features_expr = "transform(sequence(0, 31), i -> if(i = id % 32, cos(id % 7 / 9), 0) + if(i = id % 31, 0.2, 0))"
        return spark.range(num_rows).selectExpr(
            f"string(id) AS {key_col}", "id", f"{features_expr} AS features"
        )

    join_counts = spy_on_join_counts(monkeypatch, author_factors)
    usage = spark.range(200).selectExpr("string(id) AS author_id", "'0' AS tag")
    assert (
        author_factors.recommend_by_factors(
            usage, make_vectors("author_id", 200), make_vectors("tag", 4000)
        ).count()
        == 2000
    )
    assert sum(join_counts) < 0.02 * 200 * 4000


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "job", [evaluation.holdout_evaluation, learning.learn_tag_classifier]
)
def test_time_split_does_not_materialise_interaction_log(
    spark, small_tables, tmp_path_factory, job
):
    session = spark.newSession()
    scratch_dir = tmp_path_factory.mktemp(job.__name__)
    session.conf.set(BROADCAST_SETTING, 0)
    with _use_scratch_folder(Folder(session, str(scratch_dir))):
        job(session, small_tables).count()
    tables = [pq.read_table(path) for path in scratch_dir.iterdir()]
    pair_table_sizes = [
        table.num_rows
        for table in tables
        if {"row_id", "token"} <= set(table.column_names)
    ]
    assert max(pair_table_sizes) < read_pairs(spark, small_tables).count() / 3


def test_limit_sweep_scores_each_interaction_once(spark, small_tables, monkeypatch):
    def scores_spy(scorer, pairs, *args, **kwargs):
        input_counts.append(pairs.count())
        return original_scores(scorer, pairs, *args, **kwargs)

    original_scores, input_counts = Scorer.scores, []
    monkeypatch.setattr(Scorer, "scores", scores_spy)
    limits.indicator_limit_sweep(spark, small_tables)
    assert input_counts == [read_pairs(spark, small_tables, MODEL_KINDS).count()]


def test_stop_words_are_filtered_before_pairing_with_tags(spark, small_tables):
    plan = get_physical_plan(training.stop_word_free_indicators(spark, small_tables))
    assert plan.index("Join type: LeftAnti") < plan.index("explode(tag")
