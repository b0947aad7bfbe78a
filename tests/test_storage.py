"""Test read consistency of versioned folders, batch logs and scratch storage after failures and replays."""

import datetime
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tagcue.sources import logs
from tagcue.sources.folders import VersionedFolder
from tagcue.sources.logs import BatchLog, MergedTable
from tagcue.sources.models import DICTIONARY_SCHEMA, DailyModelStore, Model, ModelStore
from tagcue.sources.scratch import (
    CHECKPOINT_SETTING,
    RollingScratch,
    get_shared_folder,
    short_lived_scratch,
    store,
)
from tests.support import rows_of


def test_uncommitted_version_never_becomes_current(spark, folder):
    versions = VersionedFolder(folder)
    versions.publish(rows=spark.range(1))
    with pytest.raises(InterruptedError), versions.publishing() as staging:
        (staging / "rows").write(spark.range(5))
        raise InterruptedError
    assert rows_of((versions.current() / "rows").read("id bigint")) == [(0,)]


def test_concurrent_writers_cannot_publish_same_version(spark, folder):
    versions = VersionedFolder(folder)
    with pytest.raises(FileExistsError), versions.publishing():
        versions.publish(rows=spark.range(1))
    assert versions.numbers() == [1]


def test_batch_log_append_is_idempotent(spark, folder):
    log = BatchLog(folder, "id bigint")
    for batch_id in (0, 1, 1, 2):
        log.append(batch_id, spark.range(batch_id, batch_id + 1))
    assert rows_of(log.read()) == [(0,), (1,), (2,)]
    assert rows_of(log.read(before=2)) == [(0,), (1,)]


def make_counter_table(folder):
    return MergedTable(
        folder,
        "id bigint, n bigint",
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
    )


def test_merge_is_idempotent_and_defers_compaction(spark, folder):
    table = make_counter_table(folder)
    for batch_id, num_rows in [(0, 5000), (1, 2), (1, 2), (2, 2), (3, 9000), (4, 1)]:
        table.merge(batch_id, spark.range(num_rows).withColumn("n", lit(1)))
    assert rows_of(table.read().groupBy("n").count()) == [
        (1, 4000),
        (2, 4998),
        (4, 1),
        (5, 1),
    ]
    assert table.superseded() == []


def test_merged_table_deletes_only_own_parts_not_needed_for_replay(
    spark, folder, monkeypatch
):
    def merge_batches(table, *batch_ids):
        for batch_id in batch_ids:
            table.merge(batch_id, spark.range(1).withColumn("n", lit(1)))

    monkeypatch.setattr(logs, "PARTS_PER_COMPACTION", 2)
    merge_batches(make_counter_table(folder), 0)
    table = make_counter_table(folder)
    merge_batches(table, 1, 2, 3)
    assert rows_of(table.uncombined(before=3)) == [(0, 1), (0, 2)]
    merge_batches(table, 4)
    assert (folder.numbers_of("batch"), table.superseded()) == (
        [0, 3, 4],
        [folder / "batch=0"],
    )
    assert rows_of(table.read()) == [(0, 5)]


def test_model_store_round_trips_and_rejects_incomplete_dictionary(spark, folder):
    cells = [("tag", "oven", "dough", 1.5), ("word", "oven", "dough", 2.5)]
    indicators = spark.createDataFrame(cells, ["kind", "item", "token", "weight"])
    entries = [("tag", "dough", 0), ("tag", "oven", 1), ("word", "dough", 0)]
    model_store = ModelStore(folder)
    model_store.publish(
        Model(indicators, spark.createDataFrame(entries, DICTIONARY_SCHEMA))
    )
    with pytest.raises(ValueError, match="do not resolve"):
        model_store.publish(
            Model(indicators, spark.createDataFrame(entries[:2], DICTIONARY_SCHEMA))
        )
    assert (
        rows_of(model_store.load().indicators),
        rows_of(model_store.load().dictionary),
    ) == (cells, entries)


def test_republishing_overwrites_only_specified_days(spark, folder):
    day1, day2, day3 = days = [
        datetime.date(2024, 3, day_of_month) for day_of_month in (1, 2, 3)
    ]
    model_store = DailyModelStore(folder, "day date, tag string")
    model_store.publish(
        spark.createDataFrame([(day, "old") for day in days], model_store.schema), days
    )
    model_store.publish(
        spark.createDataFrame([(day2, "new")], model_store.schema), [day2, day3]
    )
    assert rows_of(model_store.load(days)) == [(day1, "old"), (day2, "new")]


def get_first_file(stored):
    return Path(urlparse(stored.rows.inputFiles()[0]).path)


def test_rolling_scratch_deletes_previous_generation(spark):
    scratch = RollingScratch(spark)
    state = store(spark.range(3))
    files = []
    for _ in range(3):
        with scratch.next():
            state = store(state.rows.withColumn("id", col("id") + 1))
        files.append(get_first_file(state))
    assert [file.exists() for file in files] == [False, False, True] and rows_of(
        state.rows
    ) == [(3,), (4,), (5,)]


def test_short_lived_scratch_uses_shared_folder_and_deletes_only_own_files(spark):
    outer_file = get_first_file(store(spark.range(3)))
    with short_lived_scratch(spark):
        scoped_file = get_first_file(store(spark.range(3)))
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get(CHECKPOINT_SETTING)
        )
    assert outer_file.exists() and not scoped_file.exists()


def test_task_retry_does_not_duplicate_rows_or_metrics(spark):
    def fail_first_attempt(batches):
        for i, batch in enumerate(batches):
            if i == 3 and TaskContext.get().attemptNumber() == 0:
                raise InterruptedError
            yield batch

    stored = store(
        spark.range(100_000, numPartitions=2).mapInArrow(
            fail_first_attempt, "id bigint"
        ),
        total=F.sum("id"),
    )
    assert (stored.count, stored.rows.count(), stored.metrics["total"]) == (
        100_000,
        100_000,
        sum(range(100_000)),
    )


def test_cluster_requires_shared_checkpoint_folder():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_folder(cluster_session)
