"""Test streaming jobs across multiple micro-batches, crashes and restarts. All messages are synthetic."""

import random
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from tagcue.catalogue import get_all_jobs
from tagcue.plans.training import fit_model
from tagcue.session import BATCH_SIZE_SETTING
from tagcue.sources import logs
from tagcue.sources.folders import Folder, VersionedFolder
from tagcue.sources.models import (
    DICTIONARY_SCHEMA,
    Model,
    ModelStore,
    read_serving_model,
)
from tagcue.sources.pair_files import read_lines, to_pairs
from tagcue.sources.tables import read_table, stream_table
from tagcue.sql_parts import (
    FEED_CTES,
    MODEL_CTES,
    best,
    pairs_from_lines,
    scores,
    training_ctes,
)
from tagcue.streaming import authors, monitoring, serving, unlearning
from tagcue.streaming.rollout import DailyRecommender, ReloadingRecommender
from tests.expected import assert_job_result
from tests.odd_rows import START, TABLES, feed_time, live_message, write_tables
from tests.support import assert_matches_sql, rows_of

STREAMING_JOBS = {
    name: job
    for name, job in get_all_jobs().items()
    if job.__module__.startswith("tagcue.streaming")
}
ORDER_DEPENDENT_JOBS = {"stream_daily_model_swap", "stream_unknown_tags"}
SINGLE_CELL_MODEL = {
    "model_dictionary": [(0, "tag", "oven"), (1, "word", "pizza")],
    "model_cells": [(0, 1, 2.0)],
}


@pytest.fixture
def crashes(monkeypatch):
    """Force compaction in micro-batch 1 of every stream and inject a crash after each output that batch publishes."""
    original_publishing = Folder.publishing

    @contextmanager
    def publish_then_crash(folder, name):
        with original_publishing(folder, name) as staging:
            yield staging
        if name == "batch=1":
            raise InterruptedError("crash for the test")

    monkeypatch.setattr(Folder, "publishing", publish_then_crash)
    monkeypatch.setattr(logs, "PARTS_PER_COMPACTION", 2)


def run_until_done(job, *args):
    while True:
        try:
            return job(*args)
        except (StreamingQueryException, InterruptedError) as exc:
            assert "crash for the test" in str(exc)


@pytest.mark.concurrent
@pytest.mark.usefixtures("crashes")
@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_result_is_unaffected_by_batching_crashes_and_restarts(
    spark, tmp_path_factory, name
):
    data_dir, out_dir = (
        str(tmp_path_factory.mktemp(f"{name}-{suffix}")) for suffix in ("in", "out")
    )
    source_table = (
        "search_pages" if name == "stream_collect_interactions" else "live_feed"
    )
    write_tables(
        data_dir,
        **{table: rows for table, rows in TABLES.items() if table != source_table},
    )
    records = sorted(TABLES[source_table], key=lambda record: record[1])
    if name not in ORDER_DEPENDENT_JOBS:
        random.Random(8).shuffle(records)
    for i in range(3):
        write_tables(
            data_dir,
            **{
                source_table: records[
                    i * len(records) // 3 : (i + 1) * len(records) // 3
                ]
            },
        )
        result = run_until_done(STREAMING_JOBS[name], spark, data_dir, out_dir)
    assert assert_job_result(name, result, data_dir) > 0
    if name == "stream_harvest_pairs":
        exported_pairs = to_pairs(
            read_lines(Folder(spark, out_dir) / "harvest" / "pairs")
        )
        assert rows_of(exported_pairs) == rows_of(result.drop("first_received_at"))


def test_running_scorer_reloads_newly_published_model(spark, folder, tmp_path):
    def publish_model(tag):
        cells = spark.createDataFrame(
            [("word", tag, "pizza", 1.0)], ["kind", "item", "token", "weight"]
        )
        model_store.publish(
            Model(
                cells,
                spark.createDataFrame(
                    [("tag", tag, 0), ("word", "pizza", 0)], DICTIONARY_SCHEMA
                ),
            )
        )

    def append_record(record_id):
        return write_tables(
            tmp_path,
            live_feed=[(record_id, feed_time(0), live_message(record_id, "pizza"))],
        )

    model_store = ModelStore(folder)
    publish_model("old")
    job = ReloadingRecommender(folder / "serving", model_store)
    query = job.start(
        stream_table(spark, append_record(1), "live_feed"), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        publish_model("new")
        for record_id in (2, 3):
            append_record(record_id)
            # The first call may return after a trigger that listed the folder before the file was written.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(job.result()) == [
        (1, "old", 1.0, 1, 1),
        (2, "new", 1.0, 1, 2),
        (3, "new", 1.0, 1, 2),
    ]


def test_loading_retrained_model_deletes_previous_model_scratch_files(
    spark, folder, odd_tables, tmp_path
):
    def score_records(records):
        return job.catch_up(
            stream_table(spark, write_tables(tmp_path, live_feed=records), "live_feed")
        )

    model_store = ModelStore(folder)
    model_store.publish(read_serving_model(spark, odd_tables))
    job = ReloadingRecommender(folder / "serving", model_store)
    old_model_file = Folder(spark, job.scorer.scorer.cells.rows.inputFiles()[0])
    score_records(TABLES["live_feed"][:100])
    model_store.publish(
        fit_model(to_pairs(read_table(spark, odd_tables, "pair_lines")))
    )
    expected_sql = f"""
        WITH {MODEL_CTES}, {FEED_CTES}, {training_ctes("fresh", pairs_from_lines("pair_lines"), cut=500)}
        SELECT row_id AS record_id, item AS tag, score, rank, 1::BIGINT AS model_version
        FROM {best(scores("live WHERE row_id < 100"))}
        UNION ALL SELECT *, 2 FROM {best(scores("live WHERE row_id >= 100", "fresh"))}"""
    assert_matches_sql(
        score_records(TABLES["live_feed"][100:]), expected_sql, odd_tables
    )
    assert not old_model_file.exists()


def stream_unordered_backlog(spark, data_dir):
    """Return a stream that reads the edge-case feed as three out-of-order micro-batches."""
    session = spark.newSession()
    records = TABLES["live_feed"]
    session.conf.set(BATCH_SIZE_SETTING, 1)
    for i in range(3):
        write_tables(data_dir, live_feed=records[i::3])
    return stream_table(session, str(data_dir), "live_feed")


def test_daily_recommender_handles_unordered_backlog_and_reports_late_records(
    spark, folder, tmp_path
):
    job = DailyRecommender(folder)
    feed = stream_unordered_backlog(spark, tmp_path)
    assert_job_result("stream_daily_model_swap", job.catch_up(feed), tmp_path)
    days = sorted(
        {str(received_at.date()) for _, received_at, _ in TABLES["live_feed"]}
    )
    versions = map(job.models.versions.version, job.models.versions.numbers())
    assert [version.values_of("model") for version in versions] == [
        [day] for day in days[:-1]
    ]
    assert (job.messages.latest(), rows_of(job.late())) == (2, [])
    write_tables(
        tmp_path,
        live_feed=[(9000, feed_time(200), live_message(9000, "flour yeast keeper"))],
    )
    assert job.catch_up(feed).where("record_id = 9000").count() > 0
    assert rows_of(job.late()) == [(9000, feed_time(200).date())]


def test_alerts_handle_unordered_backlog_and_are_corrected_by_late_records(
    spark, folder, odd_tables, tmp_path
):
    job = monitoring.UnknownTagMonitor(
        folder, read_table(spark, odd_tables, "model_dictionary")
    )
    feed = stream_unordered_backlog(spark, tmp_path)
    assert_job_result("stream_unknown_tags", job.catch_up(feed), odd_tables)
    assert (job.pioneers.latest(), rows_of(job.corrections.read())) == (2, [])
    write_tables(
        tmp_path,
        live_feed=[
            (9000, feed_time(-99), live_message(9000, "", ["league"], author=9000))
        ],
    )
    assert_job_result("stream_unknown_tags", job.catch_up(feed), odd_tables)
    assert rows_of(job.corrections.read().drop("alert_at")) == [
        ("league", feed_time(-99))
    ]


def test_long_running_job_finalises_results_after_each_batch(
    spark, folder, odd_tables, tmp_path
):
    def append_records(*author_ids):
        records = [
            (author, feed_time(author), live_message(author, "", ["novel"], author))
            for author in author_ids
        ]
        return write_tables(tmp_path, live_feed=records)

    job = monitoring.UnknownTagMonitor(
        folder, read_table(spark, odd_tables, "model_dictionary")
    )
    query = job.start(
        stream_table(spark, append_records(1, 2), "live_feed"),
        interval="100 milliseconds",
    )
    try:
        append_records(3)
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(job.result()) == [("novel", feed_time(1), feed_time(3))]


def test_deleted_post_is_removed_from_model_and_dictionary_exactly_once(
    spark, folder, tmp_path
):
    contents = [
        ("flour", "dough"),
        ("flour secret", "dough"),
        ("keeper", "goal"),
        ("gone", "gone"),
    ]
    posts = [
        (i, 1, START, START, "pizza", body, None, [tag], [])
        for i, (body, tag) in enumerate(contents)
    ]
    write_tables(tmp_path, posts=posts)
    for run, deleted_ids in enumerate([(1, 3), (1, 99)]):
        delete_events = [
            (100 * run + i, START, f'{{"delete": {{"status": {{"id_str": "{i}"}}}}}}')
            for i in deleted_ids
        ]
        result = unlearning.stream_unlearn_deleted_posts(
            spark, write_tables(tmp_path, live_feed=delete_events), folder.path
        )
    assert rows_of(result["token", "together", "withdrawn"]) == [
        ("flour", 1, 1),
        ("keeper", 1, 0),
    ]
    dictionary = ModelStore(folder / "unlearning").load().dictionary
    assert rows_of(dictionary.select("token")) == [
        ("dough",),
        ("flour",),
        ("goal",),
        ("keeper",),
    ]


def test_late_message_merges_two_sessions(spark, folder, tmp_path):
    def ingest_and_get_sessions(*minutes):
        records = [
            (minute, feed_time(5000), live_message(minute, "pizza", minute=minute))
            for minute in minutes
        ]
        result = authors.stream_session_recommendations(
            spark, write_tables(tmp_path, live_feed=records), folder.path
        )
        return sorted(
            rows_of(result.select("session_start", "session_end", "message_count"))
        )

    write_tables(tmp_path, **SINGLE_CELL_MODEL)
    assert ingest_and_get_sessions(0, 30) == [
        (feed_time(0), feed_time(0), 1),
        (feed_time(30), feed_time(30), 1),
    ]
    assert ingest_and_get_sessions(29, -29) == [(feed_time(-29), feed_time(30), 4)]


def test_reports_are_written_as_text_and_replaced_on_fresh_start(
    spark, folder, tmp_path
):
    payload = live_message(1, "Hot pizza!", ["Yum"])
    write_tables(tmp_path, live_feed=[(1, feed_time(0), payload)], **SINGLE_CELL_MODEL)
    for fresh_start in (False, True):
        serving.stream_message_reports(spark, str(tmp_path), folder.path, fresh_start)
    runs = VersionedFolder(folder / "reports")
    assert runs.numbers() == [1, 2]
    assert [
        row.value for row in spark.read.text((runs.current() / "text").path).collect()
    ] == [
        serving.REPORT_SEPARATOR,
        f"payload: {payload}",
        "words: hot pizza",
        "known words: pizza",
        "hashtags used: yum",
        "hashtags recommended:",
        "(oven : 2.000000)",
        serving.REPORT_SEPARATOR,
    ]


def test_malformed_records_are_quarantined(spark, folder, tmp_path):
    records = [
        (1, feed_time(0), '{"text": "cut'),
        (2, feed_time(0), " "),
        (3, feed_time(0), live_message(3, "ok")),
    ]
    job = monitoring.FeedHealthMonitor(folder)
    job.catch_up(
        stream_table(spark, write_tables(tmp_path, live_feed=records), "live_feed")
    )
    assert rows_of(job.quarantine.read()) == records[:1]


def test_top_tags_deduplicates_authors_across_batches_and_logs_late_records(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(BATCH_SIZE_SETTING, 1)
    job = monitoring.TopTagsMonitor(Folder(session, str(tmp_path / "out")))
    for first_id, event_minute, received_minute in [
        (0, 0, 60),
        (10, 0, 61),
        (20, 3000, 3000),
    ]:
        for record_id in (first_id, first_id + 1):
            payload = live_message(
                record_id, "", ["oven"], author=first_id + 1, minute=event_minute
            )
            write_tables(
                tmp_path, live_feed=[(record_id, feed_time(received_minute), payload)]
            )
        query = job.start(stream_table(session, str(tmp_path), "live_feed"))
        query.awaitTermination()
        assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 2
        assert query.lastProgress.stateOperators == []
    assert_job_result("stream_top_tags", job.result(), tmp_path)
    assert rows_of(job.late.read().select("record_id")) == [(10,), (11,)]
