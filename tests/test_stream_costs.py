"""Test that micro-batch reads scale with batch size, not stream history. All messages are synthetic."""

import uuid

import pytest

from tagcue.sources.folders import Folder
from tagcue.sources.models import read_serving_model
from tagcue.sources.tables import read_table
from tagcue.streaming import authors, ingestion, monitoring
from tests.odd_rows import feed_time, live_message, write_tables

JOBS = {
    "harvest": lambda folder, model: ingestion.LivePairCollector(folder),
    "tag counts": lambda folder, model: ingestion.TagCooccurrenceCounter(folder),
    "top tags": lambda folder, model: monitoring.TopTagsMonitor(folder),
    "sessions": authors.SessionRecommender,
    "adoption": authors.AdoptionTracker,
}


def record(number):
    """Build a feed record. Author 1 always posts within the session gap, so their session never closes."""
    minute = 10 * number
    author_id = 1 if number % 2 else 2 + number % 9
    return (
        number,
        feed_time(minute),
        live_message(number, "pizza flour", ["oven", "goal"], author_id, minute),
    )


def measure_rows_read(spark, action):
    """Run the action and return the total number of rows its tasks read from files."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    action()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("name", JOBS)
def test_very_late_record_does_not_trigger_full_history_scan(
    spark, odd_tables, tmp_path_factory, name
):
    def process_batch(job, batch_id, record_ids):
        data_dir = write_tables(
            tmp_path_factory.mktemp(uuid.uuid4().hex),
            live_feed=list(map(record, record_ids)),
        )
        batch_df = job.prepare(read_table(spark, data_dir, "live_feed"))
        return measure_rows_read(spark, lambda: job.absorb(batch_df, batch_id))

    def measure_batch_reads(history_size):
        job = JOBS[name](
            Folder(spark, str(tmp_path_factory.mktemp(uuid.uuid4().hex))), model
        )
        process_batch(job, 0, range(1, history_size))
        return process_batch(job, 1, [0, *range(history_size, history_size + 20)])

    model = read_serving_model(spark, odd_tables)
    assert 0 < measure_batch_reads(24_000) < 1.5 * measure_batch_reads(6000)
