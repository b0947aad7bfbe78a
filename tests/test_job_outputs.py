"""Tests for persisted job outputs and rerun behaviour. All messages are synthetic."""

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tagcue.operators.running_counts import RunningCounts
from tagcue.plans import (
    archive,
    associations,
    audits,
    collection,
    dictionaries,
    discovery,
    stored_model,
    training,
)
from tagcue.sources.folders import VersionedFolder
from tagcue.sources.models import ModelStore
from tagcue.sources.pair_files import pair_file_versions, read_lines
from tagcue.sources.tables import read_table
from tagcue.streaming import rollout
from tests.expected import EXPECTED_SQL, assert_job_result
from tests.odd_rows import START, TABLES, page, page_message, write_tables
from tests.support import assert_same_rows, query, rows_of


def published(folder, output, table):
    return folder.spark.read.parquet(
        (VersionedFolder(folder / output).current() / table).path
    )


def test_collection_writes_pair_lines_and_quarantines_bad_records(
    spark, folder, tmp_path
):
    valid_message = page_message(
        1, "Hot -- http://x", ["Oven!"], mentions=[9], place="New York"
    )
    pages = [
        (1, 1, START, page(valid_message, page_message(2, None))),
        (2, 1, START, "<html>"),
    ]
    collection.collect_pair_files(
        spark, write_tables(tmp_path, search_pages=pages), folder.path
    )
    assert rows_of(read_lines(pair_file_versions(folder).current())) == [
        ("user-friends.csv", "1,9"),
        ("user-ht.csv", "1,oven"),
        ("user-local.csv", "1,newyork"),
        ("user-local.csv", "2,None"),
        ("user-words.csv", "1,"),
        ("user-words.csv", "1,hot"),
    ]
    assert rows_of(published(folder, "pairs", "stopped_messages")) == [
        (1, 1, "2", "word", "no body")
    ]
    assert rows_of(published(folder, "pairs", "unreadable_pages")) == [
        (2, 1, START, "not a JSON object", "<html>")
    ]


def test_type_mismatch_does_not_affect_other_messages(spark, folder, tmp_path):
    base_message = page_message(1, "hot oven", ["Dough"], mentions=[9], place="Rome")
    entities = base_message.pop("entities")
    cases = [
        ({"actor": {"id": "hidden"}, "postedTime": [], "entities": 5}, 4, 5, None),
        ({"id": 1}, 0, 0, "mistyped"),
        ({"id": None, "actor": "x"}, 0, 0, "mistyped"),
        ({"actor": {"location": []}}, 0, 0, "mistyped"),
        ({"actor": {"location": {"displayName": True}}}, 0, 0, "mistyped"),
        ({"actor": None, "body": 0}, 0, 0, "missing"),
        ({"body": 0}, 1, 1, "mistyped"),
        ({"lists": []}, 2, 3, "mistyped"),
        ({"lists": entities | {"hashtags": [None, {"text": 7}]}}, 2, 3, "mistyped"),
        ({"lists": entities | {"hashtags": ["dough"]}}, 2, 3, "mistyped"),
        ({"lists": {"hashtags": [{}], "user_mentions": {}}}, 2, 3, "missing"),
        ({"lists": entities | {"user_mentions": [{"id": "9"}]}}, 3, 4, "mistyped"),
    ]
    response = page(
        *(base_message | {"lists": entities} | overrides for overrides, *_ in cases)
    )
    pages = read_table(
        spark,
        write_tables(tmp_path, search_pages=[(1, 1, START, response)]),
        "search_pages",
    )
    report = collection.collect(pages, folder, entities_field="lists")[
        "position", "stages", "line_count", "reason"
    ]
    assert_same_rows(
        rows_of(report), [(position, *case[1:]) for position, case in enumerate(cases)]
    )
    assert read_lines(pair_file_versions(folder).current()).count() == sum(
        line_count for _, _, line_count, _ in cases
    )


def test_interrupted_append_commits_no_rows(spark, folder, tmp_path, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    data_dir = write_tables(
        tmp_path, search_pages=[(1, 1, START, page(page_message(1, "hi")))]
    )
    pages = read_table(spark, data_dir, "search_pages")
    collection.collect(pages, folder)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(collection, "stopped_messages", interrupt)
        collection.collect(pages, folder, append=True)
    collection.collect(pages, folder, append=True)
    assert read_lines(pair_file_versions(folder).current(), ["word"]).count() == 2


def test_upsert_preserves_search_term_on_update_and_uses_keyword_on_insert(
    spark, folder, tmp_path
):
    page_row = (
        1,
        1,
        START + datetime.timedelta(days=1),
        page(page_message(1, "new"), page_message(2, "new")),
    )
    write_tables(
        tmp_path,
        posts=[(1, 1, START, START, "tea", "old", None, [], [])],
        search_pages=[page_row],
    )
    archive.upsert_post_archive(spark, str(tmp_path), folder.path, keyword="cake")
    assert rows_of(published(folder, "archive", "posts")["search_term", "body"]) == [
        ("cake", "new"),
        ("tea", "new"),
    ]


def test_assigns_topics_to_posts_with_only_frequent_words(spark, folder, tmp_path):
    interactions = [
        (post_id, "word", f"s{post_id % 5}w{i}", START)
        for post_id in range(6000)
        for i in range(4)
    ]
    topics = discovery.learn_post_topics(
        spark, write_tables(tmp_path, interactions=interactions), folder.path
    )
    subject_topics = rows_of(topics.select(col("post_id") % 5, "topic").distinct())
    assert len(subject_topics) == len({topic for _, topic in subject_topics}) == 5
    assert published(folder, "topics", "words").count() == 20 * discovery.TOPICS


def test_rejected_lines_are_written_with_their_reason(spark, folder, tmp_path):
    lines = [("user-ht.csv", line) for line in ("1,a", "1,", "1,a,b")]
    audits.audit_pair_files(
        spark, write_tables(tmp_path, pair_lines=lines), folder.path
    )
    assert rows_of(published(folder, "pair_audit", "rejected_lines")) == [
        ("user-ht.csv", "1,", "too few fields"),
        ("user-ht.csv", "1,a,b", "too many fields"),
    ]


def test_dangling_cells_are_quarantined(spark, folder, odd_tables):
    stored_model.load_stored_model(spark, odd_tables, folder.path)
    status_counts = (
        published(folder, "model_audit", "dangling_cells").groupBy("status").count()
    )
    assert rows_of(status_counts) == [("unknown_tag", 3), ("unknown_token", 1)]


@pytest.mark.parametrize(
    ("apply", "changes"),
    [(archive.upsert_posts, "search_pages"), (archive.purge_deleted, "live_feed")],
)
def test_archive_updates_are_idempotent(spark, folder, odd_tables, apply, changes):
    snapshots = [read_table(spark, odd_tables, "posts")]
    for _ in range(2):
        apply(
            snapshots[-1],
            read_table(spark, odd_tables, changes),
            VersionedFolder(folder / "archive"),
        )
        snapshots.append(published(folder, "archive", "posts"))
    assert rows_of(snapshots[0]) != rows_of(snapshots[1]) == rows_of(snapshots[2])


def test_retained_and_purged_counts_sum_to_input_count(spark, folder, odd_tables):
    removed_count = (
        archive.apply_delete_notices(spark, odd_tables, folder.path)
        .agg(F.sum("rows_removed"))
        .first()[0]
    )
    assert removed_count == 2
    assert published(folder, "purged_archive", "posts").count() + removed_count == len(
        TABLES["posts"]
    )


def test_archives_update_incrementally_across_runs(spark, folder, tmp_path):
    posts = [
        (post_id, 1, START, START, "pizza", "", None, [], []) for post_id in (1, 2, 3)
    ]
    for run in (1, 2):
        delete_notice = (
            run,
            START,
            f'{{"delete": {{"status": {{"id_str": "{run}"}}}}}}',
        )
        page_row = (run, run, START, page(page_message(10 + run, "new")))
        data_dir = write_tables(
            tmp_path / f"run{run}",
            posts=posts,
            live_feed=[delete_notice],
            search_pages=[page_row],
        )
        archive.upsert_post_archive(spark, data_dir, folder.path)
        archive.apply_delete_notices(spark, data_dir, folder.path)
    assert sorted(
        row.post_id for row in published(folder, "archive", "posts").collect()
    ) == [1, 2, 3, 11, 12]
    assert rows_of(published(folder, "purged_archive", "posts")) == posts[2:]


def test_extending_dictionary_preserves_existing_ordinals(spark, folder, tmp_path):
    def extend_with(*tokens):
        write_tables(
            tmp_path, interactions=[(1, "word", token, START) for token in tokens]
        )
        return dict(
            dictionaries.extend_dictionary(spark, str(tmp_path), folder.path)[
                "token", "ordinal"
            ].collect()
        )

    write_tables(tmp_path, model_dictionary=[(7, "word", "old")])
    first_ordinals = extend_with("old", "m", "n")
    second_ordinals = extend_with(*"abcxyz")
    assert first_ordinals.items() < second_ordinals.items()
    assert sorted(second_ordinals.values()) == list(range(7, 16))


def test_loads_single_keyword_model(spark, folder, odd_tables):
    models = rows_of(training.keyword_models(spark, odd_tables, folder.path))
    for term in ("Pizza", "", "a/b=c %", "007"):
        assert (
            []
            != rows_of(training.load_keyword_model(folder, term))
            == [row for row in models if row[0] == term]
        )


def test_backfills_single_day_of_rolling_models(spark, folder, odd_tables):
    day = datetime.date(2024, 3, 24)
    expected = [
        row
        for row in query(odd_tables, EXPECTED_SQL["rolling_week_indicators"])
        if row[0] == day
    ]
    assert expected
    assert_same_rows(
        rows_of(training.rolling_week_indicators(spark, odd_tables, folder.path, day)),
        expected,
    )


def test_daily_loads_merge_exactly_once_across_failures_and_reruns(
    spark, folder, odd_tables, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    associations.merge_daily_counts(
        spark, odd_tables, folder.path, last_day=datetime.date(2024, 3, 19)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RunningCounts, "_increments", interrupt)
        associations.merge_daily_counts(
            spark, odd_tables, folder.path, last_day=datetime.date(2024, 3, 22)
        )
    for _ in range(2):
        assert_job_result(
            "merge_daily_counts",
            associations.merge_daily_counts(spark, odd_tables, folder.path),
            odd_tables,
        )


def test_merge_with_late_arriving_data_matches_full_recompute(spark, folder, tmp_path):
    def append_and_merge(*pairs):
        interactions = [
            (post_id, kind, token, START + datetime.timedelta(days=day))
            for day, post_id, kind, token in pairs
        ]
        return associations.merge_daily_counts(
            spark, write_tables(tmp_path, interactions=interactions), folder.path
        )

    append_and_merge(
        (1, 1, "tag", "a"), (3, 1, "word", "x"), (3, 2, "tag", "a"), (3, 2, "word", "y")
    )
    counts = append_and_merge(
        (3, 3, "tag", "a"), (3, 3, "word", "y"), (1, 1, "word", "x"), (0, 2, "tag", "b")
    )
    assert assert_job_result("merge_daily_counts", counts, tmp_path) == 5


def test_pipeline_resumes_from_first_incomplete_stage(
    spark, folder, odd_tables, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    for stage in ("train", "Recommender"):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(rollout, stage, interrupt)
            rollout.pages_to_live_recommendations(spark, odd_tables, folder.path)
    result = rollout.pages_to_live_recommendations(spark, odd_tables, folder.path)
    assert_job_result("pages_to_live_recommendations", result, odd_tables)
    assert (
        pair_file_versions(folder).numbers()
        == ModelStore(folder).versions.numbers()
        == [1]
    )
