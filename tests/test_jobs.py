"""Tests that validate every job against an independent reference implementation."""

import pytest

from tagcue.catalogue import get_all_jobs
from tests import guarantees
from tests.expected import assert_job_result
from tests.support import rows_of

JOBS = get_all_jobs()

pytestmark = pytest.mark.concurrent


@pytest.mark.parametrize("name", JOBS)
def test_on_sample_tables(spark, small_tables, name):
    assert_job_result(name, JOBS[name](spark, small_tables), small_tables)


@pytest.mark.parametrize("name", JOBS)
def test_on_edge_case_tables(spark, odd_tables, name):
    assert assert_job_result(name, JOBS[name](spark, odd_tables), odd_tables) > 0


@pytest.mark.parametrize("name", JOBS)
def test_with_broadcast_disabled_and_hot_keys_split(cramped_spark, odd_tables, name):
    assert (
        assert_job_result(name, JOBS[name](cramped_spark, odd_tables), odd_tables) > 0
    )


@pytest.mark.parametrize("name", JOBS)
def test_on_empty_tables(spark, empty_tables, name):
    assert_job_result(name, JOBS[name](spark, empty_tables), empty_tables)


@pytest.mark.parametrize(
    ("name", "large", "least", "most"),
    [
        ("learn_author_tag_factors", True, 1.1, float("inf")),
        ("learn_author_tag_factors", False, 0.5, float("inf")),
        ("learn_tag_classifier", False, 1.5, float("inf")),
        ("learn_post_topics", False, 1.5, float("inf")),
        ("learn_author_segments", False, 0, 0.95),
    ],
)
def test_model_quality_against_baselines(
    spark, tables, large_tables, name, large, least, most
):
    data_dir = large_tables if large else tables
    assert (
        least
        <= getattr(guarantees, name)(rows_of(JOBS[name](spark, data_dir)), data_dir)
        <= most
    )
