"""Helpers for comparing job output with reference SQL and expected rows."""

import io
import math
import uuid
from contextlib import redirect_stdout
from pathlib import Path

import duckdb

from tagcue.sources.scratch import BROADCAST_SETTING


def connect(data_dir):
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    conn = duckdb.connect()
    conn.sql("SET timezone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        conn.sql(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return conn


def query(data_dir, sql):
    return connect(data_dir).sql(sql).fetchall()


def rows_of(frame):
    """Collect a DataFrame as tuples in a deterministic order."""
    return _to_sorted_rows(frame.toArrow())


def assert_same_rows(actual, expected):
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(frame, sql, data_dir):
    """Assert that column names, types and rows match a DuckDB query, and return the row count."""
    actual = frame.toArrow()
    expected = connect(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_to_sorted_rows(actual), _to_sorted_rows(expected))
    return actual.num_rows


def get_physical_plan(frame):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        frame.explain("formatted")
    return buffer.getvalue()


def without_broadcasts(spark):
    """Return a new session that treats every table as too large to broadcast."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def measure_shuffle_writes(spark, action):
    """Run `action` and return its result, shuffle bytes written and shuffle records written."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    result = action()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    shuffle_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    return result, shuffle_bytes, sum(stage.shuffleWriteRecords() for stage in stages)


def _to_sorted_rows(table):
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def _row_sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
