import inspect
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tagcue.operators import baskets, joins, least_squares, model_layouts, neighbours
from tagcue.session import build_local_session
from tagcue.sources.folders import Folder
from tagcue.sources.scratch import BROADCAST_SETTING, CHECKPOINT_SETTING
from tests import odd_rows

CONCURRENT_CASES = 6
_OUTCOME = pytest.StashKey()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run the cases of a test marked `concurrent` in a thread pool, since small Spark jobs are mostly idle.

    All cases share the first case's fixtures. Each is still reported separately.
    """
    if not pyfuncitem.get_closest_marker("concurrent"):
        return None
    if _OUTCOME not in pyfuncitem.stash:
        test_func = pyfuncitem.function
        fixtures = {
            name: pyfuncitem.funcargs[name]
            for name in inspect.signature(test_func).parameters
        }
        with ThreadPoolExecutor(CONCURRENT_CASES) as pool:
            for case in pyfuncitem.session.items:
                if case.function is test_func:
                    case.stash[_OUTCOME] = pool.submit(
                        test_func, **fixtures | case.callspec.params
                    )
    pyfuncitem.stash[_OUTCOME].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[8, 2]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.retainedJobs": "5000",
        "spark.ui.retainedStages": "5000",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "2",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Days and hours must be in UTC regardless of the session time zone, so test with an unusual offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_local_session(8, settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cramped_spark(spark, monkeypatch):
    """Return a session that forces small inputs through the large-scale code paths: salting, splitting and tiling."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(baskets, "BASKET_PAIRS", 40)
    monkeypatch.setattr(joins, "TILE_SIDE", 8)
    monkeypatch.setattr(joins, "SAMPLED_ROWS_PER_SALT", 20)
    monkeypatch.setattr(least_squares, "RATINGS_PER_PART", 8)
    monkeypatch.setattr(model_layouts, "CELLS_PER_SHARD", 100)
    monkeypatch.setattr(neighbours, "LEADERS", 3)
    monkeypatch.setattr(neighbours, "PRUNING_GAIN", 1)
    monkeypatch.setattr(neighbours, "ITEMS_PER_TILE", 8)
    return session


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return odd_rows.write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.TABLES)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return odd_rows.write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(odd_rows.TABLES, [])
    )


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "out"))
