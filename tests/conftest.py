import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from skyledger.plans.store import Store
from skyledger.queries.equivalent_sql import equivalent_sql
from skyledger.queries.index import QUERIES
from skyledger.session import CHECKPOINT_SETTING, build_session, local_settings
from tests import awkward_tables
from tests.comparing import run_sql

_SCENARIO_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession that retries failed tasks, as a cluster would."""
    overrides = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.master": "local[8, 2]",
    }
    session = build_session(local_settings(8) | overrides)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Yield a setter for Spark config values and restore the originals on teardown."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


class _TableFolders(dict):
    def __missing__(self, size):
        """Resolve a scale factor's folder lazily, so only tests that use one need ``TEST_DATA_DIR``."""
        return str(Path(os.environ["TEST_DATA_DIR"], size))


@pytest.fixture(scope="session")
def table_folders(tmp_path_factory):
    """Map dataset names to input folders, covering the provided scale factors and two generated datasets."""
    datasets = {"awkward": awkward_tables.generate_tables(seed=7), "empty": {}}
    return _TableFolders(
        {
            name: str(
                awkward_tables.write(tmp_path_factory.mktemp(name), datasets[name])
            )
            for name in datasets
        }
    )


@pytest.fixture(scope="session")
def background(spark):
    """Yield a helper that runs ``func(session, *args)`` in a thread pool, as one small job leaves most cores idle."""
    # Use a separate session to isolate these jobs from config changes made by tests.
    isolated_session = spark.newSession()
    pool = ThreadPoolExecutor(max_workers=4)
    yield lambda func, *args: pool.submit(func, isolated_session, *args)
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session", autouse=True)
def running_queries(request, background, table_folders):
    """Submit the queries of all selected tests up front and return their futures."""
    cases = dict.fromkeys(
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in request.session.items
        if "result" in item.fixturenames
    )

    def run_query(spark, query, tables):
        return QUERIES[query](spark, table_folders[tables]).toArrow()

    return {case: background(run_query, *case) for case in cases}


@pytest.fixture(scope="session", autouse=True)
def running_scenarios(request, background, tmp_path_factory):
    """Start all selected tests marked ``scenario`` in the background, each with its own store."""

    def run_scenario(spark, test_func, folder):
        test_func(spark, Store(spark, str(folder / "store")))

    for item in request.session.items:
        if item.get_closest_marker("scenario"):
            item.stash[_SCENARIO_KEY] = background(
                run_scenario, item.obj, tmp_path_factory.mktemp("scenario")
            )


def pytest_pyfunc_call(pyfuncitem):
    """Wait for a scenario test's background run instead of calling the test again."""
    if _SCENARIO_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_SCENARIO_KEY].result()
    return True


def pytest_collection_modifyitems(items):
    """Order tests that wait on background jobs last, so the others run in the meantime."""
    items.sort(
        key=lambda item: "result" in item.fixturenames
        or item.get_closest_marker("scenario") is not None
    )


@pytest.fixture
def result(running_queries, query, tables):
    """Return the query result for the test's ``query`` and ``tables`` parameters as an Arrow table."""
    return running_queries[query, tables].result()


@pytest.fixture
def accepted(table_folders, tables):
    """Return the accepted flights in the ``tables`` dataset as a pandas DataFrame, computed without Spark."""
    statement = f"""
        SELECT *, arrival IS NOT NULL AS has_arrival, (arrival >= 15) IS TRUE AS is_delayed,
            departure IS NOT NULL AS has_departure, (departure >= 15) IS TRUE AS left_late
        FROM (SELECT * EXCLUDE (raw, reasons) FROM ({equivalent_sql("accepted")}))"""
    return run_sql(statement, table_folders[tables]).to_pandas()
