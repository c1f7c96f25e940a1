"""Shared fixtures. `TEST_DATA_DIR` points to the sample tables at several scale factors."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import write_tables
from zonecast.queries.catalog import QUERIES
from zonecast.session import HOT_KEY_MIN_ROWS_CONF, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "6g",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_TABLE_SETS", "sf0.01 awkward").split()
)
def data_dir(request, data_root, awkward_dir) -> str:
    """Parametrize over subdirectories of `TEST_DATA_DIR` and the generated edge-case tables."""
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings):
    """Force large-input plans: hot-key handling, no auto-broadcast, no partition coalescing."""
    settings(
        {
            HOT_KEY_MIN_ROWS_CONF: "1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def finished_queries() -> dict:
    return {}


@pytest.fixture
def query_result(request, spark, finished_queries, name):
    """Return a function that maps a data directory to the result of query `name` as an Arrow table.

    Query planning dominates runtime on small tables, so a test's first parametrized case runs the
    queries for all its cases concurrently. Each case then retrieves its own result or exception.
    """

    def run_query(query_name: str, data_dir: str):
        return QUERIES[query_name](spark, data_dir).toArrow()

    def get_result(data_dir: str):
        key = (request.function, data_dir)
        if key not in finished_queries:
            cases = (
                case
                for case in request.session.items
                if case.function is request.function
            )
            query_names = dict.fromkeys(case.callspec.params["name"] for case in cases)
            with ThreadPoolExecutor(6) as pool:
                finished_queries[key] = {
                    n: pool.submit(run_query, n, data_dir) for n in query_names
                }
        return finished_queries[key].pop(name).result()

    return get_result
