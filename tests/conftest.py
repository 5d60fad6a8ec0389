"""Shared Spark session and data fixtures. TEST_DATA_DIR is the directory containing sf0.001 to sf0.1."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from innledger.session import get_session
from innledger.sources.warehouse import Warehouse
from tests.support.odd_rows import build_edge_case_rows
from tests.support.tables import ARROW_SCHEMAS, read_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            # The tests run many small plans once each, so the optimising JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "2m",
            "spark.sql.codegen.cache.maxEntries": "5000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny_dir():
    return _get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return _get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _get_data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory):
    """Return a directory containing the smallest dataset with edge-case rows appended to each table."""
    edge_case_rows = build_edge_case_rows()
    tables = {
        name: read_rows(tiny_dir, name) + edge_case_rows[name] for name in ARROW_SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def started_cases():
    """Yield the module's futures, keyed by test case, and the thread pool used by `side_by_side`."""
    pool = ThreadPoolExecutor(max_workers=6)
    yield {}, pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, started_cases):
    """Provide a runner that submits `task(name)` for all selected cases of a test and returns this case's result.

    Small Spark jobs spend most of their time waiting, so running them concurrently is much faster.
    """
    futures, pool = started_cases

    def run_concurrently(task):
        for case in request.session.items:
            if case.function is request.function and case not in futures:
                futures[case] = pool.submit(task, case.callspec.params["name"])
        return futures[request.node].result()

    return run_concurrently
