import os
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from ledgerward.cli import discover_jobs
from ledgerward.session import build_session
from tests.awkward_data import write_edge_case_tables
from tests.helpers import LARGE_TABLE_CONF, session_settings


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving to catch timestamps that are not kept timezone-naive.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("ledgerward tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), n_rows=900)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), n_rows=0)


@pytest.fixture(scope="module")
def job_runs(request, spark, tmp_path_factory) -> dict:
    """Speed up a module's selected tests that use the `run` fixture by running their jobs concurrently."""

    def submit_job(name, data, with_output=False, settings=None):
        session = spark.newSession()
        source = request.getfixturevalue(data)
        output = tmp_path_factory.mktemp(name) if with_output else None
        for key, value in (settings or {}).items():
            session.conf.set(key, value)

        def run_job():
            result = discover_jobs()[name](session, source, output and str(output))
            folder = output and output / name
            return SimpleNamespace(
                source=source, result=result, table=result.toArrow(), folder=folder
            )

        return pool.submit(run_job)

    tests = [test for test in request.session.items if test.module is request.module]
    with ThreadPoolExecutor(6) as pool:
        return {
            test: submit_job(**test.callspec.params)
            for test in tests
            if "run" in test.fixturenames
        }


@pytest.fixture
def run(request, job_runs, name, data) -> SimpleNamespace:
    """Return the `source`, `result`, Arrow `table` and output `folder` of job `name`.

    `data` names the input folder fixture. Tests may also parametrize `with_output` and `settings`.
    """
    return job_runs[request.node].result()


@pytest.fixture
def large_table_paths(spark):
    with session_settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_path(request):
    """Parametrize a test over the small-table and large-table execution strategies."""
    if request.param == "large":
        request.getfixturevalue("large_table_paths")
