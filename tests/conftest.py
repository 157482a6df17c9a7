import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest

from shelfspark.cli import discover_jobs
from shelfspark.operators.frames import materialize
from shelfspark.operators.ordered import ROWS_PER_SLICE_SETTING
from shelfspark.session import build_session, session_settings
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables

SMALL_SLICE_ROWS = "5"

# Job arguments assumed by the SQL and row-by-row reference implementations.
JOB_ARGUMENTS = {
    "catalog_as_of": dict(moment=datetime(2026, 6, 15)),
    "catalog_search": dict(
        title_pattern="the .*(of|at) |é",
        author_pattern="^[a-m]|^-$",
        category="crime novels",
    ),
    "daily_run_next_day": dict(cut=datetime(2026, 6, 15)),
    "dashboard_kpis": dict(generated_at=datetime(2026, 6, 1, microsecond=250_000)),
    "extract_search_records": dict(subjects=["*"]),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.driver.memory": "6g",
            # On tables this small, the JVM's optimizing compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use one with an unusual UTC offset and DST.
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def thin_slices(spark):
    """Reduce the slice size so that any key with more than a few rows is treated as a hot key."""
    with session_settings(spark, {ROWS_PER_SLICE_SETTING: SMALL_SLICE_ROWS}):
        yield


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize over sample tables, small edge-case tables with hot-key handling forced on, and empty tables."""
    if request.param == "awkward":
        request.getfixturevalue("thin_slices")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def job_results(request, spark):
    """Yield futures for the job results a test module needs, keyed by job name and data directory.

    On small tables a single job leaves most cores idle, so jobs run concurrently, each in its own session.
    """

    def run_job(name: str, dataset: str, input_dir: str):
        session = spark.newSession()
        if dataset == "awkward":
            session.conf.set(ROWS_PER_SLICE_SETTING, SMALL_SLICE_ROWS)
        return materialize(
            discover_jobs()[name](session, input_dir, **JOB_ARGUMENTS.get(name, {}))
        )

    pool = ThreadPoolExecutor(max(2, os.cpu_count() * 3 // 4))
    futures = {}
    for params in (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ):
        input_dir = request.getfixturevalue(f"{params['data_dir']}_dir")
        futures[params["name"], input_dir] = pool.submit(
            run_job, params["name"], params["data_dir"], input_dir
        )
    yield futures
    pool.shutdown(cancel_futures=True)
