"""Shared fixtures: a local SparkSession and the input table directories."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from skerry.catalog import discover_jobs
from skerry.operators import joins
from skerry.session import SETTINGS
from tests import odd_rows
from tests.support import data_folder, write_tables

# The tests run thousands of tiny stages, too short to benefit from the optimising (C2) JIT compiler.
SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
MAX_CONCURRENT_JOBS = 6


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the sample under TEST_DATA_DIR that most tests use",
    )


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SETTINGS)
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", SHORT_RUN_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(request) -> str:
    return data_folder(request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Return a sample large enough to measure held-out accuracy reliably."""
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd"])
def source(request) -> str:
    """Parametrize a test over the sample tables and the handwritten edge cases."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def nothing_fits_broadcast(monkeypatch):
    """Force small tables to use the non-broadcast join paths intended for large tables."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEYS", 3)


@pytest.fixture(scope="module")
def results(request, spark):
    """Map `(name, tables)` to a future for the result of job `name` on the `tables` fixture.

    Small jobs leave most cores idle, so the jobs for all selected tests in the module run concurrently.
    """

    def run_job(name: str, source_dir: str):
        return discover_jobs()[name](spark, source_dir).toArrow()

    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "results" in test.fixturenames
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield {
            (name, tables): pool.submit(run_job, name, request.getfixturevalue(tables))
            for name, tables in cases
        }
        pool.shutdown(cancel_futures=True)
