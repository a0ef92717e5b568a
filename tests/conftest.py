"""Fixtures shared by all tests."""

import logging
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from barloom.operators import sizing
from barloom.session import build_session, temporary_settings

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # A time zone with daylight saving exposes any expression that converts a wall-clock timestamp.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("barloom-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable shuffle partition coalescing and automatic broadcast joins to mimic execution on large data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def window_limit(monkeypatch, many_partitions):
    """Return a function that sets the maximum rows per window, so that small inputs use the large-data plan."""
    return lambda max_rows: monkeypatch.setattr(sizing, "MAX_ROWS_PER_WINDOW", max_rows)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir):
    """Return a function that maps a test's ``query`` parameter to its result on ``data_dir``.

    Small queries leave most cores idle, so the queries for all of the module's selected tests run concurrently.
    """
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    queries = [
        item.callspec.params["query"]
        for item in module_tests
        if "result_of" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in queries
        }
    return lambda query: futures[query].result()


@pytest.fixture
def reports(caplog):
    """Capture the library's log output during the test."""
    caplog.set_level(logging.INFO, logger="barloom")
    return caplog
