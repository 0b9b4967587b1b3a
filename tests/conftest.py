"""Spark session and data directory fixtures shared by all tests."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables
from txnrisk.operators.ordered import SLICE_ROWS_SETTING
from txnrisk.scratch import SHARED_FOLDER_SETTING
from txnrisk.session import LOCAL_DISK_OPTIONS, build_session, session_options
from txnrisk.streaming.job import STREAM_PARTITIONS_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    options = {
        "spark.driver.memory": "6g",
        # Thousands of tiny jobs finish faster with the JVM's optimizing JIT compiler disabled.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        STREAM_PARTITIONS_SETTING: "2",
        **LOCAL_DISK_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        # Use a fractional UTC offset (+05:30) to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("txnrisk-tests", "local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def thin_slices(spark) -> Iterator[None]:
    """Lower the slice size so that small inputs are split like a hot key in a large table."""
    with session_options(spark, {SLICE_ROWS_SETTING: "5"}):
        yield


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_data_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        forest_nodes=generate_edge_case_tables(seed=1)["forest_nodes"],
    )
