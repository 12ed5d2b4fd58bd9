"""Shared fixtures for Spark sessions, workspaces and source data."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from millrace.session import build_session, fork_session
from millrace.settings import KEY_FILTER_MIN_BYTES, UNSALTED_MAX_BYTES
from millrace.sinks.workspace import Workspace
from tests import odd_tables

SMALL_JOB_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # Thousands of tiny jobs benefit more from fast JIT compilation and small buffers than from peak throughput.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = SMALL_JOB_SETTINGS | {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    # Allow each task to fail once so that tests can exercise retries.
    session = build_session("local[*, 2]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    """A session that treats every input as large, disables auto broadcast joins and uses a time zone with DST."""
    conf = {
        UNSALTED_MAX_BYTES: "0",
        KEY_FILTER_MIN_BYTES: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    return fork_session(spark, conf)


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Workspace:
    return Workspace(spark, str(tmp_path / "target"))


@pytest.fixture(scope="session")
def small_source() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_source() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write(
        odd_tables.build_source_tables(), tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables = {
        name: table.slice(0, 0)
        for name, table in odd_tables.build_source_tables().items()
    }
    return odd_tables.write(tables, tmp_path_factory.mktemp("empty"))
