"""Shared fixtures: Spark sessions, the sample archives and a synthetic edge-case archive."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from moorline.operators.components import EDGES_PER_TASK_SETTING
from moorline.operators.lookup import BROADCAST_BYTES_SETTING
from moorline.operators.timeline import HEAVY_ROWS_SETTING
from tests.awkward import write_edge_case_archive


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A local session with a time zone far from UTC, to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-Xmn512m -XX:+UseParallelGC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """A session with low thresholds that exercises the large-data code paths on small inputs.

    Most vessels count as skewed, and broadcast joins are disabled.
    """
    session = spark.newSession()
    session.conf.set(HEAVY_ROWS_SETTING, 60)
    session.conf.set(BROADCAST_BYTES_SETTING, -1)
    session.conf.set(EDGES_PER_TASK_SETTING, 25)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """The directory containing the sample archives."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples: Path) -> str:
    """The path to an archive of about 30,000 reports."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """The path to a small archive of edge cases: ties, boundary values and corrupt values."""
    archive_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_archive(archive_dir)
    return str(archive_dir)
