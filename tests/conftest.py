"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import append_parquet_files
from tests.support import LARGE_DATA_CONF, settings
from tillweek.session import build_session

# The suite runs hundreds of tiny jobs, too short to benefit from the JVM's optimising compiler.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms3g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tillweek-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": SHORT_JOB_JVM_OPTIONS,
            "spark.buffer.pageSize": "2m",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(base_dir / "shared"))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a data directory populated with the edge-case tables from ``tests.awkward``."""
    return append_parquet_files(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def large_plans(spark):
    """Make Spark plan queries as it would for large datasets, for the duration of one test."""
    with settings(spark, LARGE_DATA_CONF):
        yield
