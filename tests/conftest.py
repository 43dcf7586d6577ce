"""Shared fixtures for the Spark session and the test datasets."""

import os
from pathlib import Path

import pytest

from floorwise.session import build_session
from tests.messy import generate_messy_tables
from tests.tables import Tables, snapshot_with_sheets

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Use a large UTC offset to expose results that depend on the session time zone.
    "spark.sql.session.timeZone": "Asia/Vladivostok",
    "spark.driver.memory": "6g",
    # Tiny jobs run faster without code generation or the optimizing JIT compiler.
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC -Xmn512m"
    ),
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def compiling_spark(spark):
    """Return a session with code generation enabled, as in production."""
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.wholeStage", "true")
    session.conf.set("spark.sql.codegen.factoryMode", "FALLBACK")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample portfolios at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Return the path to a realistic portfolio of about twenty construction objects."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Write small tables with frequent data quality issues of every kind and return their path."""
    return generate_messy_tables(tmp_path_factory.mktemp("messy"), seed=1).write()


@pytest.fixture(scope="session")
def messy_snapshot(spark, messy, tmp_path_factory) -> str:
    """Write a snapshot of the `messy` tables along with their sheets and return its path."""
    return snapshot_with_sheets(spark, messy, tmp_path_factory.mktemp("snapshot"))


@pytest.fixture
def tables(tmp_path) -> Tables:
    """Return source tables for a test to populate; all but the dictionary start empty."""
    return Tables(tmp_path)
