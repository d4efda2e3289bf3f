"""Shared fixtures: one Spark session and three help desk datasets (supplied, synthetic messy and empty)."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from deskmart.session import build_session, session_settings
from tests import made_up
from tests.helpers import LARGE_INPUT_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "2g",
        "spark.buffer.pageSize": "1m",
        # Each query runs once on a few rows, so prefer fast JIT compilation to fully optimized code.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("deskmart tests", "local[4]", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def supplied() -> Path:
    """Return the directory containing the supplied tables at each scale."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_desk(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_source_dir(
        tmp_path_factory.mktemp("messy"), **made_up.generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_desk(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_source_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse_dir(tmp_path: Path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def at_both_sizes(request: pytest.FixtureRequest) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")
