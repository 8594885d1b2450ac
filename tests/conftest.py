"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from meterledger import Ledger, open_session
from tests import awkward
from tests.samples import LandingDirectory


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with DST and a half-hour offset. Neither may affect results."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    return open_session("meterledger-tests", "local[*]", "ERROR", 8, spark_conf)


@pytest.fixture(scope="session")
def archives() -> str:
    """Return the root directory of the realistic test archives."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_archive(archives: str) -> str:
    """Return the path of the smallest realistic archive."""
    return f"{archives}/sf0.001"


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small archive with many nulls, ties, conflicting duplicates and boundary values."""
    return awkward.write_random_archive(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def ledger(spark: SparkSession, tmp_path: Path) -> Ledger:
    """Return a ledger whose billing tables have not been created yet."""
    return Ledger.under(spark, str(tmp_path / "tables"))


@pytest.fixture
def landing(spark: SparkSession, tmp_path: Path) -> LandingDirectory:
    """Return an empty landing directory for JSON Lines files."""
    return LandingDirectory(spark, tmp_path / "log")


@pytest.fixture
def checkpoint(tmp_path: Path) -> str:
    """Return a checkpoint location for a new streaming query."""
    return str(tmp_path / "checkpoint")
