"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from remitlake.schemas import DIM_BANK_SCHEMA, DIM_MERCHANT_SCHEMA
from remitlake.session import build_session
from remitlake.sources.layout import Lake
from tests import samples


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "8g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def extracts_folder() -> str:
    """Return the path to the medium-sized generated extracts."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of generated extracts")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake(str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def banks(spark) -> DataFrame:
    return samples.create_df(spark, samples.BANKS, DIM_BANK_SCHEMA)


@pytest.fixture(scope="session")
def categories(spark) -> DataFrame:
    return samples.create_df(spark, samples.CATEGORIES, DIM_MERCHANT_SCHEMA)
