"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import odd_shop, small_shop
from tests.support import low_hot_key_threshold, write_tables
from touchline.session import build_session
from touchline.sources.dataset import Dataset
from touchline.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Use a zone far from UTC, with DST changes in the data's range, to expose time zone bugs."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    java_options = (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=1g"
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={scratch_dir}",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root() -> str:
    """The folder that holds the sample tables at three sizes."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_shop.tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def odd(spark: SparkSession, odd_folder: str) -> Dataset:
    return Dataset(spark, odd_folder)


@pytest.fixture(scope="session")
def shop(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    return Dataset(
        spark, write_tables(tmp_path_factory.mktemp("shop"), small_shop.TABLES)
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def splitting(spark: SparkSession) -> Iterator[None]:
    with low_hot_key_threshold(spark):
        yield
