"""Shared fixtures for Spark sessions and shop datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import shops
from tillmark.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    work_dir = tmp_path_factory.mktemp("spark")
    # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
    java_options = f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={work_dir}"
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(work_dir / "checkpoints"),
            "spark.driver.extraJavaOptions": java_options,
            "spark.driver.memory": "6g",
            "spark.log.level": "OFF",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster_spark(spark: SparkSession) -> SparkSession:
    """A session that mimics large-table plans (no auto-broadcast, coalescing or cross joins) in a DST time zone."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.crossJoin.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    return session


@pytest.fixture(scope="session")
def small_splits(spark: SparkSession) -> SparkSession:
    """A session that splits even a file of a few kilobytes into multiple input partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    return session


@pytest.fixture
def fixed_plans(spark: SparkSession) -> SparkSession:
    """A session with adaptive query execution disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write_parquet(
        tmp_path_factory.mktemp("example"), shops.worked_example()
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write_parquet(
        tmp_path_factory.mktemp("awkward"), shops.make_skewed_shop()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write_parquet(tmp_path_factory.mktemp("empty"), {})
