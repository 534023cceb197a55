"""Shared fixtures for Spark sessions, lakes and landing tables."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import odd_tables
from tests.support import STRESS_CONF, add_landing_file, create_session_with_conf
from tillhouse.lake import Lake
from tillhouse.runtime import CHECKPOINT_SETTING
from tillhouse.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "4g",
        # The tests run many short jobs that do not benefit from the optimising (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    with local_session(8, conf) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture
def strained(spark: SparkSession) -> SparkSession:
    return create_session_with_conf(spark, STRESS_CONF)


@pytest.fixture
def lake(spark: SparkSession) -> Lake:
    return Lake.scratch(spark)


@pytest.fixture(scope="session")
def odd_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Path:
    landing_dir = tmp_path_factory.mktemp("odd")
    for name, table in odd_tables().items():
        add_landing_file(landing_dir, name, table)
    return landing_dir


@pytest.fixture(scope="session")
def empty_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Path:
    landing_dir = tmp_path_factory.mktemp("empty")
    for name, table in odd_tables().items():
        add_landing_file(landing_dir, name, table.slice(0, 0))
    return landing_dir
