"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from duecast.models.data import ModelData, TrainingSet
from duecast.plans.groundwork import TrainingContext
from duecast.session import build_session
from tests import samples
from tests.comparing import SpecificationResults


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        # Use a time zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        # The suite runs thousands of tiny jobs, which are fastest with small memory pages and the C1 JIT compiler.
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.extraJavaOptions": (
            f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.stream.error.file={tmp_dir}/derby.log"
        ),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_dir) -> str:
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="session")
def odd(small_dir, tmp_path_factory) -> SpecificationResults:
    """Return the specification results for the small dataset with edge-case rows added."""
    return SpecificationResults(
        samples.write_edge_case_tables(small_dir, tmp_path_factory.mktemp("odd"))
    )


@pytest.fixture(scope="session")
def medium(medium_dir) -> SpecificationResults:
    return SpecificationResults(medium_dir)


@pytest.fixture(scope="session")
def groundwork(spark, medium_dir) -> TrainingContext:
    return TrainingContext.lay(spark, medium_dir)


@pytest.fixture(scope="session")
def toy(spark) -> ModelData:
    return samples.make_toy_data(spark)


@pytest.fixture(scope="session")
def toy_train(toy) -> TrainingSet:
    return toy.whole_train()
