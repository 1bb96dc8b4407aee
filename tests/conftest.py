import os
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from pathlib import Path

import pandas
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from cutline.runtime import local_table
from cutline.session import build_session
from tests.invented import write_synthetic_feeds

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample feeds at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that creates a DataFrame from rows and a schema."""
    return partial(local_table, spark)


@pytest.fixture(scope="session")
def evaluate(table: Callable[..., DataFrame]) -> Callable[..., list]:
    """Return a helper that evaluates an expression for each given value of the column ``x``."""

    def evaluate_expression(
        expression: Column, values: Sequence, data_type: str = "string"
    ) -> list:
        return [
            row[0]
            for row in table(zip(values), f"x {data_type}").select(expression).collect()
        ]

    return evaluate_expression


@pytest.fixture(params=["packed", "spread"])
def any_partitioning(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[None]:
    """Run a test with AQE partition coalescing on, as for small tables, and off, to simulate large ones."""
    spark.conf.set(COALESCE_PARTITIONS_KEY, request.param == "packed")
    yield
    spark.conf.unset(COALESCE_PARTITIONS_KEY)


@pytest.fixture(scope="session")
def invented(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the synthetic feeds from ``tests.invented``."""
    input_dir = tmp_path_factory.mktemp("invented")
    write_synthetic_feeds(input_dir)
    return str(input_dir)
