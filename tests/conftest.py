"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from deedworth.operators.lookup import BROADCAST_LIMIT_SETTING
from deedworth.plans.evaluation import holdout_split
from deedworth.session import build_session, temporary_settings
from tests import awkward_tables, brute_force
from tests.compare import to_indexed_pandas


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        # Retry a failed task once, to mimic task retries on a cluster.
        "local[4,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            # Keep the working directory off the Python workers' path, as on a cluster without the package installed.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            # AQE would otherwise coalesce tiny tables into one partition and hide bugs in cross-partition merges.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    directory = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_tables(directory)
    return str(directory)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Run a test against both the regular sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Treat every lookup as too large to broadcast."""
    with temporary_settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture
def train(data_dir: str) -> brute_force.PreparedData:
    """Return the training deeds in ``data_dir``, preprocessed without Spark."""
    return brute_force.PreparedData(brute_force.read_deeds(data_dir))


@pytest.fixture
def is_holdout(spark: SparkSession, data_dir: str) -> pd.Series:
    """Return whether each labelled deed in ``data_dir`` belongs to the holdout set."""
    return to_indexed_pandas(holdout_split(spark, data_dir), "row_id").is_holdout
