"""Shared fixtures for the Spark session, test data directories and trained model."""

import os

import pytest

from starcast.models.rating_model import TrainingSet
from starcast.models.settings import QUICK_SETTINGS
from starcast.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "4m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of sample source tables, which are large enough to train on."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small source tables with nulls, duplicates, hot keys and inconsistent formatting."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def training(spark, sample_dir):
    return TrainingSet.from_tables(spark, sample_dir)


@pytest.fixture(scope="session")
def model(training):
    return training.fit(QUICK_SETTINGS)


@pytest.fixture
def unmerged_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles span many partitions, as large ones would."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
