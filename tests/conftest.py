"""Shared Spark session and dataset fixtures for comparing jobs with their brute-force reference implementations."""

import os

import pytest

from flawmill import build_session
from flawmill.operators.joins import MAX_BROADCAST_BYTES_KEY
from flawmill.session import overridden
from flawmill.sources.warehouse import Workspace
from tests.messy_data import generate_messy_tables
from tests.support import DataSet


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[8]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def workspace(spark):
    return Workspace.scratch(spark)


@pytest.fixture
def as_on_a_cluster(spark):
    """Force the large-data code paths on small inputs: no broadcast joins, and multiple chunks per group."""
    spark_conf = {
        MAX_BROADCAST_BYTES_KEY: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, spark_conf):
        yield


def load_test_dataset(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return DataSet(f"{os.environ['TEST_DATA_DIR']}/{name}")


@pytest.fixture(scope="session")
def sample():
    return load_test_dataset("sf0.01")


@pytest.fixture(scope="session")
def large():
    return load_test_dataset("sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return DataSet.write(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return DataSet.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "messy", "empty"])
def data(request):
    return request.getfixturevalue(request.param)
