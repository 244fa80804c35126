"""Shared fixtures for the Spark session and test tables."""

import os

import pytest

from hearthgrid.session import build_session
from hearthgrid.sources.tables import Inputs
from tests.compare import connect


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the tables of sf0.01.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def inputs(spark, folder) -> Inputs:
    return Inputs(spark, folder)


@pytest.fixture(scope="session")
def database(folder):
    return connect(folder)
