"""Fixtures shared by all tests. Set TEST_DATA_DIR to the folder that contains the test datasets."""

import os

import pytest

from ballast.session import build_session
from ballast.sources.scratch import CHECKPOINT_DIR
from ballast.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Fail on codegen compilation errors instead of silently falling back to slower interpreted execution.
        "spark.sql.codegen.fallback": "false",
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
