"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tenderloom.session import build_session, session_settings
from tests.mangling import mangle_tables
from tests.support import LARGE_INPUT_SETTINGS


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Tests run many small plans once each, so limiting the JIT to the C1 compiler is fastest.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def mangled_dir(small_dir, tmp_path_factory):
    return mangle_tables(small_dir, tmp_path_factory.mktemp("mangled"), seed=1)


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_INPUT_SETTINGS):
        yield
