import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.building import write_data_folder


@pytest.fixture(scope="session")
def spark():
    """Create a session whose time zone is neither UTC nor the table's, since results must not depend on it."""
    temp_dir = tempfile.mkdtemp(prefix="skytally-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", f"{temp_dir}/warehouse")
        .config("spark.checkpoint.dir", f"{temp_dir}/shared")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.explainMode", "simple")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_automatic_broadcast(spark):
    """Disable automatic broadcast joins, so joins are planned as they would be for large tables."""
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "-1")
    yield
    spark.conf.set(config_key, original_value)


def get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_data():
    """Return the path to realistic tables with nulls, duplicate rows and duplicate keys, or skip if missing."""
    if not os.path.isdir(get_test_data_path("odd")):
        pytest.skip("TEST_DATA_DIR has no folder named odd.")
    return get_test_data_path("odd")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))
