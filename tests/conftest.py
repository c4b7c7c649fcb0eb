import os

import pytest
from pyspark.sql import SparkSession

from spanlab.session import session_builder
from tests import made_up
from tests.support import InputTables

JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC -Xmn1g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        session_builder("spanlab-tests")
        # Allow one retry per task to mimic cluster behavior.
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        # Partitioning tests need the same parallelism on every machine.
        .config("spark.default.parallelism", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        # Most test plans run once on a few rows, so full JIT optimization never pays off.
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        # Use a large UTC offset to expose results that depend on the time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small() -> InputTables:
    return InputTables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium() -> InputTables:
    """Input tables large enough for model training."""
    return InputTables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> InputTables:
    """Input tables dominated by edge cases, duplicates and hot keys."""
    data_dir = tmp_path_factory.mktemp("awkward")
    made_up.write_tables(made_up.generate_edge_case_tables(), data_dir)
    return InputTables(str(data_dir))


@pytest.fixture(scope="session", params=["small", "awkward"])
def tables(request) -> InputTables:
    return request.getfixturevalue(request.param)
