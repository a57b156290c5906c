import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hostpulse.operators.slicing import SLICE_ROWS_SETTING
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # The tests run thousands of tiny jobs, for which the JVM's C2 JIT compiler costs more time than it saves.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # A time zone far from UTC, with a half-hour offset and daylight saving, exposes time zone bugs.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def many_slices(spark):
    """Lower the slice size so that a few hundred rows split into many slices, simulating a large table."""
    with settings(spark, {SLICE_ROWS_SETTING: 23}):
        yield


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)
