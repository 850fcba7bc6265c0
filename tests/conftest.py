import os

import pytest

from cinderwatch.operators.skew import MIN_HOT_ROWS_SETTING
from cinderwatch.session import build_session
from cinderwatch.streaming.runner import RunOptions
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # The edge-case tables span a DST transition in this time zone, which must not affect results.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return _get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return _get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    awkward_tables.write(data_dir, {})
    return data_dir


@pytest.fixture
def split_hot_keys(spark):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set(MIN_HOT_ROWS_SETTING, "1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    spark.conf.unset(MIN_HOT_ROWS_SETTING)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def options(tmp_path):
    return RunOptions(str(tmp_path / "checkpoint"), attempts=1, retry_wait_seconds=0)
