import os
from pathlib import Path

import pytest

from hourlake.operators.skew import HOT_ROWS_SETTING
from hourlake.session import build_session, session_settings, make_unique_name
from hourlake.sources.lake import Lake
from hourlake.sources.warehouse import Warehouse
from tests import awkward
from tests.support import write_data_folder

_JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn256m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session in a time zone with DST and a half-hour offset, to catch time zone dependencies."""
    root = tmp_path_factory.getbasetemp() / "spark"
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(root / "shared"),
            # Small test jobs do not benefit from the optimizing JIT compiler or from heap growth.
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.driver.memory": "4g",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
            "spark.sql.warehouse.dir": str(root / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), make_unique_name("test"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def hot_keys(spark):
    """Treat any key with more than three rows as hot, so that small inputs exercise skew handling."""
    with session_settings(spark, {HOT_ROWS_SETTING: "3"}):
        yield


@pytest.fixture(params=["ordinary", "hot"])
def either_path(request):
    if request.param == "hot":
        request.getfixturevalue("hot_keys")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")
