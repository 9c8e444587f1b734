from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data
from tests.support import LARGE_SCALE_CONF, configured
from touchline.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Without its native library, Hadoop spawns a process for each file it creates. Use vfork to reduce the overhead.
    launch_option = (
        "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""
    )
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC -Xms3g {launch_option}",
        # Results must not depend on the session time zone, so the tests run in one that is far from UTC.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(params=["plain", "as_if_huge"])
def any_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with the default query plans and with the plans for skewed keys."""
    with configured(spark, LARGE_SCALE_CONF if request.param == "as_if_huge" else {}):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, spark: SparkSession) -> str:
    return awkward_data.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_data.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, spark: SparkSession) -> str:
    control_tables = {
        name: awkward_data.tables(seed=1)[name]
        for name in ("deliveries", "quality_rules")
    }
    return awkward_data.write_tables(tmp_path_factory.mktemp("empty"), control_tables)


def _get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
