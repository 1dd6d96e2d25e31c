"""Shared pytest fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import write_edge_case_dataset
from wayclock.operators import condensing, detections, matching, skew
from wayclock.session import build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a time zone with daylight saving time to expose time-zone-dependent calculations.
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Australia/Sydney",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dataset() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dataset() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dataset(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="class")
def tight_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the thresholds so small groups are treated as skewed and split into blocks, like large ones on a cluster."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(detections, "BUSY_DEVICE_DAY_ROWS", 12)
        patch.setattr(condensing, "CROWDED_DEVICE_DAY_ROWS", 40)
        patch.setattr(matching, "LANE_ROWS", 3)
        patch.setattr(skew, "WINDOW_ROW_LIMIT", 12)
        patch.setattr(skew, "BROADCAST_ROW_LIMIT", 0)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        yield
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
