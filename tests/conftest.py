import contextlib
import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests import shops
from tillroll.session import build_session

# Force large-table query plans on small data: no broadcast joins, and multiple partitions per shuffle.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        # Use a large UTC offset to expose any dependence on the time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
    }
    # Start from a temporary directory so that, as on a cluster, Python workers cannot import the package.
    with contextlib.chdir(tmp_path_factory.mktemp("elsewhere")):
        session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, str], None]) -> None:
    for key, value in LARGE_DATA_CONF.items():
        configure(key, value)


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write(tmp_path_factory.mktemp("odd"), shops.make_edge_case_shop())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write(
        tmp_path_factory.mktemp("planted"), shops.make_shop_with_preferences()
    )
