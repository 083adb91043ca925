import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.hospitals import (
    RandomHospitalGenerator,
    build_worked_example,
    write_raw_tables,
)
from wardlens.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a Spark session in a time zone with daylight saving time. Results must not depend on the time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests run many small plans once each, so the optimising JIT compiler is not worth its overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.default.parallelism": "8",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark config for one test, then restore the original values."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def sample_data(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_hospital() -> str:
    return sample_data("sf0.01")


@pytest.fixture(scope="session")
def large_hospital() -> str:
    return sample_data("sf0.1")


@pytest.fixture(scope="session")
def messy_hospital(tmp_path_factory) -> str:
    return write_raw_tables(
        tmp_path_factory.mktemp("messy"), **RandomHospitalGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def worked_hospital(tmp_path_factory) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("worked"), **build_worked_example())


@pytest.fixture(scope="session")
def empty_hospital(tmp_path_factory) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("empty"))
