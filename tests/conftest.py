import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import LARGE_INPUT_CONF, settings
from vigilake.session import build_session

# The tests run thousands of tiny jobs, which don't benefit from the JVM's optimising JIT compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[4,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            # This time zone has a DST transition on 9 March 2025, which must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def _active_session(spark: SparkSession) -> None:
    """Ensure an active session so `support` helpers can build DataFrames without being passed one."""


@pytest.fixture
def as_if_large() -> Iterator[None]:
    with settings(LARGE_INPUT_CONF):
        yield


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
