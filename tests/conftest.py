from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession
from wagecraft import build_session
from wagecraft.runtime import create_local_dataframe

# The test tables are tiny, so the suite runs fastest with a small JVM footprint and minimal JIT work.
SMALL_DATA_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xms2g -Xmn600m -XX:MetaspaceSize=400m "
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", SMALL_DATA_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda schema, rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
