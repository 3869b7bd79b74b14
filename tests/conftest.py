import os

import pytest

from shiftledger.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import write_tables

# A single JVM compiles the generated code for every job, which overflows the default code cache.
JAVA_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=768m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JAVA_OPTIONS,
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving to catch results that depend on the session zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
