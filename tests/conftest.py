"""Shared pytest options and fixtures, including the Spark session."""

import pytest

from marketgraph.session import get_session
from marketgraph.storage.folder import Folder


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="tables to check the jobs on: awkward, empty, a name under TEST_DATA_DIR, or a path",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        # A half-hour UTC offset and a DST transition within the data expose any use of local time.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        # On tables this small, planning and compilation take longer than execution.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
    }
    session = get_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))
