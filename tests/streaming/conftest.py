"""Landing folder fixtures for the streaming tests."""

import pytest

from marketgraph.session import scoped_conf
from tests.support.feeds import JsonFeed, ParquetFeed


@pytest.fixture(autouse=True)
def two_state_partitions(spark):
    with scoped_conf(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def json_feed(spark, tmp_path):
    return JsonFeed(spark, tmp_path / "events")


@pytest.fixture
def feed(spark, tmp_path):
    return ParquetFeed(spark, tmp_path / "events")
