"""Tests that hot keys are split in joins and pruned before the shuffle in top-k rankings."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, md5, spark_partition_id, when

from marketgraph.balanced import skew
from marketgraph.session import scoped_conf
from tests.support.plans import get_query_plan, get_partition_sizes
from tests.support.tables import assert_same_rows, rows_of

# These settings make Spark plan a few kilobytes of data as it would gigabytes.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


def test_with_group_size_splits_hot_key(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    df = spark.range(0, 30_000, 1, 10).select(
        key.alias("key"), md5(F.hex("id")).alias("load")
    )
    with scoped_conf(spark, LARGE_TABLE_CONF):
        assert (
            max(get_partition_sizes(skew.with_group_size(df, "key", "size"))) <= 2_000
        )


def test_salted_left_join_splits_hot_key_and_keeps_unmatched_rows(spark):
    key = when(col("id") % 3 == 0, 1).when(col("id") % 3 == 1, col("id") + 1)
    left = spark.range(0, 90_000, 1, 20).select(key.alias("id"))
    right = spark.range(3).withColumn("known", lit(True))
    with scoped_conf(
        spark, {**LARGE_TABLE_CONF, "spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        joined = skew.salted_join(left, right, ["id"], spark_partition_id(), "left")
        sizes = get_partition_sizes(joined)
    assert sum(sizes) == 90_000 and max(sizes) < 15_000
    assert joined.filter("known").count() == 30_001


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 2)
    top_k = skew.top_per_group(df, ["key"], [desc("id")], 2)
    assert_same_rows(rows_of(top_k), [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])
    assert "Partial" in get_query_plan(top_k, "simple").partition("Exchange")[2]
