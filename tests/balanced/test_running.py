"""Tests that running aggregates split groups evenly across partitions without changing results."""

import random

import pytest
from pyspark.sql.functions import col, floor, when

from marketgraph.balanced import running
from tests.support.plans import get_partition_sizes
from tests.support.tables import assert_same_rows, rows_of


def test_hot_key_is_distributed_across_all_partitions(spark):
    key = when(col("id") % 4 > 0, -1).otherwise(col("id"))
    df = spark.range(40_000).withColumn("key", key)
    sizes = get_partition_sizes(running.with_row_number(df, ["key"], ["id"], "number"))
    assert len(sizes) == 4 and max(sizes) < 13_000


def test_running_total_accumulates_across_periods(spark):
    df = spark.range(0, 100, 7)
    period = floor(col("id") / 20)
    actual = running.with_running_aggregates_by_period(
        df, period, ["id"], total=running.sum_before("id")
    )
    expected = [(n, sum(range(0, n, 7)) if n else None) for n in range(0, 100, 7)]
    assert_same_rows(rows_of(actual), expected)
