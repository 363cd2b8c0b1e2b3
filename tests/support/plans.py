"""Helpers for inspecting a DataFrame's query plan and partitioning."""

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition. All columns are evaluated."""
    partition_ids = [
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    ]
    return [partition_ids.count(partition_id) for partition_id in set(partition_ids)]
