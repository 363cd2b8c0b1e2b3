"""Helpers for reading a directory of tables with Spark, with DuckDB or as plain Python rows."""

import os
from collections import namedtuple
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from marketgraph.plans.catalog import JOBS
from marketgraph.sources.tables import SCHEMAS


def stored_tables(name: str) -> Path:
    """Resolve a tables directory under ``TEST_DATA_DIR``. Absolute paths are returned as is."""
    if Path(name).is_absolute():
        return Path(name)
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of stored tables")
    return Path(os.environ["TEST_DATA_DIR"], name)


def rows_of(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect rows as named tuples, converting timestamps to naive UTC datetimes."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    row_type = namedtuple("Row", table.column_names, rename=True)
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return [
        row_type(*values) for values in zip(*(column.to_pylist() for column in columns))
    ]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""

    def sort_key(row):
        non_float_key = repr([value for value in row if not isinstance(value, float)])
        return non_float_key, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    def to_approx(value):
        return (
            pytest.approx(value, 1e-9, nan_ok=True)
            if isinstance(value, float)
            else value
        )

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual, expected):
        if row != expected_row:
            assert tuple(row) == tuple(
                map(to_approx, expected_row)
            ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


class Tables:
    def __init__(self, spark: SparkSession, path: Path) -> None:
        self.spark = spark
        self.path = str(path)

    def rows(self, table_name: str) -> list[tuple]:
        return rows_of(pq.read_table(f"{self.path}/{table_name}.parquet"))

    def events(self) -> list[tuple]:
        return self.rows("feed_events")

    def run(self, job_name: str, **options) -> pa.Table:
        return JOBS[job_name](self.spark.newSession(), self.path, **options).toArrow()

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as db:
            for name in SCHEMAS:
                db.register(name, pq.read_table(f"{self.path}/{name}.parquet"))
            return db.sql(statement).to_arrow_table()
