"""Helpers to checkpoint, join and repartition DataFrames between the steps of an operator."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from marketgraph.balanced.skew import skew_join
from marketgraph.session import scoped_conf, get_shuffle_partitions
from marketgraph.storage.scratch import materialize

# Maximum row count for broadcasting a table of narrow, fixed-width rows.
BROADCAST_ROWS = 400_000

_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each write's shuffle files are deleted on completion."""
    return scoped_conf(spark, _FREE_SHUFFLES)


def checkpoint_to_storage(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage, delete the upstream shuffle files, and read the rows back."""
    with shuffle_cleanup(rows.sparkSession):
        return materialize(rows)


def look_up(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join wide ``rows`` to a materialized ``lookup_df`` of narrow, fixed-width rows.

    A lookup table of up to :data:`BROADCAST_ROWS` rows is broadcast to avoid shuffling the wide
    rows. Larger tables use a skew join.
    """
    if lookup_df.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), on, how)
    return skew_join(rows, lookup_df, on, how)


def gather(rows: DataFrame, *keys: str, order: Sequence[str] = ()) -> DataFrame:
    """Repartition by ``keys`` so that each bounded-size group is contiguous and sorted by ``order``.

    Groups are small but compute-heavy, so the partition count is explicit to stop Spark from
    coalescing partitions by size.
    """
    partitioned_df = rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)
    return partitioned_df.sortWithinPartitions(*keys, *order)
