"""Skew-resistant joins and rankings, for data where one key has a large fraction of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    try_element_at,
    xxhash64,
)

from marketgraph.session import get_shuffle_partitions
from marketgraph.storage.scratch import materialize

# A group of up to this many rows is not worth splitting, regardless of its share of the input.
SMALL_GROUP_ROWS = 20_000

# Large groups are self-joined in tiles of about TILE_ROWS x TILE_ROWS members.
TILE_ROWS = 2_000

_SALTS_PER_TASK = 4
_MAX_SALTED_KEYS = 100
_SAMPLES_PER_SMALL_GROUP = 200


def sample_fraction() -> float:
    """Return a sampling fraction large enough to distinguish hot keys from small groups."""
    return min(1.0, _SAMPLES_PER_SMALL_GROUP / SMALL_GROUP_ROWS)


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that Spark can split the hot keys of ``left`` across tasks.

    Adaptive query execution (AQE) broadcasts ``right`` if it is small at runtime, and otherwise
    splits skewed partitions. It splits them only when both sides come directly from a shuffle and
    no later step relies on the join's partitioning, which rules out the most common case: joining
    rows to an aggregate on the same key. Adding a hash of the keys to the join keys forces
    dedicated shuffles for the join and provides a cheap leading sort key.

    Equal keys must have equal hashes, so they need the same types on both sides and no collation.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left, right = (
        side.withColumn("_key_hash", xxhash64(*keys)) for side in (left, right)
    )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
    sample_source: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left :func:`skew_join`, explicitly salting the hottest keys of ``left``.

    AQE detects skew from a partition's input bytes, so it misses heavily duplicated rows, which
    compress very well, and keys with a high join fan-out. Here a key's left rows are salted by the
    hash of ``salt_by``, with a salt count proportional to their number, and its right rows are
    replicated for every salt.

    Row counts come from a sample of ``left``, or of ``sample_source`` if that has the same keys and
    is cheaper to read. They affect only the partition balance, never the result.
    """
    salt_counts = _salt_counts_by_key_hash(
        left if sample_source is None else sample_source, on
    )
    if not salt_counts:
        return skew_join(left, right, on, how)
    lookup = map_from_arrays(lit(list(salt_counts)), lit(list(salt_counts.values())))
    n_salts = coalesce(try_element_at(lookup, xxhash64(*on)), lit(1))
    left = left.withColumn("_salt", pmod(F.hash(salt_by), n_salts))
    right = right.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return skew_join(left, right, [*on, "_salt"], how).drop("_salt")


def _salt_counts_by_key_hash(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return the number of salts for each of the hottest keys, by key hash."""
    sample = rows.sample(sample_fraction(), seed=0).select(xxhash64(*keys).alias("key"))
    # The rollup adds the grand total under a null key.
    sizes = dict(
        sample.rollup("key").count().orderBy(desc("count")).take(_MAX_SALTED_KEYS + 1)
    )
    rows_per_salt = sizes.pop(None, 0) / (
        _SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    )
    hot_key_threshold = max(rows_per_salt, SMALL_GROUP_ROWS * sample_fraction())
    return {
        key: math.ceil(size / rows_per_salt)
        for key, size in sizes.items()
        if size > hot_key_threshold
    }


def multiplying_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a many-to-many inner or left join of distinct rows, salting keys with a high fan-out.

    Such keys have small input but large output, which neither sampling nor AQE detects. So each
    key's output size is computed up front, and keys with large output are salted: their left rows
    are split and their right rows are replicated for every salt. ``right`` should be materialized.
    """
    right_counts = right.groupBy(*on).agg(count("*").alias("_fanout"))
    fanouts = materialize(right_counts.filter("_fanout > 1"))
    if fanouts.isEmpty():
        return skew_join(left, right, on, how)

    left, n_partitions = materialize(left), get_shuffle_partitions(left.sparkSession)
    n_splits = ceil(col("count") / SMALL_GROUP_ROWS * col("_fanout"))
    n_salts = least(
        n_splits, _SALTS_PER_TASK * least("count", lit(n_partitions))
    ).alias("_n_salts")
    key_counts = left.groupBy(*on).count().join(fanouts, list(on))
    salt_counts = materialize(key_counts.select(*on, n_salts).filter("_n_salts > 1"))
    if salt_counts.isEmpty():
        return skew_join(left, right, on, how)

    def salt_and_repartition(rows: DataFrame, salt: Column) -> DataFrame:
        salted = (
            skew_join(rows, salt_counts, on, "left")
            .withColumn("_salt", salt)
            .drop("_n_salts")
        )
        # Prevent Spark from coalescing these small partitions or switching to a broadcast join.
        return salted.repartition(n_partitions, *on, "_salt").hint("merge")

    n_salts = coalesce("_n_salts", lit(1))
    salted_left = salt_and_repartition(left, pmod(xxhash64(*left.columns), n_salts))
    replicated_right = salt_and_repartition(
        right, explode(sequence(lit(0), n_salts - 1))
    )
    return salted_left.join(replicated_right, [*on, "_salt"], how).drop("_salt")


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based ``position``.

    For limits up to 1,000 Spark applies the group limit in each task before the shuffle, so a hot
    group is never shuffled to one task in full.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= limit)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, keys, order, 1).drop("position")


def with_group_size(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Add the number of rows that share a row's non-null ``key``. Reads ``rows`` twice."""
    return skew_join(rows, rows.groupBy(key).agg(count("*").alias(name)), key)


def tiled_self_join(
    rows: DataFrame, group: str, member: str, condition: Column
) -> DataFrame:
    """Return the ``member`` pairs (a, b) within each ``group`` where a < b and ``condition`` holds.

    Callers should first prune members that cannot be part of a result. Groups that are still large
    are split into tiles, which are distributed across tasks. The condition is evaluated inside the
    join, so pairs that fail it are never emitted. Reads ``rows`` several times.
    """
    rows = rows.select(group, member)
    large_groups = materialize(
        rows.groupBy(group).count().filter(col("count") > TILE_ROWS)
    )
    if large_groups.isEmpty():
        pairs = rows.toDF(group, "a").join(rows.toDF(group, "b").hint("merge"), group)
    else:
        pairs = _join_in_tiles(
            skew_join(rows, large_groups, group, "left"), group, member
        )
    return pairs.filter(condition & (col("a") < col("b"))).select(group, "a", "b")


def _join_in_tiles(with_counts: DataFrame, group: str, member: str) -> DataFrame:
    n_buckets = greatest(ceil(col("count") / TILE_ROWS), lit(1))
    tile_keys = [group, "_strip_a", "_strip_b"]

    def replicate_to_tiles(side: str, other_side: str) -> DataFrame:
        # Tiles are small but expensive to compute, so Spark must not coalesce partitions by size.
        return with_counts.select(
            group,
            col(member).alias(side),
            pmod(xxhash64(member), n_buckets).alias(f"_strip_{side}"),
            explode(sequence(lit(0), n_buckets - 1)).alias(f"_strip_{other_side}"),
        ).repartition(get_shuffle_partitions(with_counts.sparkSession), *tile_keys)

    return replicate_to_tiles("a", "b").join(
        replicate_to_tiles("b", "a").hint("merge"), tile_keys
    )
