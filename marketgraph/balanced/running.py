"""Running aggregates over ordered rows that never sort a large group in a single task.

A window function sends each of its groups to a single task. That fails when the group is the whole
table, or one account that generates a third of the events. This module splits such input into
ranges of about equal size, aggregates each range independently, and then merges in the totals of
the preceding or following ranges.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    from_json,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    ntile,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from marketgraph.balanced import skew
from marketgraph.session import get_shuffle_partitions

_RANGES_PER_SMALL_GROUP = 4
_SAMPLES_PER_RANGE = 200
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows strictly before or ``after`` a row; null if there are none.

    With ``adjacent``, the aggregate is known to equal the nearest row's value (a lag or lead).
    """

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    after: bool = False
    adjacent: bool = False

    def over(
        self, value: Column | str, keys: Sequence[str], order: Sequence[str]
    ) -> Column:
        """Return the aggregate of ``value`` as a window expression."""
        window = Window.partitionBy(*keys)
        if self.adjacent:
            return (lead if self.after else lag)(value).over(window.orderBy(*order))
        # Unbounded following frames take quadratic time in Spark, so reverse the sort instead.
        ordered_window = window.orderBy(*map(desc if self.after else asc, order))
        return self.aggregate(value).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column | str) -> RunningAggregate:
    """Return the running sum over the preceding rows."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def sum_after(value: Column | str) -> RunningAggregate:
    """Return the running sum over the following rows."""
    return RunningAggregate(value, F.sum, _null_safe_add, after=True)


def max_before(value: Column | str) -> RunningAggregate:
    """Return the running maximum over the preceding rows."""
    return RunningAggregate(value, F.max, greatest)


def min_before(value: Column | str) -> RunningAggregate:
    """Return the running minimum over the preceding rows."""
    return RunningAggregate(value, F.min, least)


def min_after(value: Column | str) -> RunningAggregate:
    """Return the running minimum over the following rows."""
    return RunningAggregate(value, F.min, least, after=True)


def previous_row(value: Column | str) -> RunningAggregate:
    """Return the previous row's ``value``, which must sort in the same order as the rows.

    To use arbitrary columns, wrap them in a struct that starts with the ordering columns.
    """
    return RunningAggregate(value, F.max, greatest, adjacent=True)


def next_row(value: Column | str) -> RunningAggregate:
    """Return the next row's ``value``, which must sort in the same order as the rows."""
    return RunningAggregate(value, F.min, least, after=True, adjacent=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within each group of ``keys``, which may be empty.

    ``order`` must be unique within a group. The input is shuffled once but read several times,
    first to estimate its largest group, so it should be a plain scan or a materialized table.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    max_group_size, total_rows = _estimate_sizes(rows, keys)
    if max_group_size <= max(skew.SMALL_GROUP_ROWS, total_rows / n_partitions):
        return rows.withColumns(
            {name: agg.over(agg.value, keys, order) for name, agg in columns.items()}
        )

    n_ranges = min(
        n_partitions, _RANGES_PER_SMALL_GROUP * total_rows // skew.SMALL_GROUP_ROWS
    )
    partitioner = _RangePartitioner(rows, keys, order, n_ranges, total_rows)
    # Only a group that contains a boundary can span ranges: at most two groups per range.
    carry_ins = broadcast(
        _compute_carry_ins(
            partitioner.assign(rows.filter(partitioner.is_cut)), keys, columns
        )
    )
    partitioned = partitioner.assign(rows).repartitionById(n_ranges, "_range")
    return _apply_carry_ins(partitioned, carry_ins, keys, order, columns)


def with_running_aggregates_by_period(
    rows: DataFrame, period: Column, order: Sequence[str], **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates over a table that has at most one row per time bucket.

    No size estimate is needed: a ``period`` such as the day splits it into ranges of bounded size.
    """
    with_range = rows.withColumn("_range", period)
    return _apply_carry_ins(
        with_range, _compute_carry_ins(with_range, [], columns), [], order, columns
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Number the rows of each group from 1, as a 64-bit integer."""
    with_counts = with_running_aggregates(
        rows, keys, order, **{name: sum_before(lit(1))}
    )
    return with_counts.withColumn(name, zeroifnull(name) + 1)


def _null_safe_add(a: Column, b: Column) -> Column:
    return coalesce(a + b, a, b)


def _estimate_sizes(rows: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Estimate the size of the largest group and the total row count from a sample."""
    fraction = skew.sample_fraction()
    sizes = rows.sample(fraction, seed=0).groupBy(*keys).agg(count("*").alias("_size"))
    max_group_size, total_rows = (
        sizes.agg(F.max("_size"), F.sum("_size")).fillna(0).first()
    )
    return round(max_group_size / fraction), round(total_rows / fraction)


class _RangePartitioner:
    """Splits rows, sorted by ``keys`` and ``order``, into ranges of about equal size.

    There is one boundary per task. The boundaries come from a fixed-size sample, which affects only
    how balanced the ranges are. Because they are literals, a row is assigned to the same range in
    every pass and every retry, which Spark's own range partitioning does not guarantee.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        n_ranges: int,
        n_rows: int,
    ) -> None:
        def hash_group_keys(sort_key: Column) -> Column:
            return xxhash64(lit(0), *(sort_key[key] for key in keys))

        self._place = struct(*keys, *order)
        fraction = min(1.0, n_ranges * _SAMPLES_PER_RANGE / n_rows)
        sample = rows.sample(fraction, seed=0).select(self._place.alias("place"))
        self._type = sample.schema["place"].dataType
        # Serialize the boundaries as JSON so they become literals without Python type conversion.
        boundaries = sorted(
            sample.withColumn("range", ntile(n_ranges).over(Window.orderBy("place")))
            .filter(col("range") > 1)
            .groupBy("range")
            .agg(to_json(F.min("place"), _MICROSECOND_TIMESTAMP_OPTIONS).alias("text"))
            .withColumn(
                "group",
                hash_group_keys(
                    from_json("text", self._type, _MICROSECOND_TIMESTAMP_OPTIONS)
                ),
            )
            .collect()
        )
        self._cuts = [boundary.text for boundary in boundaries]
        self.is_cut = hash_group_keys(self._place).isin(
            {boundary.group for boundary in boundaries}
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``_range``, the number of boundaries at or before the row, using binary search."""
        rows = rows.withColumns({"_place": self._place, "_range": lit(0)})
        for bit in reversed(range(len(self._cuts).bit_length())):
            midpoints_json = ",".join(self._cuts[(1 << bit) - 1 :: 2 << bit])
            midpoints = from_json(
                lit(f"[{midpoints_json}]"),
                ArrayType(self._type),
                _MICROSECOND_TIMESTAMP_OPTIONS,
            )
            in_upper_half = (get(midpoints, "_range") <= col("_place")).eqNullSafe(True)
            rows = rows.withColumn(
                "_range", 2 * col("_range") + in_upper_half.cast("int")
            )
        return rows.drop("_place")


def _compute_carry_ins(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Compute the carry-in (``_carried``) for each segment (``_piece``) from the rest of its group."""
    totals = df.groupBy(*keys, "_range").agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
    )
    carry_in = struct(
        *(agg.over(name, keys, ["_range"]).alias(name) for name, agg in columns.items())
    )
    return totals.select(_segment_key(keys), carry_in.alias("_carried"))


def _apply_carry_ins(
    df: DataFrame,
    carry_ins: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    local_aggs = {
        name: agg.over(agg.value, [*keys, "_range"], order)
        for name, agg in columns.items()
    }
    merged_aggs = {
        name: agg.merge(col(name), col("_carried")[name])
        for name, agg in columns.items()
    }
    return (
        df.withColumns(local_aggs)
        .select("*", _segment_key(keys))
        .join(carry_ins, "_piece", "left")
        .withColumns(merged_aggs)
        .drop("_piece", "_carried", "_range")
    )


def _segment_key(keys: Sequence[str]) -> Column:
    # Wrapping the keys in a struct makes the join null-safe.
    return (struct("_range", *keys) if keys else col("_range")).alias("_piece")
