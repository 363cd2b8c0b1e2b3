"""Impact of late events on the live counts, reconstructed from stored arrival times."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from marketgraph.balanced.running import max_before, with_running_aggregates_by_period
from marketgraph.balanced.skew import skew_join
from marketgraph.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    plus_seconds,
    sliding_window,
    time_bucket,
    time_bucket_start,
)
from marketgraph.operators.windows import window_bounds
from marketgraph.settings import Pacing, Windowing
from marketgraph.storage.scratch import materialize
from marketgraph.storage.upserts import UpsertTable

_CANDIDATE_BOUNDS = (0, 10, 30, MINUTE, 5 * MINUTE, HOUR, DAY)
_COUNT_COLUMNS = ("n_events", "n_first", "n_last")


def count_arrivals_by_trigger(
    deliveries: DataFrame,
    windowing: Windowing = Windowing(),
    trigger_settings: Pacing = Pacing(),
) -> DataFrame:
    """Count arriving events per trigger, window and action, and flag the ``late`` groups.

    A trigger's ``clock`` is the maximum event time of all earlier triggers. The watermark is
    ``clock`` minus the lateness bound, and closes windows that end at or before it. Of the
    ``n_events``, ``n_first`` have this as their first window and ``n_last`` as their last.
    """
    event_time = col("event_time")
    slide = windowing.slide_seconds
    aggregates = {
        "n_events": count("*"),
        "n_first": count_if(event_time >= plus_seconds("window.end", -slide)),
        "n_last": count_if(event_time < plus_seconds("window.start", slide)),
        "newest": F.max(event_time),
    }
    trigger_start = time_bucket_start(
        "arrived_at", trigger_settings.trigger_seconds
    ).alias("trigger_start")
    counts = materialize(
        deliveries.withColumn("window", sliding_window(windowing))
        .groupBy(trigger_start, "window", "action_type")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .select("trigger_start", *window_bounds(), "action_type", *aggregates)
    )
    triggers = counts.groupBy("trigger_start").agg(F.max("newest").alias("newest"))
    day = time_bucket("trigger_start", DAY)
    prior_max_times = with_running_aggregates_by_period(
        triggers, day, ["trigger_start"], clock=max_before("newest")
    )
    arrival_counts = skew_join(
        counts.drop("newest"), prior_max_times.drop("newest"), "trigger_start"
    )
    return arrival_counts.withColumn("late", _is_late(windowing.lateness_seconds))


def _is_late(lateness_seconds: int) -> Column:
    return (col("window_end") <= plus_seconds("clock", -lateness_seconds)).eqNullSafe(
        True
    )


def build_changelog(arrival_counts: DataFrame) -> DataFrame:
    """Return the running count per window and action after each trigger that updated it.

    Expects the output of :func:`count_arrivals_by_trigger`.
    """
    # A partition has at most one row per trigger while its window is open, regardless of volume.
    cumulative_window = Window.partitionBy("window_start", "action_type").orderBy(
        "trigger_start"
    )
    return arrival_counts.filter(~col("late")).select(
        "trigger_start",
        "window_start",
        "action_type",
        F.sum("n_events").over(cumulative_window).alias("event_count"),
    )


def count_live_and_late_events(arrival_counts: DataFrame) -> DataFrame:
    """Count on-time events and dropped late events per window and action.

    Expects the output of :func:`count_arrivals_by_trigger`.
    """
    is_late = col("late")
    n_events = col("n_events")
    return arrival_counts.groupBy("window_start", "window_end", "action_type").agg(
        F.sum(when(is_late, 0).otherwise(n_events)).alias("live_count"),
        F.sum(when(is_late, n_events).otherwise(0)).alias("late_count"),
    )


def count_dropped_by_bound(
    arrival_counts: DataFrame, bounds: Sequence[int] = _CANDIDATE_BOUNDS
) -> DataFrame:
    """Count the events that the live counts would have dropped under each lateness bound.

    Expects the output of :func:`count_arrivals_by_trigger`.

    ``n_missed_events`` counts events dropped from at least one window, and ``missed_share`` is
    their share of all timestamped events. ``n_lost_events`` counts events dropped from all their
    windows, ``n_missed_entries`` the dropped event-window pairs, and ``n_low_counts`` the stored
    counts that end up too low.
    """

    def sum_late_counts(bound: int) -> Column:
        sums = (
            F.sum(when(_is_late(bound), col(name))).alias(name)
            for name in _COUNT_COLUMNS
        )
        return struct(*sums).alias(f"late_{bound}")

    def sum_across_windows(bound: int, name: str) -> Column:
        return zeroifnull(F.sum(f"late_{bound}.{name}"))

    counts = arrival_counts.groupBy("window_start", "action_type").agg(
        F.sum("n_first").alias("n_first"), *map(sum_late_counts, bounds)
    )
    # Windows close in order, so an event dropped from any window is also dropped from its first.
    metrics_per_bound = (
        struct(
            lit(bound).alias("lateness_seconds"),
            sum_across_windows(bound, "n_first").alias("n_missed_events"),
            zeroifnull(sum_across_windows(bound, "n_first") / F.sum("n_first")).alias(
                "missed_share"
            ),
            sum_across_windows(bound, "n_last").alias("n_lost_events"),
            sum_across_windows(bound, "n_events").alias("n_missed_entries"),
            count(f"late_{bound}.n_events").alias("n_low_counts"),
        )
        for bound in bounds
    )
    return counts.agg(array(*metrics_per_bound).alias("options")).select(
        inline("options")
    )


def repair_counts(table: UpsertTable, counts: DataFrame) -> DataFrame:
    """Upsert the full count of every window that dropped late events, and return those windows.

    The full count overwrites the stored one instead of incrementing it, so this is idempotent.
    """
    repairs = counts.filter(col("late_count") > 0).withColumn(
        "repaired_count", col("live_count") + col("late_count")
    )
    table.upsert(repairs.withColumnRenamed("repaired_count", "event_count"))
    return repairs.drop("window_end")
