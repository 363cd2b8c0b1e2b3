"""Action counts per sliding window of event time."""

import json
import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc_nulls_first,
    explode,
    from_json,
    lit,
    sequence,
    unix_seconds,
    when,
    zeroifnull,
)

from marketgraph.functions.events import is_action, all_not_null
from marketgraph.functions.times import (
    DAY,
    WATERMARK_SHIFT_SECONDS,
    plus_seconds,
    sliding_window,
    time_bucket,
    time_bucket_start,
    with_shifted_watermark,
)
from marketgraph.schema import ACTIONS
from marketgraph.settings import Windowing
from marketgraph.storage.folder import Folder
from marketgraph.storage.upserts import UpsertTable

COUNTS_SCHEMA = "window_start timestamp, window_end timestamp, action_type string, event_count bigint"
COUNTS_KEYS = ("window_start", "action_type")


def aggregate_with_watermark(
    events: DataFrame,
    windowing: Windowing,
    aggregate: Callable[[DataFrame, Windowing], DataFrame],
) -> DataFrame:
    """Aggregate a stream by window, evicting state for windows that the watermark has passed."""
    shift_seconds = (
        WATERMARK_SHIFT_SECONDS + -WATERMARK_SHIFT_SECONDS % windowing.slide_seconds
    )
    watermarked = with_shifted_watermark(
        events, f"{windowing.lateness_seconds} seconds", shift_seconds
    )
    unshifted_bounds = {
        bound: plus_seconds(bound, -shift_seconds)
        for bound in ("window_start", "window_end")
    }
    return aggregate(watermarked, windowing).withColumns(unshifted_bounds)


def window_bounds() -> list[Column]:
    """Flatten the ``window`` struct into ``window_start`` and ``window_end`` columns."""
    return [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]


def action_counts(
    events: DataFrame,
    windowing: Windowing = Windowing(),
    by: Sequence[str] = (),
    **peaks: Column,
) -> DataFrame:
    """Compute ``event_count`` per window and action for a batch or streaming DataFrame.

    Null and unknown actions form their own groups; events with a null event time are excluded.
    ``by`` adds grouping columns, and each expression in ``peaks`` adds its maximum per group.
    """
    events = events.withColumns(peaks)
    max_aggregates = [F.max(name).alias(name) for name in peaks]
    if events.isStreaming:
        panes = events.withColumn("count", lit(1))
    else:
        # Pre-aggregate batch input into panes that never cross a window boundary, so that only
        # the pane counts, not the raw events, are replicated across overlapping windows.
        pane_start = time_bucket_start(
            "event_time", math.gcd(windowing.window_seconds, windowing.slide_seconds)
        )
        grouped_by_pane = events.groupBy(
            pane_start.alias("event_time"), "action_type", *by
        )
        panes = grouped_by_pane.agg(F.count("*").alias("count"), *max_aggregates)
    return (
        panes.groupBy(sliding_window(windowing), "action_type", *by)
        .agg(F.sum("count").alias("event_count"), *max_aggregates)
        .select(*window_bounds(), "action_type", *by, "event_count", *peaks)
    )


def counts_by_batch(events: DataFrame, windowing: Windowing, batch: str) -> DataFrame:
    """The action counts of each numbered ``batch``, and under a null number their totals.

    ``reach`` is how many whole seconds after the window's start the newest event happened.
    """
    duplicated_events = events.withColumn(batch, explode(array(batch, lit(None))))
    counts = action_counts(
        duplicated_events, windowing, [batch], reach=unix_seconds("event_time")
    )
    return counts.withColumn("reach", col("reach") - unix_seconds("window_start"))


def get_max_event_time_by_batch(counts: DataFrame, batch: str) -> DataFrame:
    """Return each batch's maximum event time as ``newest``, in epoch seconds.

    Expects the output of :func:`counts_by_batch`.
    """
    max_event_time = F.max(unix_seconds("window_start") + col("reach")).alias("newest")
    return counts.filter(all_not_null(batch)).groupBy(batch).agg(max_event_time)


def compute_updates_by_batch(
    counts: DataFrame, batch: str, watermarks: Mapping[int, int]
) -> DataFrame:
    """Return the running totals that each batch updated, as of the end of that batch.

    Expects the output of :func:`counts_by_batch`. A batch with a watermark (in epoch seconds) does
    not update windows that end at or before it. An open window has dropped no events, so its
    running count is the total minus the counts of later batches.
    """
    count = col("event_count")
    total_and_later_batches = (
        Window.partitionBy(*COUNTS_KEYS)
        .orderBy(desc_nulls_first(batch))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_count = F.sum(when(all_not_null(batch), -count).otherwise(count)).over(
        total_and_later_batches
    )
    watermark_map = from_json(lit(json.dumps(watermarks)), "map<string, bigint>")
    is_closed = unix_seconds("window_end") <= watermark_map[col(batch).cast("string")]
    return (
        counts.withColumn("event_count", running_count)
        .filter(all_not_null(batch) & ~is_closed.eqNullSafe(True))
        .drop("reach")
    )


def live_counts_table(folder: Folder) -> UpsertTable:
    """Return the live counts table, whose upserts are keyed by window and action."""
    return UpsertTable(folder, COUNTS_SCHEMA, COUNTS_KEYS)


def backfill(
    events: DataFrame, folder: Folder, windowing: Windowing = Windowing()
) -> DataFrame:
    """Upsert the action counts of ``events`` into the table in ``folder`` and return its contents.

    Windows that the events cover are fully overwritten; other windows are left unchanged.
    """
    table = UpsertTable(folder, COUNTS_SCHEMA, ["window_start"])
    table.upsert(action_counts(events, windowing))
    return table.current()


def detect_action_spikes(
    events: DataFrame,
    windowing: Windowing = Windowing(),
    baseline_windows: int = 120,
    factor: float = 3,
    min_events: int = 10,
) -> DataFrame:
    """Find the windows in which an action's count exceeds ``factor`` times its baseline.

    The baseline is the mean count, empty windows included, of the last ``baseline_windows`` windows
    that do not overlap the window itself.
    """
    min_lookback = windowing.window_seconds
    max_lookback = min_lookback + baseline_windows * windowing.slide_seconds - 1
    # Partition by periods of at least a day, replicating into each the windows its lookback needs.
    period_seconds = max(DAY, max_lookback)
    window_period = time_bucket("window_start", period_seconds)
    periods = sequence(
        window_period,
        time_bucket(plus_seconds("window_start", max_lookback), period_seconds),
    )
    lookback_window = (
        Window.partitionBy("action_type", "period")
        .orderBy(unix_seconds("window_start"))
        .rangeBetween(-max_lookback, -min_lookback)
    )
    count = col("event_count")
    lookback_total = col("earlier")
    return (
        action_counts(events.filter(is_action(*ACTIONS)), windowing)
        .withColumn("period", explode(periods))
        .withColumn("earlier", zeroifnull(F.sum(count).over(lookback_window)))
        .filter(col("period") == window_period)
        .filter(
            (count >= min_events) & (count * baseline_windows > lookback_total * factor)
        )
        .withColumn("baseline", lookback_total / baseline_windows)
        .select("window_start", "action_type", "event_count", "baseline")
    )
