"""Forecast hourly traffic from its daily and weekly seasonality."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    median,
    pmod,
    sequence,
    timestamp_seconds,
    try_divide,
    zeroifnull,
)

from marketgraph.functions.events import is_action
from marketgraph.functions.times import HOUR, time_bucket
from marketgraph.schema import ACTIONS
from marketgraph.storage.scratch import materialize

# Days below this fraction of the median daily total (weighted by active hours) count as downtime.
_MIN_DAY_SHARE = 0.2
# Hourly counts are capped at this multiple of the median for that hour of day, plus a small margin.
_SPIKE_FACTOR = 2.5
_SPIKE_MARGIN = 3


def forecast_action_counts(
    events: DataFrame, cutoff: datetime, horizon_hours: int = 72
) -> DataFrame:
    """Return the ``forecast`` and observed ``n_events`` per action and hour from ``cutoff`` on.

    The forecast is the weekday's volume times the hour of day's share times the action's share,
    estimated from all events before the cutoff with short spikes clipped.
    """
    first_hour = int(cutoff.timestamp()) // HOUR
    end_hour = first_hour + horizon_hours
    counts = materialize(
        events.filter(is_action(*ACTIONS))
        .filter(col("event_time") < timestamp_seconds(lit(end_hour * HOUR)))
        .groupBy(time_bucket("event_time", HOUR).alias("hour"), "action_type")
        .agg(count("*").alias("n_events"))
    )
    training_counts = counts.filter(col("hour") < first_hour)
    action_totals = dict(
        training_counts.groupBy("action_type").sum("n_events").collect()
    )
    action_shares = [
        action_totals.get(action, 0) / max(1, sum(action_totals.values()))
        for action in ACTIONS
    ]

    history = materialize(_build_hourly_baseline(training_counts, first_hour))
    hourly_baseline = history.select("time_of_day", "usual").distinct()
    weekday_factor = try_divide(F.sum("calm"), F.sum("usual")).alias("factor")
    volume = zeroifnull("usual") * coalesce("factor", lit(1.0))
    by_action = explode(map_from_arrays(lit(list(ACTIONS)), lit(action_shares)))
    return (
        _with_seasonal_features(
            events.sparkSession.range(first_hour, end_hour).toDF("hour")
        )
        .select("*", by_action.alias("action_type", "share"))
        .join(hourly_baseline, "time_of_day", "left")
        .join(history.groupBy("weekday").agg(weekday_factor), "weekday", "left")
        .join(counts, ["hour", "action_type"], "left")
        .select(
            timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
            "action_type",
            zeroifnull("n_events").alias("n_events"),
            (volume * col("share")).alias("forecast"),
        )
    )


def _with_seasonal_features(hours: DataFrame) -> DataFrame:
    day = floor(col("hour") / 24)
    return hours.withColumns({"time_of_day": pmod("hour", 24), "weekday": pmod(day, 7)})


def _build_hourly_baseline(training_counts: DataFrame, first_hour: int) -> DataFrame:
    """Return clipped hourly counts (``calm``) and hour-of-day means (``usual``) for active days."""
    hourly_counts = training_counts.groupBy("hour").agg(
        F.sum("n_events").alias("n_events")
    )
    day_total = F.sum("n_events").over(Window.partitionBy("day"))
    with_day_totals = hourly_counts.withColumn(
        "day", floor(col("hour") / 24)
    ).withColumn("day_total", day_total)
    median_day_total = with_day_totals.agg(median("day_total")).scalar()
    active_days = (
        with_day_totals.filter(col("day_total") >= _MIN_DAY_SHARE * median_day_total)
        .select("day")
        .distinct()
    )

    # Each window partition has only one row per calendar day.
    hour_of_day_window = Window.partitionBy("time_of_day")
    spike_cap = (
        _SPIKE_FACTOR * median("n_events").over(hour_of_day_window) + _SPIKE_MARGIN
    )
    return (
        active_days.select(
            explode(sequence(col("day") * 24, col("day") * 24 + 23)).alias("hour")
        )
        .filter(col("hour") < first_hour)
        .join(hourly_counts, "hour", "left")
        .fillna(0)
        .transform(_with_seasonal_features)
        .withColumn("calm", least("n_events", spike_cap))
        .withColumn("usual", avg("calm").over(hour_of_day_window))
    )
