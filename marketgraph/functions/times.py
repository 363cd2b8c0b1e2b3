"""Epoch-based time arithmetic that is independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    timestamp_seconds,
    try_add,
    unix_micros,
    unix_seconds,
    window,
)

from marketgraph.settings import Windowing

# Durations in seconds.
MINUTE = 60
HOUR = 3_600
DAY = 86_400

MICROS_PER_SECOND = 1_000_000

# Spark's watermark starts at the epoch. This shift moves any date from year 1 onward past it.
WATERMARK_SHIFT_SECONDS = 2_000 * 366 * DAY


def time_bucket(time: Column | str, seconds: int) -> Column:
    """Return the index of the bucket of length ``seconds`` that contains ``time``."""
    return floor(unix_seconds(time) / seconds)


def time_bucket_start(time: Column | str, seconds: int) -> Column:
    """Return the start of the bucket of length ``seconds`` that contains ``time``."""
    return timestamp_seconds(time_bucket(time, seconds) * seconds)


def utc_day(time: Column | str) -> Column:
    """Return the calendar date of ``time`` in UTC."""
    return date_from_unix_date(time_bucket(time, DAY).cast("int"))


def plus_seconds(time: Column | str, seconds: int) -> Column:
    """Add ``seconds`` to ``time``, preserving microsecond precision."""
    return timestamp_micros(unix_micros(time) + seconds * MICROS_PER_SECOND)


def with_shifted_watermark(
    events: DataFrame, delay: str, shift_seconds: int = WATERMARK_SHIFT_SECONDS
) -> DataFrame:
    """Shift ``event_time`` forward and watermark it. The caller must shift its results back."""
    shifted_micros = try_add(
        unix_micros("event_time"), lit(shift_seconds * MICROS_PER_SECOND)
    )
    shifted_events = events.withColumn("event_time", timestamp_micros(shifted_micros))
    return shifted_events.withWatermark("event_time", delay)


def sliding_window(window_settings: Windowing) -> Column:
    """Return the sliding windows that contain an event, as column ``window``.

    Each row is repeated once per window (length / slide times). Rows with a null time are dropped.
    """
    length = window_settings.window_seconds
    slide = window_settings.slide_seconds
    return window("event_time", f"{length} seconds", f"{slide} seconds")
