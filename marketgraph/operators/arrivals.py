"""Arrival metrics for the event feed: lag, outages and backlog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    unix_micros,
    when,
    zeroifnull,
)

from marketgraph.balanced.running import (
    max_before,
    min_before,
    sum_before,
    with_running_aggregates,
    with_running_aggregates_by_period,
)
from marketgraph.balanced.skew import skew_join
from marketgraph.functions.events import all_not_null
from marketgraph.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    plus_seconds,
    time_bucket,
    time_bucket_start,
)
from marketgraph.settings import Pacing, Windowing
from marketgraph.storage.scratch import materialize

_LAG_PERCENTILES = (50, 99)
_LAG_BUCKET_MICROS = 100_000


def compute_lag_profile(
    deliveries: DataFrame, window_settings: Windowing = Windowing()
) -> DataFrame:
    """Compute lag statistics (arrival time minus event time, in seconds) per arrival hour.

    Percentiles are exact but avoid a full sort. A histogram with 100 ms buckets locates the bucket
    containing each percentile, and a second pass ranks only the values in those buckets.
    """
    lag = unix_micros("arrived_at") - unix_micros("event_time")
    lags = deliveries.filter(all_not_null("event_time")).select(
        time_bucket_start("arrived_at", HOUR).alias("hour_start"),
        (lag - pmod(lag, _LAG_BUCKET_MICROS)).alias("bucket"),
        lag.alias("lag"),
    )
    allowed_lateness_micros = window_settings.lateness_seconds * MICROS_PER_SECOND
    histogram = materialize(
        lags.groupBy("hour_start", "bucket").agg(
            count("*").alias("n"),
            count_if(col("lag") < 0).alias("n_early"),
            count_if(col("lag") > allowed_lateness_micros).alias("n_over_bound"),
            F.max("lag").alias("max_lag"),
        )
    )
    hourly_stats = histogram.groupBy("hour_start").agg(
        F.sum("n").alias("n_events"),
        F.sum("n_early").alias("n_early"),
        F.sum("n_over_bound").alias("n_over_bound"),
        F.max("max_lag").alias("max_lag"),
    )
    lag_cols = [*(f"p{percent}_lag" for percent in _LAG_PERCENTILES), "max_lag"]
    return hourly_stats.join(
        _compute_lag_percentiles(lags, histogram, hourly_stats), "hour_start"
    ).select(
        "hour_start",
        "n_events",
        "n_early",
        "n_over_bound",
        *((col(name) / MICROS_PER_SECOND).alias(name) for name in lag_cols),
    )


def _compute_lag_percentiles(
    lags: DataFrame, histogram: DataFrame, hourly_stats: DataFrame
) -> DataFrame:
    bucket_keys = ["hour_start", "bucket"]
    cumulative_histogram = with_running_aggregates(
        histogram.select(*bucket_keys, "n"),
        ["hour_start"],
        ["bucket"],
        below=sum_before("n"),
    )
    rank_in_hour = ceil(col("n_events") * col("percent") / 100)
    target_buckets = (
        skew_join(
            cumulative_histogram,
            hourly_stats.select("hour_start", "n_events"),
            "hour_start",
        )
        .withColumn("percent", explode(lit(list(_LAG_PERCENTILES))))
        .withColumn("rank", rank_in_hour - zeroifnull("below"))
        .filter(col("rank").between(1, col("n")))
        .select(*bucket_keys, "percent", "rank")
    )
    # The bucket width bounds the number of distinct lags, and so the window partition size.
    cumulative_count = F.sum("count").over(
        Window.partitionBy("hour_start", "percent").orderBy("lag")
    )
    return (
        skew_join(lags, materialize(target_buckets), bucket_keys)
        .groupBy("hour_start", "percent", "rank", "lag")
        .count()
        .withColumn("reached", cumulative_count)
        .filter(col("reached") >= col("rank"))
        .groupBy("hour_start")
        .agg(
            *(
                F.min(when(col("percent") == percent, col("lag"))).alias(
                    f"p{percent}_lag"
                )
                for percent in _LAG_PERCENTILES
            )
        )
    )


def detect_outages(
    deliveries: DataFrame, threshold_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Find arrival gaps longer than ``threshold_seconds`` and count the events each one delayed.

    Such a gap cannot fit inside a time bucket of that length, so only the first and last arrival
    in each bucket are needed.
    """
    buckets = deliveries.groupBy(
        time_bucket("arrived_at", threshold_seconds).alias("slot")
    ).agg(F.min("arrived_at").alias("gap_end"), F.max("arrived_at").alias("last"))
    day = time_bucket("gap_end", DAY)
    gaps = materialize(
        with_running_aggregates_by_period(
            materialize(buckets), day, ["slot"], gap_start=max_before("last")
        )
        .filter(col("gap_end") > plus_seconds("gap_start", threshold_seconds))
        .select("gap_start", "gap_end")
    )
    # Bucketing by hour turns the range join into an equi-join with a few gaps per key.
    gap_hours = sequence(time_bucket("gap_start", HOUR), time_bucket("gap_end", HOUR))
    bucketed_events = deliveries.select(
        "arrived_at", "event_time", time_bucket("event_time", HOUR).alias("hour")
    )
    is_in_gap = (col("event_time") > col("gap_start")) & (
        col("event_time") < col("gap_end")
    )
    delayed_events = skew_join(
        bucketed_events, gaps.withColumn("hour", explode(gap_hours)), "hour"
    ).filter(is_in_gap & (col("arrived_at") >= col("gap_end")))
    return (
        gaps.unionByName(delayed_events, allowMissingColumns=True)
        .groupBy("gap_start", "gap_end")
        .agg(count("event_time").alias("n_held_back"))
    )


def compute_backlog(
    deliveries: DataFrame, trigger_settings: Pacing = Pacing()
) -> DataFrame:
    """Compute the peak file backlog and maximum wait per arrival hour under ``trigger_settings``.

    The surplus is cumulative arrivals minus cumulative trigger capacity. The queue length is that
    surplus minus its running minimum (Lindley, 1952), so no iteration is needed.
    """
    interval_seconds = trigger_settings.trigger_seconds
    capacity = trigger_settings.files_per_batch
    triggers = materialize(
        deliveries.groupBy(
            time_bucket("arrived_at", interval_seconds).alias("trigger")
        ).count()
    )
    trigger_start = timestamp_seconds(col("trigger") * interval_seconds)
    day = time_bucket(trigger_start, DAY)

    cumulative_arrivals = with_running_aggregates_by_period(
        triggers, day, ["trigger"], earlier=sum_before("count")
    )
    surpluses = cumulative_arrivals.withColumn(
        "surplus", zeroifnull("earlier") - col("trigger") * capacity
    )
    queue_length = col("count") + col("surplus") - least("lowest", "surplus")
    return (
        with_running_aggregates_by_period(
            surpluses, day, ["trigger"], lowest=min_before("surplus")
        )
        .groupBy(time_bucket_start(trigger_start, HOUR).alias("hour_start"))
        .agg(F.sum("count").alias("n_files"), F.max(queue_length).alias("peak_queue"))
        .withColumn(
            "max_wait_seconds",
            floor((col("peak_queue") - 1) / capacity) * interval_seconds,
        )
    )
