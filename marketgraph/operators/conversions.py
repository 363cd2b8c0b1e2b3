"""Match purchases to views and likes for the same user and product within a time window.

Both operations are logically range joins. Neither materializes the matching pairs, whose count
grows quadratically when a user interacts with the same product repeatedly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, when, zeroifnull

from marketgraph.balanced.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from marketgraph.balanced.skew import salted_join
from marketgraph.functions.times import plus_seconds, time_bucket

_USER_PRODUCT_KEYS = ["user_id", "product_id"]

# Tie-break order for markers with equal timestamps, so both lookback bounds are inclusive.
_OPENS, _VIEWED, _CLOSES = range(3)


def attribute_views_to_purchases(
    views: DataFrame, purchases: DataFrame, lookback_seconds: int
) -> DataFrame:
    """Return the view count and the first and last view times in each purchase's lookback window.

    Views and window bounds become markers on one timeline per (user, product). A purchase's view
    count is the difference between the running counts at its window's end and start markers.
    """
    window_bounds = stack(
        lit(2),
        plus_seconds("event_time", -lookback_seconds),
        lit(_OPENS),
        "event_time",
        lit(_CLOSES),
    )
    markers = purchases.select(
        *_USER_PRODUCT_KEYS, "delivery_id", window_bounds.alias("event_time", "mark")
    ).unionByName(
        views.select(
            *_USER_PRODUCT_KEYS, "delivery_id", "event_time", lit(_VIEWED).alias("mark")
        )
    )

    def when_marker(marker: int, value: Column) -> Column:
        return when(col("mark") == marker, value)

    timeline = with_running_aggregates(
        markers,
        _USER_PRODUCT_KEYS,
        ["event_time", "mark", "delivery_id"],
        n_seen=sum_before(when_marker(_VIEWED, lit(1))),
        last_view=max_before(when_marker(_VIEWED, col("event_time"))),
        next_view=min_after(when_marker(_VIEWED, col("event_time"))),
    )
    cumulative_views = zeroifnull("n_seen")
    n_views = F.sum(when_marker(_CLOSES, cumulative_views).otherwise(-cumulative_views))
    return (
        timeline.filter(col("mark") != _VIEWED)
        .groupBy("delivery_id", *_USER_PRODUCT_KEYS)
        .agg(
            n_views.alias("n_views"),
            when(n_views > 0, F.min(when_marker(_OPENS, col("next_view")))).alias(
                "first_view_at"
            ),
            when(n_views > 0, F.max(when_marker(_CLOSES, col("last_view")))).alias(
                "last_view_at"
            ),
        )
    )


def find_unconverted_likes(
    likes: DataFrame, purchases: DataFrame, window_seconds: int
) -> DataFrame:
    """Return likes not followed by a purchase within ``window_seconds`` (both bounds inclusive).

    Events are grouped into time buckets of that length. A like converts if the last purchase in its
    bucket or the first in the next falls within its window, so only those two need checking.
    """
    bucket = time_bucket("event_time", window_seconds)
    bucket_assignments = stack(lit(2), bucket, lit(True), bucket - 1, lit(False))
    candidate_purchases = (
        purchases.select(
            *_USER_PRODUCT_KEYS,
            "event_time",
            bucket_assignments.alias("slot", "is_own")
        )
        .groupBy(*_USER_PRODUCT_KEYS, "slot")
        .agg(
            F.max(when(col("is_own"), col("event_time"))).alias("last_of_own"),
            F.min(when(~col("is_own"), col("event_time"))).alias("first_of_next"),
        )
    )
    is_converted = (col("last_of_own") >= col("event_time")) | (
        col("first_of_next") <= plus_seconds("event_time", window_seconds)
    )
    bucketed_likes = likes.withColumn("slot", bucket)
    return (
        salted_join(
            bucketed_likes,
            candidate_purchases,
            [*_USER_PRODUCT_KEYS, "slot"],
            "delivery_id",
            "left",
        )
        .filter(~is_converted.eqNullSafe(True))
        .select(*likes.columns)
    )
