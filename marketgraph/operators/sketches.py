"""Approximate distinct counts and quantiles from bounded-size sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
    xxhash64,
)

from marketgraph.functions.events import is_action, has_valid_price, all_not_null
from marketgraph.functions.times import utc_day
from marketgraph.schema import ACTIONS

# 2**14 HyperLogLog registers: at most 16 KiB, with a standard error of 0.8%. At low cardinality
# the sketch stays sparse and nearly exact.
_USER_SKETCH_BITS = 14

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
_QUANTILE_ACCURACY = 1_000


def user_sketch() -> Column:
    """Aggregate ``user_id`` values, which must not be null, into a mergeable HyperLogLog sketch."""
    # Hash first so that an empty id is counted; the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64("user_id"), _USER_SKETCH_BITS)


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build a sketch of distinct ``users`` per seller and UTC day."""
    return (
        events.filter(all_not_null("seller_id", "user_id", "event_time"))
        .groupBy("seller_id", utc_day("event_time").alias("event_day"))
        .agg(user_sketch().alias("users"))
    )


def estimate_seller_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each seller's daily and rolling seven-day distinct users.

    Needs only the output of :func:`build_daily_user_sketches`.
    """
    # Each seller partition has at most one row per calendar day.
    rolling_week = (
        Window.partitionBy("seller_id")
        .orderBy(unix_date("event_day"))
        .rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "seller_id",
        "event_day",
        hll_sketch_estimate("users").alias("day_users"),
        hll_sketch_estimate(hll_union_agg("users").over(rolling_week)).alias(
            "week_users"
        ),
    )


def estimate_price_quantiles(events: DataFrame) -> DataFrame:
    """Estimate quantiles of valid prices per category and action, within 0.1% rank error."""
    quantiles = percentile_approx(
        "price", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        events.filter(
            is_action(*ACTIONS) & all_not_null("product_cat") & has_valid_price()
        )
        .groupBy("product_cat", "action_type")
        .agg(
            count("*").alias("n_prices"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
