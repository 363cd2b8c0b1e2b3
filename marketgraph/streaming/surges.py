"""Detect user and product activity spikes, emitting them once as each event-time window closes.

A window closes when the maximum event time reaches its end plus the allowed lateness. Its state is
then evicted and any further events for it are dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, lit, stack

from marketgraph.balanced.skew import skew_join, top_per_group
from marketgraph.functions.events import is_action, all_not_null
from marketgraph.functions.times import (
    HOUR,
    plus_seconds,
    sliding_window,
    time_bucket_start,
)
from marketgraph.schema import ACTIONS
from marketgraph.settings import Windowing
from marketgraph.storage.folder import Folder
from marketgraph.storage.scratch import materialize
from marketgraph.streaming.carried import StatefulJob, HighWaterMark, StepResult


class UserBurstAlerts(StatefulJob):
    """Emits an alert for each user with at least ``min_events`` events in a sliding window.

    The state holds event counts per open window, user and product. This distributes a crawler's
    rows across tasks and allows counting distinct products without collecting them into a set.
    """

    columns = ("event_time", "user_id", "product_id")
    clock_column = "event_time"
    _KEY = ("user_id", "window_start")

    def __init__(
        self, folder: Folder, windowing: Windowing = Windowing(), min_events: int = 20
    ) -> None:
        super().__init__(
            folder,
            "user_id string, window_start timestamp, product_id string, n_events bigint",
            "user_id string, window_start timestamp, n_events bigint, n_products bigint",
        )
        self._windowing = windowing
        self._min_events = min_events

    def step(
        self, state: DataFrame, batch: DataFrame, high_water_mark: HighWaterMark
    ) -> StepResult:
        new_counts = (
            batch.filter(all_not_null("user_id"))
            .select("user_id", sliding_window(self._windowing), "product_id")
            .select("user_id", "window.start", "product_id", lit(1))
            .toDF(*state.columns)
        )
        counts = new_counts.filter(self._is_open(high_water_mark.before)).unionByName(
            state
        )
        is_open = self._is_open(high_water_mark.now)
        # Few users reach the threshold, and only they need a distinct product count.
        bursts = materialize(
            _sum_event_counts(counts.filter(~is_open), *self._KEY).filter(
                self._is_burst()
            )
        )
        return StepResult(
            _sum_event_counts(counts.filter(is_open), *self._KEY, "product_id"),
            self._alerts(skew_join(counts, bursts, self._KEY, "left_semi")),
        )

    def result(self) -> DataFrame:
        """Return emitted alerts, plus alerts for open windows that already meet the threshold."""
        return self.output().unionByName(self._alerts(self.state()))

    def _is_open(self, as_of: Column) -> Column:
        ttl_seconds = self._windowing.window_seconds + self._windowing.lateness_seconds
        return plus_seconds("window_start", ttl_seconds) > as_of

    def _is_burst(self) -> Column:
        return col("n_events") >= self._min_events

    def _alerts(self, counts: DataFrame) -> DataFrame:
        n_products = count_distinct("product_id").alias("n_products")
        totals = counts.groupBy(*self._KEY).agg(
            F.sum("n_events").alias("n_events"), n_products
        )
        return totals.filter(self._is_burst())


class TrendingProducts(StatefulJob):
    """Emits, for each hour, the products with the largest hour-over-hour increase in events.

    The state holds per-product event counts for the open hours and the last closed hour.
    """

    columns = ("event_time", "action_type", "product_id")
    clock_column = "event_time"

    def __init__(
        self, folder: Folder, lateness_seconds: int = 10, limit: int = 10
    ) -> None:
        super().__init__(
            folder,
            "hour_start timestamp, product_id string, n_events bigint",
            "hour_start timestamp, position int, product_id string, n_events bigint, gain bigint",
        )
        self._lateness = lateness_seconds
        self._limit = limit

    def step(
        self, state: DataFrame, batch: DataFrame, high_water_mark: HighWaterMark
    ) -> StepResult:
        new_counts = (
            batch.filter(is_action(*ACTIONS) & all_not_null("product_id"))
            .select(time_bucket_start("event_time", HOUR), "product_id", lit(1))
            .toDF(*state.columns)
        )
        counts = new_counts.filter(self._is_open(high_water_mark.before)).unionByName(
            state
        )
        retained_counts = counts.filter(
            self._is_open(plus_seconds(high_water_mark.now, -HOUR))
        )
        is_closing = self._is_open(high_water_mark.before) & ~self._is_open(
            high_water_mark.now
        )
        return StepResult(
            _sum_event_counts(retained_counts, "hour_start", "product_id"),
            self._risers(counts, is_closing),
        )

    def result(self) -> DataFrame:
        """Return final rankings for closed hours and provisional rankings for open hours."""
        return self.output().unionByName(
            self._risers(self.state(), self._is_open(self.time()))
        )

    def _is_open(self, as_of: Column) -> Column:
        return plus_seconds("hour_start", HOUR + self._lateness) > as_of

    def _risers(self, counts: DataFrame, hour_filter: Column) -> DataFrame:
        # Add each count to its own hour's gain and subtract it from the next to avoid a self-join.
        current_hour = ("hour_start", "n_events", "n_events")
        next_hour = (
            plus_seconds("hour_start", HOUR),
            lit(0).cast("bigint"),
            -col("n_events"),
        )
        deltas = stack(lit(2), *current_hour, *next_hour).alias(
            "hour_start", "n_events", "gain"
        )
        gains = (
            counts.select("product_id", deltas)
            .filter(hour_filter)
            .groupBy("hour_start", "product_id")
            .agg(F.sum("n_events").alias("n_events"), F.sum("gain").alias("gain"))
            .filter(col("gain") > 0)
        )
        top_products = top_per_group(
            gains, ["hour_start"], [desc("gain"), "product_id"], self._limit
        )
        return top_products.select(
            "hour_start", "position", "product_id", "n_events", "gain"
        )


def _sum_event_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("n_events").alias("n_events"))
