"""Sessionization: group each user's events into sessions separated by an inactivity gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from marketgraph.balanced.skew import skew_join
from marketgraph.functions.events import is_action, all_not_null
from marketgraph.functions.times import MINUTE, plus_seconds, time_bucket
from marketgraph.schema import PURCHASE
from marketgraph.storage.folder import Folder
from marketgraph.storage.scratch import materialize
from marketgraph.streaming.carried import StatefulJob, HighWaterMark, StepResult

_SESSION_KEYS = ("user_id", "session_start", "session_end")
_SESSION_SCHEMA = "user_id string, session_start timestamp, session_end timestamp"


class UserSessions(StatefulJob):
    """Emits each session once no event can extend it, then evicts it from the state.

    The state has one row per open session and product, so even a crawler's unbounded session is
    distributed across tasks and its products are never collected into a set. Events beyond the
    allowed lateness could overlap a closed session, so they are routed to the late-event output.
    """

    columns = ("event_time", "user_id", "product_id", "action_type")
    clock_column = "event_time"

    def __init__(
        self, folder: Folder, gap_seconds: int = 30 * MINUTE, lateness_seconds: int = 10
    ) -> None:
        super().__init__(
            folder,
            f"{_SESSION_SCHEMA}, product_id string, n_events bigint, n_purchases bigint",
            f"{_SESSION_SCHEMA}, n_events bigint, n_products bigint, n_purchases bigint",
        )
        self._gap = gap_seconds
        self.lateness_seconds = lateness_seconds

    def step(
        self, state: DataFrame, batch: DataFrame, high_water_mark: HighWaterMark
    ) -> StepResult:
        # Treat each new event as a single-event session before merging.
        is_purchase = is_action(PURCHASE).eqNullSafe(True).cast("int")
        new_sessions = batch.filter(all_not_null("user_id", "event_time")).select(
            "user_id", "event_time", "event_time", "product_id", lit(1), is_purchase
        )
        partial_sessions = new_sessions.toDF(*state.columns).unionByName(state)
        # Buckets are one gap wide, so a user's rows ending in the same bucket share a session.
        partial_sessions = partial_sessions.withColumn(
            "slot", time_bucket("session_end", self._gap)
        )
        bucket_totals = partial_sessions.groupBy("user_id", "slot", "product_id").agg(
            *_totals()
        )
        session_bounds = self._session_of_each_slot(partial_sessions)
        joined = materialize(
            skew_join(bucket_totals, session_bounds, ["user_id", "slot"])
        )

        is_closed = (
            plus_seconds("session_end", self._gap + self.lateness_seconds)
            < high_water_mark.now
        )
        open_sessions = (
            joined.filter(~is_closed)
            .groupBy(*_SESSION_KEYS, "product_id")
            .agg(*_totals())
        )
        return StepResult(open_sessions, _summarize_sessions(joined.filter(is_closed)))

    def result(self) -> DataFrame:
        """Return both closed and open sessions."""
        return self.output().unionByName(_summarize_sessions(self.state()))

    def _session_of_each_slot(self, partial_sessions: DataFrame) -> DataFrame:
        # A user has at most one interval per time bucket, regardless of event volume.
        intervals = partial_sessions.groupBy("user_id", "slot").agg(
            F.min("session_start").alias("first"), F.max("session_end").alias("last")
        )
        user_window = Window.partitionBy("user_id").orderBy("first", "slot")
        previous_end = F.max("last").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = col("first") <= plus_seconds(previous_end, self._gap)
        session_window = Window.partitionBy("user_id", "session_start")
        return (
            intervals.withColumn(
                "opening", when(is_within_gap, None).otherwise(col("first"))
            )
            .withColumn("session_start", F.max("opening").over(user_window))
            .withColumn("session_end", F.max("last").over(session_window))
            .select("slot", *_SESSION_KEYS)
        )


def _totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_events", "n_purchases")]


def _summarize_sessions(product_counts: DataFrame) -> DataFrame:
    n_products = count_distinct("product_id").alias("n_products")
    return product_counts.groupBy(*_SESSION_KEYS).agg(*_totals(), n_products)
