"""Streaming conversion tracking: match views and likes to purchases in event-time order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from marketgraph.functions.events import is_action
from marketgraph.functions.times import DAY, HOUR, plus_seconds
from marketgraph.operators.conversions import (
    find_unconverted_likes,
    attribute_views_to_purchases,
)
from marketgraph.operators.journeys import filter_timestamped_interactions
from marketgraph.schema import LIKE, PURCHASE, VIEW
from marketgraph.storage.folder import Folder
from marketgraph.streaming.carried import (
    StatefulJob,
    HighWaterMark,
    IncrementalStateJob,
    StepResult,
)

_COLUMNS = ("delivery_id", "user_id", "product_id", "action_type", "event_time")
_KEY_SCHEMA = "delivery_id bigint, user_id string, product_id string"
_STATE_SCHEMA = f"{_KEY_SCHEMA}, action_type string, event_time timestamp"


class PurchaseAttribution(StatefulJob):
    """Attributes each purchase to the user's views of that product within the lookback window.

    A purchase is buffered until the watermark passes it, since a view may still arrive late. A view
    is evicted once it is outside the lookback window of every pending or future purchase. Events
    that exceed the allowed lateness are routed to the late-event output.
    """

    columns = _COLUMNS
    clock_column = "event_time"

    def __init__(
        self, folder: Folder, lookback_seconds: int = HOUR, lateness_seconds: int = 10
    ) -> None:
        view_stats_schema = (
            "n_views bigint, first_view_at timestamp, last_view_at timestamp"
        )
        super().__init__(folder, _STATE_SCHEMA, f"{_KEY_SCHEMA}, {view_stats_schema}")
        self._lookback = lookback_seconds
        self.lateness_seconds = lateness_seconds

    def step(
        self, state: DataFrame, batch: DataFrame, high_water_mark: HighWaterMark
    ) -> StepResult:
        events = (
            filter_timestamped_interactions(batch)
            .filter(is_action(VIEW, PURCHASE))
            .unionByName(state)
        )
        watermark = plus_seconds(high_water_mark.now, -self.lateness_seconds)
        is_final = col("event_time") < watermark
        in_lookback = is_action(VIEW) & (
            plus_seconds("event_time", self._lookback) >= watermark
        )
        return StepResult(
            events.filter(~is_final | in_lookback),
            self._attribute(events.filter(is_final)),
        )

    def _attribute(self, events: DataFrame) -> DataFrame:
        views = events.filter(is_action(VIEW))
        purchases = events.filter(is_action(PURCHASE))
        return attribute_views_to_purchases(views, purchases, self._lookback)

    def result(self) -> DataFrame:
        """Return finalized attributions, plus provisional ones for pending purchases."""
        return self.output().unionByName(self._attribute(self.state()))


class LikeReminders(IncrementalStateJob):
    """Emits one reminder for each like that does not convert to a purchase by its deadline.

    Each batch writes only its own likes and purchases to state, and evaluates only the likes that
    become due in that batch. Events that exceed the allowed lateness are routed to the late-event
    output.
    """

    columns = _COLUMNS
    clock_column = "event_time"

    def __init__(
        self, folder: Folder, deadline_seconds: int = DAY, lateness_seconds: int = 10
    ) -> None:
        super().__init__(folder, _STATE_SCHEMA, f"{_KEY_SCHEMA}, due_at timestamp")
        self._deadline = deadline_seconds
        self.lateness_seconds = lateness_seconds

    def step(
        self, state: DataFrame, batch: DataFrame, high_water_mark: HighWaterMark
    ) -> StepResult:
        new_events = filter_timestamped_interactions(batch).filter(
            is_action(LIKE, PURCHASE)
        )
        events = new_events.unionByName(state).filter(
            self._is_pending(high_water_mark.before)
        )
        due_likes = self._unanswered(
            events.filter(~self._is_pending(high_water_mark.now)), events
        )
        reminders = due_likes.withColumn(
            "due_at", plus_seconds("event_time", self._deadline)
        )
        return StepResult(
            new_events.filter(self._is_pending(high_water_mark.now)), reminders
        )

    def condense(self, entries: DataFrame, as_of: Column) -> DataFrame:
        # Retain purchases for the full deadline period: the matching like may be stored elsewhere.
        pending = entries.filter(self._is_pending(as_of))
        return self._unanswered(pending, pending).unionByName(
            pending.filter(is_action(PURCHASE))
        )

    def state(self) -> DataFrame:
        """Return the unconverted likes that are not yet due."""
        return super().state().filter(is_action(LIKE))

    def result(self) -> DataFrame:
        return self.output()

    def _is_pending(self, as_of: Column) -> Column:
        return col("event_time") >= plus_seconds(
            as_of, -self._deadline - self.lateness_seconds
        )

    def _unanswered(self, candidates: DataFrame, events: DataFrame) -> DataFrame:
        likes = candidates.filter(is_action(LIKE))
        purchases = events.filter(is_action(PURCHASE))
        return find_unconverted_likes(likes, purchases, self._deadline)
