"""Streaming sliding-window counts. Spark evicts a window's state once the watermark passes it."""

from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, hll_sketch_estimate
from pyspark.sql.streaming import DataStreamWriter

from marketgraph.functions.events import all_not_null
from marketgraph.functions.times import sliding_window
from marketgraph.operators import windows
from marketgraph.operators.sketches import user_sketch
from marketgraph.settings import Windowing
from marketgraph.sources.replay import BATCH_NUMBER, Replay
from marketgraph.storage.folder import Folder
from marketgraph.storage.scratch import cached
from marketgraph.storage.versions import VersionedTables
from marketgraph.streaming.job import AppendJob, UpsertJob, for_each_batch

# In a live stream, an event only affects late-event filtering from the second batch after its own.
_WATERMARK_LAG = 2


class ActionCounts(UpsertJob):
    """Maintains the current event count per window and action.

    The counts can also be queried in SQL through the temporary view ``action_counts``.
    """

    columns = ("event_time", "action_type")
    schema = windows.COUNTS_SCHEMA
    keys = windows.COUNTS_KEYS
    state_size = "small"
    view_name = "action_counts"

    def __init__(
        self,
        folder: Folder,
        checkpoint: Folder | None = None,
        windowing: Windowing = Windowing(),
    ) -> None:
        super().__init__(folder, checkpoint)
        self._windowing = windowing
        self._clocks = VersionedTables(self.checkpoint / "clocks", {})

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return windows.aggregate_with_watermark(
            stream, self._windowing, windows.action_counts
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        self._refresh_view()
        if BATCH_NUMBER not in stream.columns:
            return super().writer(stream)
        self._clocks.folder.create()
        count_by_batch = partial(windows.counts_by_batch, batch=BATCH_NUMBER)
        counts = windows.aggregate_with_watermark(
            stream, self._windowing, count_by_batch
        )
        return for_each_batch(counts, self.store_batches, "update")

    def catch_up(self, replay: Replay) -> DataFrame:
        """Write the same updates as :meth:`run_replay`, processing multiple batches per trigger.

        The two modes have incompatible state, so a job that was started batch by batch falls back
        to :meth:`run_replay`.
        """
        if self.checkpoint.names() and not self._clocks.folder.exists():
            return self.run_replay(replay)
        self.run(replay.land_numbered(), replay.pacing)
        return self.result()

    def store(self, updates: DataFrame) -> None:
        super().store(updates)
        self._refresh_view()

    def store_batches(self, counts: DataFrame, trigger_id: int) -> None:
        """Upsert the groups updated by each numbered batch in a trigger.

        Spark's watermark only advances between triggers, so a separate one is applied per batch.
        """
        with cached(counts):
            max_event_times = dict(
                windows.get_max_event_time_by_batch(counts, BATCH_NUMBER).collect()
            )
            if not max_event_times:
                return
            watermarks = self._advance_clock(max_event_times, trigger_id)
            updates = windows.compute_updates_by_batch(counts, BATCH_NUMBER, watermarks)
            first = min(max_event_times)
            last = max(max_event_times)
            self.table.upsert_in_turns(
                updates, col(BATCH_NUMBER) - first, last - first + 1
            )
        self._refresh_view()

    def _advance_clock(
        self, max_event_times: dict[int, int], trigger_id: int
    ) -> dict[int, int]:
        """Checkpoint the trigger's high-water marks and return each batch's watermark in seconds."""
        previous = self._clocks.latest(before=trigger_id)
        previous_marks = previous.notes["clock"] if previous else []
        batch_numbers, event_times = zip(
            *previous_marks, *sorted(max_event_times.items())
        )
        high_water_marks = list(zip(batch_numbers, accumulate(event_times, max)))
        self._clocks.publish(
            {}, trigger_id, {"clock": high_water_marks[-_WATERMARK_LAG:]}
        )
        if previous:
            # Retain the previous version: a retry may need it until Spark commits this trigger.
            self._clocks.retire(before=previous.number)
        return {
            batch: max(marks) - self._windowing.lateness_seconds
            for batch in max_event_times
            if (
                marks := [
                    mark
                    for number, mark in high_water_marks
                    if number <= batch - _WATERMARK_LAG
                ]
            )
        }

    def _refresh_view(self) -> None:
        self.result().createOrReplaceTempView(self.view_name)


class ClosedWindows(AppendJob):
    """Appends each window's final counts to an archive, once, when the watermark closes it."""

    columns = ("event_time", "action_type")
    schema = windows.COUNTS_SCHEMA
    table_name = "archive"
    state_size = "small"

    def __init__(self, folder: Folder, windowing: Windowing = Windowing()) -> None:
        super().__init__(folder)
        self._windowing = windowing

    def transform(self, stream: DataFrame) -> DataFrame:
        return windows.aggregate_with_watermark(
            stream, self._windowing, windows.action_counts
        )


class WindowUsers(UpsertJob):
    """Estimates distinct users per window and action using a fixed-size HyperLogLog sketch."""

    columns = ("event_time", "action_type", "user_id")
    schema = "window_start timestamp, action_type string, n_events bigint, approx_users bigint"
    keys = windows.COUNTS_KEYS
    state_size = "small"

    def __init__(self, folder: Folder, windowing: Windowing = Windowing()) -> None:
        super().__init__(folder)
        self._windowing = windowing

    def aggregate(self, stream: DataFrame) -> DataFrame:
        user_events = stream.filter(all_not_null("user_id"))
        return windows.aggregate_with_watermark(
            user_events, self._windowing, _window_users
        )


def _window_users(events: DataFrame, windowing: Windowing) -> DataFrame:
    return (
        events.groupBy(sliding_window(windowing), "action_type")
        .agg(
            count("*").alias("n_events"),
            hll_sketch_estimate(user_sketch()).alias("approx_users"),
        )
        .select(*windows.window_bounds(), "action_type", "n_events", "approx_users")
    )
