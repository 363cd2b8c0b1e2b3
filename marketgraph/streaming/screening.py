"""Streaming data quality jobs: deduplication, late-event quarantine and price alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from marketgraph.functions.events import all_not_null
from marketgraph.functions.times import (
    DAY,
    WATERMARK_SHIFT_SECONDS,
    plus_seconds,
    with_shifted_watermark,
)
from marketgraph.operators.quality import find_out_of_band_prices
from marketgraph.schema import DELIVERY_SCHEMA, EVENT_FIELDS, EVENT_SCHEMA
from marketgraph.sources.landing import decode_files
from marketgraph.storage.folder import Folder
from marketgraph.storage.versions import VersionedTables
from marketgraph.streaming.job import AppendJob, StreamJob, for_each_batch


def _is_within_horizon(horizon_seconds: int) -> Column:
    deadline = plus_seconds("event_time", horizon_seconds)
    return all_not_null("event_time") & (col("arrived_at") <= deadline)


class EventDeduplicator(StreamJob):
    """Deduplicates events from a stream ordered by arrival time.

    Only deliveries that arrive within ``horizon_seconds`` of their event time are accepted, so an
    event's state can be evicted after that. :class:`LateEventQuarantine` stores the rejected rows.
    """

    columns = ("arrived_at", *EVENT_FIELDS)
    state_size = "large"

    def __init__(
        self, folder: Folder, horizon_seconds: int = DAY, lateness_seconds: int = 10
    ) -> None:
        super().__init__(folder)
        self._store = VersionedTables(folder, {"events": EVENT_SCHEMA})
        self._horizon = horizon_seconds
        # Spark drops rows that lie exactly on the watermark, hence the extra millisecond.
        self._memory = f"{horizon_seconds + lateness_seconds} seconds 1 millisecond"

    def conf(self) -> dict[str, str]:
        return {**super().conf(), "spark.sql.streaming.multipleWatermarkPolicy": "min"}

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        accepted = with_shifted_watermark(
            stream.filter(_is_within_horizon(self._horizon)), self._memory
        )
        # With only an event-time watermark, one producer's clock skew could evict all state. This
        # branch emits no rows but adds an arrival-time watermark; Spark uses the minimum of the two.
        arrival_times = stream.select(col("arrived_at").alias("event_time"))
        arrivals = with_shifted_watermark(arrival_times, self._memory).filter(
            ~all_not_null("event_time")
        )
        # Unlike dropDuplicates, an aggregation combines duplicates map-side, before the shuffle. In a
        # stream, current_timestamp() is the batch timestamp, so a new event has only one such value.
        deduplicated = (
            accepted.unionByName(arrivals, allowMissingColumns=True)
            .withColumn("batch_time", current_timestamp())
            .groupBy(*EVENT_FIELDS)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .filter("is_new")
            .withColumn(
                "event_time", plus_seconds("event_time", -WATERMARK_SHIFT_SECONDS)
            )
        )
        return for_each_batch(deduplicated, self._append, "update")

    def _append(self, events: DataFrame, batch_id: int) -> None:
        self._store.publish({"events": events}, batch_id)
        self._store.fold()

    def result(self) -> DataFrame:
        return self._store.read_all("events")


class LateEventQuarantine(AppendJob):
    """Quarantines deliveries that cannot be deduplicated: null event time, or past the horizon."""

    columns = ("delivery_id", *EventDeduplicator.columns)
    schema = DELIVERY_SCHEMA
    table_name = "deliveries"

    def __init__(self, folder: Folder, horizon_seconds: int = DAY) -> None:
        super().__init__(folder)
        self._horizon = horizon_seconds

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(~_is_within_horizon(self._horizon))


class PriceBandAlerts(AppendJob):
    """Appends an alert, with file and line, for each event priced outside its category's band."""

    columns = ("file_id", "content")
    schema = (
        "file_id bigint, line_no int, product_id string, product_cat string, price double, "
        "side string"
    )
    table_name = "alerts"

    def __init__(self, folder: Folder, bands: DataFrame) -> None:
        super().__init__(folder)
        self._bands = bands

    def transform(self, stream: DataFrame) -> DataFrame:
        lines = decode_files(stream)
        events = lines.select(
            "file_id", "line_no", "product_id", "product_cat", "price"
        )
        return find_out_of_band_prices(events, self._bands)
