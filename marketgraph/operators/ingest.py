"""Idempotent ingestion of landed files into tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    try_add,
    unix_date,
    when,
    zeroifnull,
)

from marketgraph.functions.events import has_any_event_field
from marketgraph.functions.times import utc_day
from marketgraph.schema import DELIVERY_SCHEMA, EVENT_FIELDS, EVENT_SCHEMA
from marketgraph.sources.landing import decode_files
from marketgraph.storage.folder import Folder
from marketgraph.storage.formats import PARQUET
from marketgraph.storage.scratch import materialize, scratch_scope
from marketgraph.storage.versions import VersionedTables


class LoadedFiles:
    """Tables of parsed events and quarantined lines, with a ledger of ingested files."""

    def __init__(self, folder: Folder) -> None:
        self._store = VersionedTables(
            folder,
            {
                "events": f"file_id bigint, line_no int, {EVENT_SCHEMA}",
                "quarantine": "file_id bigint, line_no int, line string",
                "ledger": "file_id bigint, file_name string, modified_at timestamp",
            },
        )

    def load(self, files: DataFrame) -> None:
        """Ingest files not yet in the ledger, appending to all three tables atomically."""
        new_files = files.join(
            self._store.read_all("ledger"), ["file_id", "file_name"], "left_anti"
        )
        if new_files.isEmpty():
            return
        with scratch_scope():
            lines = decode_files(new_files)
            lines = materialize(
                lines.withColumn("line", when(col("malformed"), col("line")))
            )
            valid_lines = lines.filter(~col("malformed"))
            malformed_lines = lines.filter("malformed")
            self._store.publish(
                {
                    "events": valid_lines,
                    "quarantine": malformed_lines,
                    "ledger": new_files,
                }
            )
        self._store.fold()

    def events(self) -> DataFrame:
        """Return the typed events parsed from well-formed lines."""
        return self._store.read_all("events")

    def quarantine(self) -> DataFrame:
        """Return the malformed lines with their raw text."""
        return self._store.read_all("quarantine")

    def lines(self) -> DataFrame:
        """Return all ingested lines; ``malformed`` lines have null in all eight event fields."""
        malformed_lines = self.quarantine().withColumn("malformed", lit(True))
        return (
            self.events()
            .withColumn("malformed", lit(False))
            .unionByName(malformed_lines, allowMissingColumns=True)
            .select("file_id", "line_no", "malformed", *EVENT_FIELDS)
        )


class EventHistory:
    """Persistent event history with insert-only, deduplicating merges.

    Events have no id, so duplicates are detected by null-safe equality on all eight fields. Data is
    partitioned by UTC event date and each version stores its own daily counts, so a merge reads
    only the partitions that have incoming events.
    """

    def __init__(self, folder: Folder) -> None:
        schemas = {
            "deliveries": f"{DELIVERY_SCHEMA}, day date",
            "days": "event_day date, n_copies bigint, last_id bigint",
        }
        self._store = VersionedTables(folder, schemas, PARQUET.partitioned_by("day"))

    def start_from(self, deliveries: DataFrame) -> None:
        """Seed the history with existing rows, keeping duplicates. No-op if already initialized."""
        if self._store.latest() is None:
            self._append(deliveries)

    def deliveries(self) -> DataFrame:
        """Return all rows in the history."""
        return self._store.read_all("deliveries").drop("day")

    def on_days_of(self, events: DataFrame) -> DataFrame:
        """Read the day partitions matching ``events``. Null event times match the null partition."""
        days = [
            day
            for (day,) in events.select(unix_date(_event_day())).distinct().collect()
        ]
        partition_filter = unix_date("day").isin(days) | (
            isnull("day") & lit(None in days)
        )
        return self._store.read_all("deliveries").filter(partition_filter).drop("day")

    def merge(self, files: DataFrame) -> DataFrame:
        """Append the new events in ``files`` and return the merge counts per event date.

        Each new event gets an unused ``delivery_id``. Its ``arrived_at`` is the earliest
        modification time of the files that contain it.
        """
        self._store.fold()
        existing_counts = self._store.read_all("days")
        incoming_events = materialize(
            decode_files(files, "modified_at")
            .filter(has_any_event_field())
            .groupBy(*EVENT_FIELDS)
            .agg(count("*").alias("n_copies"), F.min("modified_at").alias("arrived_at"))
        )
        # Use a struct as the join key because struct fields are compared with null-safe equality.
        join_key = struct(*EVENT_FIELDS).alias("event")
        existing_keys = self.on_days_of(incoming_events).select(join_key).distinct()
        last_id = existing_counts.agg(F.max("last_id")).first()[0] or 0
        next_id = try_add(lit(last_id), monotonically_increasing_id() + 1)
        new_events = (
            incoming_events.select("*", join_key)
            .join(existing_keys, "event", "left_anti")
            .drop("event")
        )
        with scratch_scope():
            inserted_counts = self._append(
                materialize(new_events.withColumn("delivery_id", next_id))
            )
        return _count_per_day(
            n_before=existing_counts,
            n_incoming=incoming_events.withColumn("event_day", _event_day()),
            n_inserted=inserted_counts,
        ).withColumn("n_after", col("n_before") + col("n_inserted"))

    def _append(self, deliveries: DataFrame) -> DataFrame:
        """Publish ``deliveries`` as a new version and return its daily row counts."""
        daily_counts = deliveries.groupBy(_event_day().alias("event_day")).agg(
            count("*").alias("n_copies"), F.max("delivery_id").alias("last_id")
        )
        tables = {
            "deliveries": deliveries.withColumn("day", _event_day()),
            "days": daily_counts,
        }
        return self._store.read("days", self._store.publish(tables))


def _event_day() -> Column:
    return utc_day("event_time")


def _count_per_day(**tables: DataFrame) -> DataFrame:
    """Sum ``n_copies`` by ``event_day``, with one output column per input table."""
    count_dfs = (
        df.select("event_day", col("n_copies").alias(name))
        for name, df in tables.items()
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    return combined.groupBy("event_day").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in tables)
    )
