"""Stateful streaming jobs that persist their state in a table between micro-batches.

Spark's session windows and stream-stream joins process all rows for a key in a single task, and the
join emits every matching pair. Storing state in a table lets each batch use regular aggregations
and joins instead, which distribute hot keys across the cluster. State that opens and closes within
one batch is never persisted. Batch n always starts from the state published by batch n - 1, so
replays are idempotent.
"""

from abc import abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from marketgraph.functions.times import plus_seconds
from marketgraph.schema import DELIVERY_SCHEMA
from marketgraph.storage.folder import Folder
from marketgraph.storage.versions import Version, VersionedTables
from marketgraph.streaming.job import StreamJob, for_each_batch

# Initial high-water mark, used until a timestamp is seen: over 100,000 years before the epoch.
_MIN_TIMESTAMP_MICROS = -(1 << 62)


@dataclass(frozen=True)
class HighWaterMark:
    """The maximum timestamp seen, excluding (``before``) and including (``now``) a batch."""

    before: Column
    now: Column


@dataclass(frozen=True)
class StepResult:
    """The result of a batch: the ``state`` for the next batch and any finalized ``output`` rows."""

    state: DataFrame
    output: DataFrame | None = None


class StatefulJob(StreamJob):
    """A job defined by a step function from the previous state and a batch to the next state."""

    # The timestamp column that advances the high-water mark, if the job needs one.
    clock_column: str | None = None

    # Allowed lateness. If set, records further behind the high-water mark are written to the
    # late-record table instead of being passed to step().
    lateness_seconds: int | None = None

    def __init__(
        self, folder: Folder, state_schema: str, output_schema: str | None = None
    ) -> None:
        super().__init__(folder)
        self._states = VersionedTables(folder / "state", {"rows": state_schema})
        output_schemas = {"rows": output_schema} if output_schema else {}
        self._outputs = VersionedTables(folder / "output", output_schemas)
        delivery_schema = StructType.fromDDL(DELIVERY_SCHEMA)
        input_fields = [
            field for field in delivery_schema if field.name in self.columns
        ]
        self._stragglers = VersionedTables(
            folder / "stragglers", {"rows": StructType(input_fields)}
        )

    @abstractmethod
    def step(
        self, state_df: DataFrame, batch: DataFrame, high_water_mark: HighWaterMark
    ) -> StepResult:
        """Process one micro-batch and return the next state and any output."""

    def state(self) -> DataFrame:
        """Return the state after the latest batch."""
        return self._state_of(self._states.newest_first())

    def time(self) -> Column:
        """Return the high-water mark after the latest batch."""
        return _timestamp_literal(
            _get_high_water_mark_micros(self._states.newest_first())
        )

    def output(self) -> DataFrame:
        """Return the finalized rows of all batches through the one that produced :meth:`state`."""
        return self._so_far(self._outputs)

    def stragglers(self) -> DataFrame:
        """Return the records that arrived too late to be processed."""
        return self._so_far(self._stragglers)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(stream_df.select(*self.columns), self._advance)

    def _so_far(self, store: VersionedTables) -> DataFrame:
        next_batch_id = self._states.next_number()
        return store.read_all(
            "rows", (v for v in store.newest_first() if v.number < next_batch_id)
        )

    def _state_of(self, versions: list[Version]) -> DataFrame:
        return self._states.read_all("rows", versions[:1])

    def _tidy_state(self, batch_id: int, high_water_mark: HighWaterMark) -> None:
        # Retain the previous state, since this batch may be replayed until Spark commits it.
        self._states.retire(before=batch_id - 1)

    def _advance(self, batch: DataFrame, batch_id: int) -> None:
        previous_versions = [
            v for v in self._states.newest_first() if v.number < batch_id
        ]
        previous_micros = current_micros = _get_high_water_mark_micros(
            previous_versions
        )
        if self.clock_column:
            is_late = self._is_straggler(_timestamp_literal(previous_micros))
            max_micros = greatest(
                F.max(unix_micros(self.clock_column)), lit(previous_micros)
            )
            current_micros, n_late = batch.agg(max_micros, count_if(is_late)).first()
            if n_late:
                _append(self._stragglers, batch.filter(is_late), batch_id)
                batch = batch.filter(~is_late)

        high_water_mark = HighWaterMark(
            _timestamp_literal(previous_micros), _timestamp_literal(current_micros)
        )
        result = self.step(self._state_of(previous_versions), batch, high_water_mark)
        if result.output is not None:
            _append(self._outputs, result.output, batch_id)
        self._states.publish(
            {"rows": result.state}, batch_id, {"clock": current_micros}
        )
        self._tidy_state(batch_id, high_water_mark)

    def _is_straggler(self, max_timestamp: Column) -> Column:
        if self.lateness_seconds is None:
            return lit(False)
        watermark = plus_seconds(max_timestamp, -self.lateness_seconds)
        return (col(self.clock_column) < watermark).eqNullSafe(True)


class IncrementalStateJob(StatefulJob):
    """A job whose state is too large to rewrite in every batch.

    Each step receives the accumulated state and returns only the new entries as its ``state``.
    """

    @abstractmethod
    def condense(self, state_df: DataFrame, max_timestamp: Column) -> DataFrame:
        """Reduce the state of consecutive batches to the entries needed as of ``max_timestamp``."""

    def state(self) -> DataFrame:
        return self.condense(super().state(), self.time())

    def compact(self) -> None:
        """Compact all stored state now. Spark must already have committed the job's last batch."""
        if versions := self._states.newest_first():
            self._states.merge(
                versions, lambda state_df: self.condense(state_df, self.time())
            )

    def _state_of(self, versions: list[Version]) -> DataFrame:
        return self._states.read_all("rows", versions)

    def _tidy_state(self, batch_id: int, high_water_mark: HighWaterMark) -> None:
        self._states.fold(
            lambda state_df: self.condense(state_df, high_water_mark.before)
        )


def _append(store: VersionedTables, df: DataFrame, batch_id: int) -> None:
    store.publish({"rows": df}, batch_id)
    store.fold()


def _get_high_water_mark_micros(state_versions: list[Version]) -> int:
    return state_versions[0].notes["clock"] if state_versions else _MIN_TIMESTAMP_MICROS


def _timestamp_literal(micros: int) -> Column:
    return timestamp_micros(lit(micros))
