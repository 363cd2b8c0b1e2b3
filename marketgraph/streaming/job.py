"""Base classes for streaming jobs: query startup, triggers and checkpointing."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketgraph.session import SHUFFLE_PARTITIONS, scoped_conf, get_shuffle_partitions
from marketgraph.settings import Pacing
from marketgraph.sources.replay import Replay
from marketgraph.storage.folder import Folder
from marketgraph.storage.scratch import scratch_scope
from marketgraph.storage.upserts import UpsertTable

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Every state partition writes files in every batch, so cap the partition count for small state.
_SMALL_STATE_PARTITIONS = 16

# Use RocksDB for state that can exceed memory. Tracking row counts would cost a read per write.
_LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted disk, a plain rename is atomic and Hadoop already keeps a checksum of every file.
_MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


class StreamJob(ABC):
    """A streaming query that writes its results to ``folder``.

    Progress is recorded in ``checkpoint``, by default inside ``folder``. A new job using the same
    two folders resumes where the previous one stopped.
    """

    # The input columns that the job reads.
    columns: tuple[str, ...]

    # The size of Spark's state store. Use "large" if it grows with the number of IDs or events.
    state_size: Literal["none", "small", "large"] = "none"

    def __init__(self, folder: Folder, checkpoint: Folder | None = None) -> None:
        self.spark = folder.spark
        self.folder = folder
        self.checkpoint = checkpoint or folder / "_checkpoint"

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's query, from the input stream to the sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results computed so far."""

    def start(self, stream: DataFrame, pacing: Pacing = Pacing()) -> StreamingQuery:
        """Start the query in the background."""
        writer = self.writer(stream).option("checkpointLocation", self.checkpoint.path)
        if pacing.drain:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{pacing.trigger_seconds} seconds")
        # A query copies the session configuration when it starts.
        with scoped_conf(self.spark, self.conf()):
            return writer.start()

    def run(self, stream: DataFrame, pacing: Pacing = Pacing(drain=True)) -> None:
        """Run the query until it terminates, propagating any failure."""
        query = self.start(stream, pacing)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def run_replay(self, replay: Replay, fraction: float = 1.0) -> DataFrame:
        """Process a replayed table up to the given ``fraction`` and return the result."""
        with replay.sized():
            self.run(replay.land(fraction), replay.pacing)
        return self.result()

    def conf(self) -> dict[str, str]:
        """Return the query's SQL configuration. The session's storage settings take precedence."""
        defaults = {
            **(_LARGE_STATE_CONF if self.state_size == "large" else {}),
            **(_MOUNTED_CHECKPOINT_CONF if self.checkpoint.is_mounted() else {}),
        }
        conf = {
            key: self.spark.conf.get(key, default) for key, default in defaults.items()
        }
        if (
            self.state_size == "small"
            and get_shuffle_partitions(self.spark) > _SMALL_STATE_PARTITIONS
        ):
            conf[SHUFFLE_PARTITIONS] = str(_SMALL_STATE_PARTITIONS)
        return conf


class AppendJob(StreamJob):
    """Appends transformed rows to a Parquet table with exactly-once semantics."""

    schema: str
    table_name: str

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Return the rows to append."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        table = self.folder / self.table_name
        return (
            self.transform(stream)
            .writeStream.format("parquet")
            .option("path", table.path)
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            (self.folder / self.table_name).path
        )


class UpsertJob(StreamJob):
    """Maintains a streaming aggregate in ``table``, upserting only the groups each batch updates.

    Writes are idempotent: totals come from Spark's checkpointed state, so a reprocessed batch
    writes the same rows without double counting.
    """

    schema: str
    keys: tuple[str, ...]

    def __init__(self, folder: Folder, checkpoint: Folder | None = None) -> None:
        super().__init__(folder, checkpoint)
        self.table = UpsertTable(folder, self.schema, self.keys)

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Aggregate the stream to one row per combination of ``keys``."""

    def store(self, updates: DataFrame) -> None:
        """Upsert the groups updated by one batch."""
        self.table.upsert(updates)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            self.aggregate(stream), lambda batch, _id: self.store(batch), "update"
        )

    def result(self) -> DataFrame:
        return self.table.current()


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls ``handler`` on each batch, then cleans up its scratch tables."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch, batch_id)

    return stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
