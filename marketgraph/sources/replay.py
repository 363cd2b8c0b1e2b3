"""Replay a stored table as a stream to backfill the output of a streaming job.

Each row of a stored table represents one delivered file, so ``files_per_batch`` counts rows. That
setting alone determines batch boundaries. Table size and core count only determine how many part
files, and therefore tasks, each batch is split into.
"""

import math
import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, floor, lit, regexp_extract

from marketgraph.balanced.running import with_row_number
from marketgraph.functions.json_events import event_to_json
from marketgraph.session import SHUFFLE_PARTITIONS, scoped_conf, get_shuffle_partitions
from marketgraph.settings import Pacing
from marketgraph.sources import landing, tables
from marketgraph.storage.folder import Folder
from marketgraph.storage.formats import PARQUET, TEXT
from marketgraph.storage.scratch import create_scratch_folder
from marketgraph.storage.versions import VersionedTables

EVENT_ORDER = ("event_time", "delivery_id")
ARRIVAL_ORDER = ("arrived_at", "delivery_id")
FILE_ORDER = ("modified_at", "file_id")
ANY_ORDER = ()

# Target batch count and maximum rows per batch when no pacing is given. The row limit has priority.
USUAL_BATCHES = 3
LONGEST_BATCH = 1_000_000_000

# Triggers have a fixed overhead, so batch-aware jobs process up to this many batches per trigger.
BATCHES_PER_TRIGGER = 64
BATCH_NUMBER = "batch_number"

# Bounds on the source table bytes per part file, and therefore per task.
MIN_PART_BYTES = 512 << 10
MAX_PART_BYTES = 128 << 20

# Approximate size and processing cost of JSON text relative to the stored rows.
_JSON_WEIGHT = 5

_MOVES_AT_A_TIME = 16

# Spark's output file name pattern. Captures the task number and the file index within that task.
_PART_NAME = re.compile(r"part-(\d+)-.*-c(\d+)\..*")


class Replay:
    """Stages a stored table as sequential part files and moves them into a landing folder.

    Part files persist in ``folder``, so a later replay there resumes where this one stopped. With
    ``as_json``, the only column is JSON text, which is parsed by the live feed's reader. Batches
    run back to back. Without an ``order`` there is no shuffle, and a batch may be smaller than
    ``pacing`` allows. Jobs whose results do not depend on batch boundaries can omit ``pacing`` to
    skip row numbering. With ``in_bulk``, the batches in one trigger share the available cores, so
    each is written as fewer part files.
    """

    def __init__(
        self,
        folder: Folder,
        data_dir: str,
        table_name: str,
        order: Sequence[str],
        columns: Sequence[Column | str],
        as_json: bool = False,
        pacing: Pacing | None = None,
        in_bulk: bool = False,
    ) -> None:
        self._spark = spark = folder.spark
        source = tables.get_table_location(spark, data_dir, table_name)
        df = tables.read(spark, data_dir, table_name)
        n_bytes = source.size_in_bytes()
        n_rows = max(1, df.count())
        default_pacing = Pacing(min(math.ceil(n_rows / USUAL_BATCHES), LONGEST_BATCH))
        self.pacing = replace(pacing or default_pacing, drain=True)
        rows_per_batch = min(self.pacing.files_per_batch, n_rows)
        batch_bytes = n_bytes * rows_per_batch // n_rows
        self._partitions = min(
            get_shuffle_partitions(spark), _choose_task_count(spark, batch_bytes)
        )
        self._can_number = bool(as_json and order and pacing)
        self._per_trigger = min(
            BATCHES_PER_TRIGGER, math.ceil(MAX_PART_BYTES / (batch_bytes or 1))
        )
        n_batches = math.ceil(n_rows / rows_per_batch)
        batches_per_trigger = (
            min(n_batches, self._per_trigger) if in_bulk and self._can_number else 1
        )
        n_tasks = _choose_task_count(
            spark, batches_per_trigger * batch_bytes * (_JSON_WEIGHT if as_json else 1)
        )
        parts_per_batch = min(rows_per_batch, math.ceil(n_tasks / batches_per_trigger))
        n_parts = n_batches * parts_per_batch

        file_format = TEXT if as_json else PARQUET
        if not order:
            file_format = file_format.in_files_of(rows_per_batch // parts_per_batch)
        elif pacing:
            df = _assign_parts(
                df, order, rows_per_batch, parts_per_batch
            ).repartitionById(n_parts, "_part")
        else:
            df = df.repartitionByRange(n_parts, *order)
        parts_df = df.select(*columns)
        fingerprint = [
            source.path,
            n_bytes,
            list(order),
            parts_df.columns,
            rows_per_batch,
        ]
        store = VersionedTables(
            folder / "staged", {"parts": parts_df.schema}, file_format
        )
        metadata = {"of": fingerprint, "width": parts_per_batch}
        staged_version = store.latest() or store.publish(
            {"parts": parts_df}, notes=metadata
        )
        if staged_version.notes["of"] != fingerprint:
            raise ValueError(
                f"{folder.path} holds a replay of other input; use a new folder"
            )

        # Trigger settings for landing folder readers, which count part files rather than rows.
        self.part_pacing = Pacing(staged_version.notes["width"], drain=True)
        self.landing = (folder / "landing").create()
        self._staged = store.folder / staged_version.name / "parts"
        self._schema = None if as_json else parts_df.schema
        self._waiting = set(self._staged.names())
        self._parts = _sort_part_names([*self._waiting, *self.landing.names()])
        self.n_batches = math.ceil(len(self._parts) / self.part_pacing.files_per_batch)

    def land(self, share: float = 1.0) -> DataFrame:
        """Move the first ``share`` of all batches to the landing folder and return its stream."""
        parts_per_batch = self.part_pacing.files_per_batch
        parts_to_land = self._parts[
            : math.ceil(self.n_batches * share) * parts_per_batch
        ]

        def move_part(index: int, name: str) -> None:
            if name in self._waiting:
                # Spark processes files in modification time order.
                self._staged.deliver(
                    name, self.landing, modified_millis=(index + 1) * 1000
                )

        with ThreadPoolExecutor(_MOVES_AT_A_TIME) as pool:
            list(pool.map(move_part, range(len(parts_to_land)), parts_to_land))
        self._waiting.difference_update(parts_to_land)

        if self._schema is None:
            return landing.stream_events(
                self._spark, self.landing.path, self.part_pacing
            )
        reader = landing.create_file_stream_reader(self._spark, self.part_pacing)
        return reader.schema(self._schema).parquet(self.landing.path)

    def land_numbered(self) -> DataFrame:
        """Like :meth:`land`, but read many whole batches per trigger and add a batch number column.

        Requires ordered JSON input with explicit pacing. Other input is read one batch at a time.
        """
        unnumbered_df = self.land()
        if not self._can_number:
            return unnumbered_df
        parts_per_batch = self.part_pacing.files_per_batch
        part_id = regexp_extract("_metadata.file_name", _PART_NAME.pattern, 1).cast(
            "bigint"
        )
        extra_columns = {BATCH_NUMBER: floor(part_id / parts_per_batch)}
        pacing = replace(
            self.part_pacing, files_per_batch=parts_per_batch * self._per_trigger
        )
        return landing.stream_events(
            self._spark, self.landing.path, pacing, **extra_columns
        )

    def sized(self) -> AbstractContextManager[None]:
        """Return a context manager that sets the shuffle partition count to suit the batch size.

        Spark adapts batch shuffles to the data size automatically, but not streaming state.
        """
        return scoped_conf(self._spark, {SHUFFLE_PARTITIONS: str(self._partitions)})


@contextmanager
def workspace(spark: SparkSession, output_dir: str | None) -> Iterator[Folder]:
    """Yield the working folder for a replay.

    With an ``output_dir``, files are retained so that the job can be resumed. Without one, the job
    is not resumable and files go to a scratch folder that is deleted on exit.
    """
    if output_dir:
        yield Folder(spark, output_dir) / "replay"
        return
    folder = create_scratch_folder(spark, "replay")
    try:
        yield folder
    finally:
        folder.remove()


def history(
    folder: Folder, data_dir: str, order: Sequence[str], columns: Sequence[str]
) -> Replay:
    """Create a replay of the selected event history columns as typed rows."""
    return Replay(folder, data_dir, "feed_events", order, columns)


def create_history_json_replay(
    folder: Folder, data_dir: str, pacing: Pacing | None = None
) -> Replay:
    """Create a replay of the event history in event-time order, as the producers' JSON lines."""
    json_line = event_to_json().alias("text")
    return Replay(
        folder,
        data_dir,
        "feed_events",
        EVENT_ORDER,
        [json_line],
        as_json=True,
        pacing=pacing,
    )


def create_archived_json_replay(
    folder: Folder, data_dir: str, pacing: Pacing | None = None
) -> Replay:
    """Create a raw text replay of the archived landing folder, combining each batch's files."""
    text = coalesce("content", lit("")).alias("text")
    options = {"as_json": True, "pacing": pacing, "in_bulk": True}
    return Replay(folder, data_dir, "event_files", FILE_ORDER, [text], **options)


def _choose_task_count(spark: SparkSession, n_bytes: int) -> int:
    """Return a task count of one per core, adjusted for very small or very large batches."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, max(2, n_bytes // MIN_PART_BYTES)
    )
    return max(parallelism, math.ceil(n_bytes / MAX_PART_BYTES))


def _assign_parts(
    rows: DataFrame, order: Sequence[str], rows_per_batch: int, width: int
) -> DataFrame:
    """Batch rows by ``order`` and add ``_part``, giving each batch its own ``width`` partitions."""
    batch_number = expr(f"(_number - 1) div {rows_per_batch}")
    part_id = batch_number * width + (col("_number") - 1) % rows_per_batch % width
    return with_row_number(rows, [], order, "_number").withColumn(
        "_part", part_id.cast("int")
    )


def _sort_part_names(names: list[str]) -> list[str]:
    matches = filter(None, map(_PART_NAME.fullmatch, names))
    return [
        match[0]
        for match in sorted(matches, key=lambda match: (int(match[1]), int(match[2])))
    ]
