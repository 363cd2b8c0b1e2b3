"""Streaming jobs that update the dashboard's sidebar and graph as files arrive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from marketgraph.balanced.running import with_row_number
from marketgraph.balanced.skew import first_per_group
from marketgraph.functions.csv_text import csv_records
from marketgraph.functions.times import plus_seconds, time_bucket_start
from marketgraph.operators import dashboard
from marketgraph.sources.exports import EDGE_FILE, VERTEX_FILE, decode_exports
from marketgraph.sources.landing import decode_events
from marketgraph.storage.folder import Folder
from marketgraph.storage.graphs import GraphExports
from marketgraph.storage.scratch import materialize
from marketgraph.storage.versions import publish_table
from marketgraph.streaming.carried import (
    StatefulJob,
    HighWaterMark,
    IncrementalStateJob,
    StepResult,
)

_FILE_SORT_KEYS = ("modified_at", "file_id")


class RefreshLoop(StatefulJob):
    """Appends activity counts over the latest ``recent`` files for each interval with a new file.

    A refresh is finalized once a later file arrives. Only the latest files are kept in state, since
    future refreshes cannot include older ones.
    """

    columns = ("file_id", "file_name", "modified_at", "content")
    clock_column = "modified_at"

    def __init__(
        self,
        folder: Folder,
        recent: int = dashboard.RECENT_LIMIT,
        refresh_seconds: int = 5,
    ) -> None:
        if min(recent, refresh_seconds) < 1:
            raise ValueError("a refresh needs at least one file and one second")
        super().__init__(
            folder,
            "modified_at timestamp, file_id bigint, action_type string, product_cat string",
            "refresh_at timestamp, panel string, item string, n bigint",
        )
        self._recent = recent
        self._seconds = refresh_seconds

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        publish_table(self.folder / "legend", dashboard.build_legend(self.spark))
        return super().writer(stream)

    def step(
        self, state: DataFrame, batch: DataFrame, high_water_mark: HighWaterMark
    ) -> StepResult:
        new_events = decode_events(
            batch.filter(col("file_name").endswith(".json")), "content"
        )
        files = materialize(new_events.select(state.columns).union(state))
        is_due = (self._refresh_at() > high_water_mark.before) & (
            self._refresh_at() <= high_water_mark.now
        )
        return StepResult(_newest(files, self._recent), self._panels(files, is_due))

    def newest(self, limit: int) -> DataFrame:
        """Return events from the latest ``limit`` files. At most ``recent`` files are retained."""
        return _newest(self.state(), limit)

    def result(self) -> DataFrame:
        """Return finalized refreshes, plus a provisional one for the open interval."""
        is_open = self._refresh_at() > self.time()
        return self.output().unionByName(self._panels(self.state(), is_open))

    def _refresh_at(self) -> Column:
        return plus_seconds(
            time_bucket_start("modified_at", self._seconds), self._seconds
        )

    def _panels(self, files: DataFrame, is_due: Column) -> DataFrame:
        numbered = materialize(with_row_number(files, [], _FILE_SORT_KEYS, "number"))
        refreshes = numbered.filter(is_due).groupBy(
            self._refresh_at().alias("refresh_at")
        )
        # Bucketed range join: with `recent` files per block, a refresh spans at most two adjacent blocks.
        last_block = floor(col("last") / self._recent)
        refresh_blocks = refreshes.agg(F.max("number").alias("last")).withColumn(
            "block", explode(array(last_block - 1, last_block))
        )
        refresh_files = (
            numbered.withColumn("block", floor(col("number") / self._recent))
            .join(refresh_blocks, "block")
            .filter((col("last") - col("number")).between(0, self._recent - 1))
        )
        return dashboard.count_activity(refresh_files, "refresh_at")


class CurrentGraph(IncrementalStateJob):
    """Publishes the latest complete vertex/edge CSV pair to :attr:`exports` and logs every such pair.

    Files are deduplicated by export and file name, keeping the earliest. A file's content is
    retained in state only until the other file of the pair arrives.
    """

    columns = ("file_id", "export_id", "file_name", "modified_at", "content")

    def __init__(self, folder: Folder) -> None:
        super().__init__(
            folder,
            "export_id bigint, file_name string, modified_at timestamp, file_id bigint, "
            "content string, version bigint",
            "export_id bigint, version bigint, current_from timestamp, n_vertices bigint, "
            "n_edges bigint",
        )
        self.exports = GraphExports(folder / "graph")

    def step(
        self, state: DataFrame, batch: DataFrame, high_water_mark: HighWaterMark
    ) -> StepResult:
        file_keys = ["export_id", "file_name"]
        graph_files = batch.filter(col("file_name").isin(VERTEX_FILE, EDGE_FILE))
        deduplicated = first_per_group(graph_files, file_keys, _FILE_SORT_KEYS)
        new_files = materialize(deduplicated.join(state, file_keys, "left_anti"))
        pending_files = state.join(new_files, "export_id", "left_semi").drop("version")
        files = new_files.unionByName(pending_files)

        (previous_version,) = state.agg(zeroifnull(F.max("version"))).first()
        numbered = with_row_number(
            materialize(_find_complete_exports(files)), [], _FILE_SORT_KEYS, "version"
        )
        log = materialize(
            numbered.withColumn("version", col("version") + previous_version)
        )
        if (
            latest_export := log.orderBy(desc("version"))
            .select("export_id", "version")
            .first()
        ):
            latest_files = files.filter(col("export_id") == latest_export.export_id)
            self.exports.publish(decode_exports(latest_files), latest_export.version)
            self.exports.retire(before=previous_version)

        entries = new_files.join(
            log.select("export_id", "version"), "export_id", "left"
        )
        published = log.withColumnRenamed("modified_at", "current_from")
        return StepResult(self.condense(entries, high_water_mark.now), published)

    def condense(self, entries: DataFrame, as_of: Column) -> DataFrame:
        is_unpaired = count("*").over(Window.partitionBy("export_id")) == 1
        return entries.withColumn("content", when(is_unpaired, col("content")))

    def result(self) -> DataFrame:
        """Return the export log with the validity interval of each version."""
        log = self.output()
        end_times = log.select(col("version") - 1, "current_from").toDF(
            "version", "current_to"
        )
        return log.join(end_times, "version", "left").select(
            "export_id",
            "version",
            "current_from",
            "current_to",
            "n_vertices",
            "n_edges",
        )


def _newest(files: DataFrame, limit: int) -> DataFrame:
    return files.orderBy(*map(desc, _FILE_SORT_KEYS)).limit(limit)


def _find_complete_exports(files: DataFrame) -> DataFrame:
    """Return exports that have at least one vertex and both files present and untruncated.

    Each export takes the timestamp of its later file.
    """
    content = col("content")
    n_data_rows = greatest(size(csv_records(content)) - 1, lit(0))
    n_records = when(content.endswith("\n"), n_data_rows)

    def count_records(file_name: str) -> Column:
        return F.sum(when(col("file_name") == file_name, n_records))

    return (
        files.groupBy("export_id")
        .agg(
            F.max(struct(*_FILE_SORT_KEYS)).alias("later"),
            count_records(VERTEX_FILE).alias("n_vertices"),
            count_records(EDGE_FILE).alias("n_edges"),
        )
        .filter("n_vertices > 0 AND n_edges IS NOT NULL")
        .select("export_id", "later.*", "n_vertices", "n_edges")
    )
