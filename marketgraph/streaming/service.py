"""Concurrent execution of streaming jobs, and the live service that runs the count and graph jobs."""

import time
from collections.abc import Mapping
from contextlib import ExitStack
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit
from pyspark.sql.streaming import StreamingQuery

from marketgraph.operators import dashboard
from marketgraph.settings import LiveSettings, Pacing
from marketgraph.sources.landing import read_files, stream_events, stream_files
from marketgraph.storage.folder import Folder
from marketgraph.streaming.counts import ActionCounts
from marketgraph.streaming.dashboard import RefreshLoop
from marketgraph.streaming.graphs import GraphExport
from marketgraph.streaming.job import StreamJob

_POLL_SECONDS = 0.1
_GRACE_PERIOD_SECONDS = 10


def run_concurrently(
    inputs: Mapping[StreamJob, DataFrame],
    pacing: Pacing,
    stop_event: Event | None = None,
) -> None:
    """Run the jobs until one terminates or ``stop_event`` is set, then stop them all.

    The first failure, if any, is raised. In drain mode, a job that finishes its input successfully
    does not stop the others.
    """
    stop_event = stop_event or Event()
    should_run = any if pacing.drain else all
    queries = []
    with ExitStack() as stack:
        for job, stream in inputs.items():
            queries.append(job.start(stream, pacing))
            stack.callback(_stop_gracefully, queries[-1])
        while True:
            done = stop_event.wait(_POLL_SECONDS) or not should_run(
                query.isActive for query in queries
            )
            # Check before stopping, so a batch interrupted by shutdown is not reported as a failure.
            failures = [failure for query in queries if (failure := query.exception())]
            if failures:
                raise failures[0]
            if done:
                return


def _stop_gracefully(query: StreamingQuery) -> None:
    """Stop after a grace period for the in-flight batch. An interrupted batch reruns on restart."""
    deadline = time.monotonic() + _GRACE_PERIOD_SECONDS
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and time.monotonic() < deadline
    ):
        time.sleep(_POLL_SECONDS)
    query.stop()


class LiveService:
    """Runs the count and graph jobs on one landing folder, each with its own checkpoint.

    If ``recent_files`` is set, a third job maintains the dashboard sidebar. The panels then read
    its state instead of listing the landing folder on every refresh.
    """

    def __init__(self, spark: SparkSession, settings: LiveSettings) -> None:
        self._spark = spark
        self._pacing = settings.pacing
        self._events = Folder(spark, settings.events_dir)
        self._output = output = Folder(spark, settings.output_dir)
        self._progress = Folder(
            spark, settings.checkpoint_dir or (output / "_checkpoints").path
        )
        self.counts = ActionCounts(
            output / "action_counts",
            self._progress / "action_counts",
            settings.windowing,
        )
        self.graph = GraphExport(output / "graph", self._progress / "graph")
        self.activity = None
        if settings.recent_files:
            refresh_seconds = max(1, settings.pacing.trigger_seconds)
            self.activity = RefreshLoop(
                output / "activity", settings.recent_files, refresh_seconds
            )

    def run(self, stop_event: Event | None = None) -> None:
        """Create any missing folders and run the jobs with :func:`run_concurrently`."""
        for folder in (self._events, self._output, self._progress):
            folder.create()
        events = stream_events(self._spark, self._events.path, self._pacing)
        inputs = {self.counts: events, self.graph: events}
        if self.activity:
            inputs[self.activity] = stream_files(
                self._spark, self._events.path, self._pacing
            )
        run_concurrently(inputs, self._pacing, stop_event)

    def panels(self, file_limit: int = dashboard.RECENT_LIMIT) -> dict[str, DataFrame]:
        """Return the current dashboard panels, keyed by title. Can be called from any process.

        Recent activity covers the latest ``file_limit`` files.
        """
        current_graph = self.graph.exports.current()
        panels = {
            "graph size": dashboard.count_graph_rows(current_graph),
            "graph": dashboard.build_graph_view(current_graph),
            "legend": dashboard.build_legend(self._spark),
        }
        if self.activity:
            panels["recent activity"] = dashboard.build_activity_panels(
                self.activity.newest(file_limit)
            )
        elif self._events.exists():
            files = read_files(self._spark, self._events.path)
            latest_events = dashboard.decode_latest_files(files, file_limit)
            panels["recent activity"] = dashboard.build_activity_panels(latest_events)
        sort_keys = desc("window_start"), "action_type"
        return {**panels, "action counts": self.counts.result().orderBy(*sort_keys)}

    def summary(self) -> DataFrame:
        """Summarize the output of both jobs as a key count and total per result and item."""

        def summarize(result_name: str, df: DataFrame) -> DataFrame:
            return (
                df.toDF("item", "n")
                .groupBy(lit(result_name).alias("result"), "item")
                .agg(count("*").alias("n_keys"), F.sum("n").alias("total"))
            )

        full_graph = self.graph.cumulative()
        vertex_summary = full_graph.vertices.agg(
            lit("vertices"), lit(None), count("*"), count("*")
        )
        return (
            summarize(
                "action_counts",
                self.counts.result().select("action_type", "event_count"),
            )
            .union(
                summarize(
                    "edges", full_graph.edges.select("relationship", "edge_count")
                )
            )
            .union(vertex_summary)
        )
