"""Run the action count and graph export streaming jobs over stored input."""

from pyspark.sql import DataFrame, SparkSession

from marketgraph.plans.sql_parts import EDGES_CTE, FEED_CTE, VERTICES_CTE, WINDOWED_CTE
from marketgraph.settings import LiveSettings, Pacing, Windowing
from marketgraph.sources import replay
from marketgraph.sources.replay import ARRIVAL_ORDER, EVENT_ORDER
from marketgraph.storage.scratch import resolve_output_folder
from marketgraph.streaming import drills
from marketgraph.streaming.counts import ActionCounts
from marketgraph.streaming.graphs import GraphExport
from marketgraph.streaming.service import LiveService

# Process a backlog in much larger micro-batches than the live service's ten files.
CATCH_UP = Pacing(files_per_batch=20_000)


def stream_action_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pacing: Pacing = CATCH_UP,
) -> DataFrame:
    """Stream the landed JSON files into a table of action counts per sliding window.

    Returns the table as the last batch left it: an ``event_count`` per window and action. An event
    that comes after the lateness bound has closed one of its windows is missing from that window;
    ``late_window_repair`` puts such counts right. Windows close between batches, so the ``pacing``,
    and nothing else, decides which late events still count.
    """
    job = ActionCounts(resolve_output_folder(spark, output_dir) / "action_counts")
    with replay.workspace(spark, output_dir) as folder:
        return job.catch_up(
            replay.create_archived_json_replay(folder, data_dir, pacing)
        )


def stream_graph_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pacing: Pacing = CATCH_UP,
) -> DataFrame:
    """Export a CSV graph per micro-batch of JSON landing files, and return all batches combined.

    The dashboard renders the latest export. In the result, rows of ``kind`` vertex have a type and
    a label, and rows of ``kind`` edge link ``id`` to ``dst`` with weight ``n``.
    """
    job = GraphExport(resolve_output_folder(spark, output_dir) / "graph")
    with replay.workspace(spark, output_dir) as folder:
        return job.catch_up(
            replay.create_archived_json_replay(folder, data_dir, pacing)
        )


def run_both_streams(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windowing: Windowing = Windowing(),
    pacing: Pacing | None = None,
) -> DataFrame:
    """Replay the history as JSON through the live service and summarize its output.

    Each row gives the distinct key count and total for one ``result``: an action's counts, a
    relationship's edges, or the vertices. Reconcile these with the history to verify a deployment.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    with replay.workspace(spark, output_dir) as folder:
        feed = replay.create_history_json_replay(folder, data_dir, pacing)
        feed.land()
        paths = feed.landing.path, output_folder.path
        service = LiveService(
            spark, LiveSettings(*paths, None, windowing, feed.part_pacing)
        )
        with feed.sized():
            service.run()
    return service.summary()


def restart_action_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test recovery by restarting the counting job halfway through the history; return the counts.

    State for open windows is restored from the checkpoint, so the compacted table must match a
    backfill.
    """
    output_folder = resolve_output_folder(spark, output_dir) / "action_counts"
    with replay.workspace(spark, output_dir) as folder:
        feed = replay.history(folder, data_dir, EVENT_ORDER, ActionCounts.columns)
        return drills.stop_and_resume_counts(feed, output_folder)


def restart_graph_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test recovery from a mid-batch failure of the graph job; return the edges of all batches.

    The retried batch overwrites its first attempt, so every ``edge_count`` must match a run without
    the failure.
    """
    output_folder = resolve_output_folder(spark, output_dir) / "graph"
    with replay.workspace(spark, output_dir) as folder:
        feed = replay.history(folder, data_dir, ARRIVAL_ORDER, GraphExport.columns)
        return drills.fail_and_recover_export(feed, output_folder).edges


RUN_BOTH_STREAMS_SQL = f"""
WITH {FEED_CTE}, {WINDOWED_CTE}, {VERTICES_CTE}, {EDGES_CTE}
SELECT 'action_counts' AS result, action_type AS item,
    count(DISTINCT window_start) AS n_keys, count(*) AS total
FROM windowed GROUP BY action_type
UNION ALL
SELECT 'edges', relationship, count(DISTINCT (src, dst)), count(*) FROM edges GROUP BY relationship
UNION ALL
SELECT 'vertices', NULL, count(*), count(*) FROM vertices
"""

RESTART_ACTION_COUNTS_SQL = f"""
WITH {FEED_CTE}, {WINDOWED_CTE}
SELECT window_start, window_end, action_type, count(*) AS event_count FROM windowed GROUP BY ALL
"""

RESTART_GRAPH_EXPORT_SQL = f"""
WITH {FEED_CTE}, {EDGES_CTE}
SELECT src, dst, relationship, count(*) AS edge_count FROM edges GROUP BY ALL
"""
