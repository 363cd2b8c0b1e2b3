"""Tests for the action count job, the graph export job and the service that runs both. Malformed lines are synthetic."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from marketgraph.settings import LiveSettings, Pacing
from marketgraph.sources.landing import stream_events
from marketgraph.storage import versions
from marketgraph.streaming.counts import ActionCounts
from marketgraph.streaming.graphs import GraphExport
from marketgraph.streaming.service import LiveService
from tests.support.feeds import ONE_FILE_PER_BATCH
from tests.support.marketplace import START, as_json, make_event
from tests.support.tables import assert_same_rows, rows_of


def counts_by_window_and_action(rows):
    return {
        ((r.window_start - START).total_seconds(), r.action_type): r.event_count
        for r in rows
    }


def test_late_event_is_counted_only_in_open_windows(json_feed, folder):
    for seconds, action in [
        (75, "VUES"),
        (76, "VUES"),
        (50, "late"),
        (10, "lost"),
        (None, "VUES"),
    ]:
        json_feed.land(make_event(seconds, action))
    job = ActionCounts(folder / "counts")
    query = job.start(json_feed.stream(), ONE_FILE_PER_BATCH)
    query.awaitTermination()

    assert counts_by_window_and_action(rows_of(job.result())) == {
        (30, "VUES"): 2,
        (60, "VUES"): 2,
        (30, "late"): 1,
    }
    state_metrics = [progress.stateOperators[0] for progress in query.recentProgress]
    assert [metrics.numRowsUpdated for metrics in state_metrics] == [2, 2, 1, 0, 0]
    assert [metrics.numRowsDroppedByWatermark for metrics in state_metrics] == [
        0,
        0,
        1,
        2,
        0,
    ]


def test_reads_ten_files_per_batch_and_evicts_expired_windows(spark, json_feed, folder):
    for n in range(12):
        json_feed.land(make_event(n * 600))
    events_df = stream_events(spark, str(json_feed.path))
    query = ActionCounts(folder / "counts").start(events_df, Pacing(drain=True))
    query.awaitTermination()

    assert [progress.numInputRows for progress in query.recentProgress] == [10, 2, 0]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    assert spark.sql("SELECT sum(event_count) FROM action_counts").first()[0] == 24


def test_restart_restores_open_windows_without_reprocessing_files(json_feed, folder):
    first_file = json_feed.land(make_event(1), make_event(2, None))
    json_feed.run(ActionCounts(folder / "counts"))
    first_file.write_text(as_json(make_event(1, "rewritten")))
    json_feed.land(make_event(3), '{"timestamp": "2026-')
    counts = counts_by_window_and_action(json_feed.run(ActionCounts(folder / "counts")))
    assert counts == {(-30, "VUES"): 2, (0, "VUES"): 2, (-30, None): 1, (0, None): 1}


def test_reads_file_with_old_modification_time(spark, json_feed, folder):
    os.utime(json_feed.land(make_event(0)))
    job = GraphExport(folder / "graph")
    query = job.start(
        stream_events(spark, str(json_feed.path)), Pacing(trigger_seconds=0)
    )
    try:
        query.processAllAvailable()
        json_feed.land(make_event(1, "ACHAT"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.cumulative().edges.count() == 3


def test_compaction_failure_causes_no_data_loss_or_duplicates(
    json_feed, folder, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_VERSIONS", 2)
    for _ in range(5):
        json_feed.land(make_event(seller_id=None))
    original_point_at = versions.VersionedTables._point_at

    def fail_on_compaction_commit(store, new_versions):
        if any(version.folded for version in new_versions):
            raise OSError("power cut")
        original_point_at(store, new_versions)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(versions.VersionedTables, "_point_at", fail_on_compaction_commit)
        json_feed.run(GraphExport(folder / "graph"))
    recovered_job = GraphExport(folder / "graph")
    json_feed.run(recovered_job)
    assert rows_of(recovered_job.cumulative().edges) == [("usr_1", "prod_1", "VUES", 5)]


def test_current_graph_is_latest_batch_with_vertices(json_feed, folder):
    json_feed.land(make_event())
    json_feed.land(make_event(user_id="", user_city=None, seller_id=None))
    json_feed.land("not JSON", "{}")
    job = GraphExport(folder / "graph")
    json_feed.run(job)

    current_graph = job.exports.current()
    assert_same_rows(
        rows_of(current_graph.vertices),
        [("", "User", None), ("prod_1", "Product", "Mode")],
    )
    assert rows_of(current_graph.edges) == [("", "prod_1", "VUES")]
    assert job.cumulative().edges.count() == 3


def test_resuming_exports_requires_checkpoint(json_feed, folder):
    json_feed.land(make_event())
    json_feed.run(GraphExport(folder / "graph", folder / "progress"))
    with pytest.raises(ValueError, match="no checkpoint"):
        json_feed.run(GraphExport(folder / "graph", folder / "other progress"))


def test_service_processes_new_files_until_stopped(spark, json_feed, tmp_path):
    folders = (str(tmp_path / name) for name in ("events", "out", "progress"))
    service = LiveService(spark, LiveSettings(*folders, pacing=Pacing(10, 1)))
    stop_event = Event()

    def wait_for(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not service_future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        service_future = pool.submit(service.run, stop_event)
        try:
            wait_for(json_feed.path.exists)
            json_feed.land(make_event(0, "ACHAT"))
            wait_for(lambda: not service.counts.result().isEmpty())
            wait_for(lambda: not service.graph.exports.current().edges.isEmpty())
        finally:
            stop_event.set()
        service_future.result()

    assert not spark.streams.active
    assert {entry.name for entry in (tmp_path / "progress").iterdir()} == {
        "action_counts",
        "graph",
    }
    panels = service.panels()
    assert rows_of(panels["graph size"]) == [(3, 2)]
    assert ("Seller", "#5EBD7A") in rows_of(panels["legend"])
    expected = [("actions", "ACHAT", 1, 1), ("purchases", "Mode", 1, 1)]
    assert_same_rows(rows_of(panels["recent activity"]), expected)


def test_retaining_recent_files_avoids_listing_landing_folder(
    spark, json_feed, tmp_path
):
    for action in ("VUES", "VUES", "AIME"):
        json_feed.land(make_event(0, action))
    output_dir = str(tmp_path / "out")
    options = {"pacing": Pacing(2, drain=True), "recent_files": 2}
    LiveService(spark, LiveSettings(str(json_feed.path), output_dir, **options)).run()
    panels = LiveService(
        spark, LiveSettings(str(tmp_path / "gone"), output_dir, **options)
    ).panels()
    expected = [("actions", "AIME", 1, 1), ("actions", "VUES", 1, 2)]
    assert_same_rows(rows_of(panels["recent activity"]), expected)


def test_job_failure_stops_both_queries_and_propagates(spark, json_feed, tmp_path):
    def fail_export(_batch_df, _batch_id):
        raise OSError("disk full")

    json_feed.land(make_event())
    service = LiveService(
        spark, LiveSettings(str(json_feed.path), str(tmp_path / "out"))
    )
    service.graph.export_batch = fail_export
    with pytest.raises(StreamingQueryException, match="disk full"):
        service.run()
    assert not spark.streams.active
