"""Tests that catch-up preserves per-batch exports and counts in fewer triggers. Malformed lines are synthetic."""

import json
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from marketgraph.plans.live import stream_action_counts, stream_graph_export
from marketgraph.settings import Pacing, Windowing
from marketgraph.sources import replay
from marketgraph.storage import versions
from marketgraph.streaming.counts import ActionCounts
from marketgraph.streaming.graphs import GraphExport
from tests.support.marketplace import as_json, at, make_event, write_tables
from tests.support.tables import assert_same_rows, rows_of


def write_event_archive(path, payloads):
    files = [
        (n, f"event_{n}.json", at(n), payload) for n, payload in enumerate(payloads)
    ]
    return str(write_tables(path / "tables", event_files=files))


def read_exports(folder: Path):
    """Return the CSV headers and sorted data lines, keyed by (version number, table)."""
    exports = {}
    for version in json.loads((folder / versions.POINTER).read_text())["versions"]:
        for table in ("graph_vertices", "graph_edges"):
            paths = (folder / version["name"] / table).glob("*.csv")
            parts = [path.read_text().splitlines() for path in paths]
            lines = sorted(line for part in parts for line in part[1:])
            exports[version["number"], table] = {part[0] for part in parts}, lines
    return exports


def make_out_of_order_files(start=0):
    """Build payloads of out-of-order events at and just before the watermark, plus batches with no events."""
    choice = random.Random(0).choice

    def make_json_line(n):
        seconds = (
            start
            + 30 * (n // 3 + choice([-4, -3, -2, -1, 0, 1]))
            + choice([0, 9.999999, 10])
        )
        return as_json(make_event(seconds, choice(["VUES", "AIME", None])))

    payloads = ["\n".join(make_json_line(n) for _ in range(3)) for n in range(20)]
    return [
        None,
        "{}",
        *payloads[:8],
        "not JSON",
        "",
        *payloads[8:14],
        *[None] * 6,
        *payloads[14:],
    ]


def read_count_updates(spark, folder: Path):
    """Return the rows written by each batch that updated any counts, in version order."""
    updates = {}
    for *row, version in rows_of(spark.read.parquet(*map(str, folder.glob("0*/rows")))):
        updates.setdefault(version, []).append(row)
    return [sorted(updates[version], key=repr) for version in sorted(updates)]


def test_single_trigger_exports_match_one_trigger_per_batch(spark, folder, tmp_path):
    payloads = [
        as_json(make_event(-n, user_city=city))
        for n, city in enumerate(["a", "b", "", None])
    ]
    payloads += [
        "not JSON",
        None,
        as_json(make_event(product_id=None)),
        "{}",
        as_json(make_event(9, "ACHAT")),
    ]
    data_dir = write_event_archive(tmp_path, payloads)
    feed = replay.create_archived_json_replay(folder / "replay", data_dir, Pacing(2))
    expected = rows_of(GraphExport(folder / "singly").run_replay(feed))

    actual_df = stream_graph_export(spark, data_dir, str(tmp_path / "out"), Pacing(2))
    assert_same_rows(rows_of(actual_df), expected)
    exports = read_exports(tmp_path / "out/graph")
    assert exports == read_exports(tmp_path / "singly")
    assert {version_number for version_number, _ in exports} == {0, 1, 3, 4}
    assert len(list(tmp_path.glob("out/graph/_checkpoint/commits/[0-9]*"))) == 1


def test_retried_trigger_does_not_publish_duplicates(folder, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "BATCHES_PER_TRIGGER", 3)
    monkeypatch.setattr(versions, "MAX_VERSIONS", 2)
    data_dir = write_event_archive(tmp_path, [as_json(make_event(seller_id=None))] * 9)
    feed = replay.create_archived_json_replay(folder / "replay", data_dir, Pacing(2))

    class FailingGraphExport(GraphExport):
        def export_batches(self, batches, trigger_id):
            super().export_batches(batches, trigger_id)
            raise OSError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        FailingGraphExport(folder / "graph").catch_up(feed)
    recovered_job = GraphExport(folder / "graph")
    assert recovered_job.exports.combined().edges.count() == 6
    recovered_job.catch_up(feed)
    assert rows_of(recovered_job.cumulative().edges) == [("usr_1", "prod_1", "VUES", 9)]
    assert recovered_job.exports.current().edges.count() == 1


def test_windows_close_between_batches_within_one_trigger(spark, tmp_path):
    events = [
        make_event(70),
        make_event(10, "just in time"),
        make_event(50, "late"),
        make_event(10, "lost"),
    ]
    data_dir = write_event_archive(tmp_path, map(as_json, events))
    counts_df = stream_action_counts(spark, data_dir, str(tmp_path / "out"), Pacing(1))

    expected_keys = [
        (30, "VUES"),
        (60, "VUES"),
        (-30, "just in time"),
        (0, "just in time"),
        (30, "late"),
    ]
    expected = [
        (at(start), at(start + 60), action, 1) for start, action in expected_keys
    ]
    assert_same_rows(rows_of(counts_df), expected)
    assert_same_rows(rows_of(spark.table("action_counts")), expected)
    # One trigger computes the counts, then a no-data trigger evicts state for closed windows.
    assert len(list(tmp_path.glob("out/action_counts/_checkpoint/commits/[0-9]*"))) == 2


@pytest.mark.parametrize(
    "windowing, start", [(Windowing(), 0), (Windowing(50, 20, 0), -3e9)]
)
def test_count_updates_are_independent_of_batches_per_trigger(
    spark, folder, tmp_path, monkeypatch, windowing, start
):
    data_dir = write_event_archive(tmp_path, make_out_of_order_files(start))
    feed = replay.create_archived_json_replay(folder / "replay", data_dir, Pacing(2))
    expected = rows_of(
        ActionCounts(folder / "singly", windowing=windowing).run_replay(feed)
    )

    for n_batches in (2, 3, 64):
        monkeypatch.setattr(replay, "BATCHES_PER_TRIGGER", n_batches)
        feed = replay.create_archived_json_replay(
            folder / "replay", data_dir, Pacing(2)
        )
        job = ActionCounts(folder / str(n_batches), windowing=windowing)
        assert_same_rows(rows_of(job.catch_up(feed)), expected)
        assert read_count_updates(spark, Path(job.folder.path)) == read_count_updates(
            spark, tmp_path / "singly"
        )


def test_catch_up_recovers_counts_after_failure(folder, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "BATCHES_PER_TRIGGER", 3)
    feed = replay.create_archived_json_replay(
        folder / "replay",
        write_event_archive(tmp_path, make_out_of_order_files()),
        Pacing(3),
    )
    expected = rows_of(ActionCounts(folder / "whole").run_replay(feed))

    class FailingActionCounts(ActionCounts):
        def store(self, updates_df):
            super().store(updates_df)
            raise OSError("power cut")

        def store_batches(self, counts_df, trigger_id):
            super().store_batches(counts_df, trigger_id)
            if trigger_id == 1:
                raise OSError("power cut")

    for run_method in (FailingActionCounts.catch_up, FailingActionCounts.run_replay):
        output_folder = folder / run_method.__name__
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_method(FailingActionCounts(output_folder), feed)
        assert_same_rows(rows_of(ActionCounts(output_folder).catch_up(feed)), expected)


def test_batches_are_not_split_when_batch_count_reaches_parallelism(
    spark, folder, tmp_path
):
    n_batches = max(2, spark.sparkContext.defaultParallelism)
    data_dir = write_event_archive(tmp_path, [as_json(make_event())] * 4 * n_batches)
    feed = replay.create_archived_json_replay(folder / "replay", data_dir, Pacing(4))
    assert (feed.n_batches, feed.part_pacing.files_per_batch) == (n_batches, 1)
