"""Tests that a replay delivers each table row exactly once, in order, across micro-batches."""

import random

import pytest

from marketgraph.settings import Pacing
from marketgraph.sources import replay
from tests.support.marketplace import as_json, at, make_event, write_tables
from tests.support.tables import Tables, rows_of


def collect_batches(feed, folder):
    batches = []
    writer = feed.land().writeStream.foreachBatch(
        lambda batch_df, _: batches.append(rows_of(batch_df))
    )
    writer = writer.option("checkpointLocation", (folder / "progress").path)
    writer.trigger(availableNow=True).start().awaitTermination()
    return batches


def make_event_file_rows(event_seconds):
    return [
        (n, f"event_{n}.json", at(n), as_json(make_event(seconds)))
        for n, seconds in enumerate(event_seconds)
    ]


@pytest.mark.parametrize("longest_batch, n_batches", [(1_000, 3), (90, 6)])
def test_batches_are_ordered_by_event_time(
    folder, tmp_path, monkeypatch, longest_batch, n_batches
):
    monkeypatch.setattr(replay, "LONGEST_BATCH", longest_batch)
    events = [
        make_event(seconds) for seconds in random.Random(0).sample(range(500), 500)
    ]
    data_dir = str(write_tables(tmp_path / "tables", feed_events=events))
    feed = replay.history(
        folder / "replay", data_dir, replay.EVENT_ORDER, ["event_time"]
    )

    batches = collect_batches(feed, folder)
    assert len(batches) == n_batches
    assert [event_time for batch in batches for (event_time,) in sorted(batch)] == list(
        map(at, range(500))
    )


@pytest.mark.parametrize(
    "n_files, sizes", [(10, [10, 10, 5]), (5, [5] * 5), (24, [24, 1])]
)
def test_files_per_batch_counts_source_files(folder, tmp_path, n_files, sizes):
    data_dir = str(
        write_tables(tmp_path / "tables", event_files=make_event_file_rows(range(25)))
    )
    feed = replay.create_archived_json_replay(
        folder / "replay", data_dir, Pacing(n_files)
    )
    assert list(map(len, collect_batches(feed, folder))) == sizes


def test_part_file_size_does_not_affect_late_event_handling(
    spark, tmp_path, monkeypatch
):
    event_seconds = random.Random(0).sample(range(0, 3_000, 10), 60)
    tables = Tables(
        spark,
        write_tables(
            tmp_path / "tables", event_files=make_event_file_rows(event_seconds)
        ),
    )
    results = []
    for part_bytes in (1 << 20, 100):
        monkeypatch.setattr(replay, "MAX_PART_BYTES", part_bytes)
        results.append(
            sorted(rows_of(tables.run("stream_action_counts", pacing=Pacing(15))))
        )
    assert results[0] == results[1]
    assert 60 <= sum(row.event_count for row in results[0]) < 120


def test_replay_always_enables_drain_mode(folder, tmp_path):
    data_dir = str(write_tables(tmp_path / "tables"))
    feed = replay.create_archived_json_replay(
        folder / "replay", data_dir, Pacing(files_per_batch=2)
    )
    assert feed.pacing == Pacing(files_per_batch=2, drain=True)


def test_only_scratch_workspace_is_removed(spark, folder):
    with replay.workspace(spark, None) as scratch_folder, replay.workspace(
        spark, folder.path
    ) as explicit_folder:
        explicit_folder.create()
    assert explicit_folder.exists() and not scratch_folder.exists()
