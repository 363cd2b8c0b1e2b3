"""Tests for persisted job outputs and for reruns against the same output folder."""

import re

import pytest

from marketgraph.operators.archive import FileArchive
from marketgraph.operators.ingest import EventHistory
from marketgraph.operators.windows import live_counts_table
from marketgraph.storage.versions import VersionedTables
from tests.support.marketplace import as_json, at, make_event, make_df, write_tables
from tests.support.plans import get_query_plan
from tests.support.tables import Tables, assert_same_rows, rows_of


@pytest.fixture
def output(folder):
    return folder / "output"


def make_event_file_rows(*contents):
    return [
        (n, f"event_{n}.json", at(n), content) for n, content in enumerate(contents)
    ]


def test_incremental_merge_reads_only_affected_day_partitions(spark, output):
    day, history = 86_400, EventHistory(output)
    history.start_from(
        make_df(spark, [make_event(None), *(make_event(n * day) for n in range(5))])
    )
    history.merge(
        make_df(
            spark, make_event_file_rows(as_json(make_event(day + 1))), "event_files"
        )
    )

    existing_events = history.on_days_of(
        make_df(spark, [make_event(day + 2), make_event(None)])
    )
    assert {row.event_time for row in rows_of(existing_events)} == {
        None,
        at(day),
        at(day + 1),
    }
    filters = re.findall("PartitionFilters: (.*)", get_query_plan(existing_events))
    assert len(filters) == 2 and all("unix_date(day" in text for text in filters)
    report = history.merge(
        make_df(
            spark, make_event_file_rows(as_json(make_event(day + 2))), "event_files"
        )
    )
    assert not any("/deliveries/" in file for file in report.inputFiles())
    assert sorted(row.n_after for row in rows_of(report)) == [1, 1, 1, 1, 1, 3]


def test_archive_retry_does_not_lose_or_duplicate_files(spark, output, monkeypatch):
    contents = [None, "", "{}", "{}", " é\r\n", "newest"]
    files = [(n, "a.json", at(n * 30_000), text) for n, text in enumerate(contents)]
    archive = FileArchive(output)
    archive.add(make_df(spark, files[:3], "event_files"), spared=1)
    first_day = archive.restore(at(0).date())

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(archive._manifest, "publish", None)
        archive.add(make_df(spark, files, "event_files"), spared=1)
    assert archive.restore(at(86_400).date()).isEmpty()
    for _ in range(2):
        FileArchive(output).add(make_df(spark, files, "event_files"), spared=1)

    assert sorted(rows_of(first_day)) == files[:2]
    assert sorted(rows_of(archive.restore(at(86_400).date()))) == files[2:5]
    assert [row.n_bytes for row in sorted(rows_of(archive.manifest()))] == [
        None,
        0,
        2,
        2,
        5,
    ]


def test_dashboard_refresh_respects_file_limit_and_writes_legend(
    spark, tmp_path, output
):
    contents = [
        as_json(make_event(0, action)) for action in ("VUES", "AIME", "ACHAT")
    ] + ["junk", "{}"]
    tables = Tables(
        spark,
        write_tables(tmp_path / "tables", event_files=make_event_file_rows(*contents)),
    )
    options = {"output_dir": output.path, "recent": 3, "refresh_seconds": 2}
    rows = rows_of(tables.run("dashboard_refresh_loop", **options))
    items_by_refresh = {
        2: ["VUES", "AIME"],
        4: ["AIME", "ACHAT", "Mode"],
        6: ["ACHAT", "Mode"],
    }
    expected = [
        (at(seconds), item, 1)
        for seconds, items in items_by_refresh.items()
        for item in items
    ]
    assert_same_rows([(row.refresh_at, row.item, row.n) for row in rows], expected)
    legend = VersionedTables(output / "legend", {"rows": "type string, color string"})
    assert ("User", "#4C9BE8") in rows_of(legend.read("rows", legend.latest()))
