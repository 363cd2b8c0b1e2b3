"""Tests for the command-line interface."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marketgraph import cli
from marketgraph.plans.catalog import JOBS
from tests.support.feeds import JsonFeed
from tests.support.marketplace import make_event, write_tables


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command on the test SparkSession and returns its stdout."""
    monkeypatch.setattr(cli, "get_session", lambda _master: spark)

    def run(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


def test_every_job_is_listed_and_documented(command):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert set(command("list").split()) >= JOBS.keys()
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
    assert [name for name in JOBS if "\n\n" not in command("describe", name)] == []


def test_run_saves_result_and_cleans_up_scratch_tables(spark, command, tmp_path):
    data_dir = write_tables(tmp_path / "tables", feed_events=[make_event()])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("marketgraph-*/*"))
    command("run", "graph_edges", "--data", data_dir, "--save", tmp_path / "result")
    assert pq.read_table(tmp_path / "result").num_rows == 2
    assert set(checkpoint_dir.glob("marketgraph-*/*")) == paths_before


def test_recent_option_limits_event_count(command, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables", feed_events=[make_event(n) for n in range(5)]
    )
    command(
        "run",
        "recent_action_counts",
        "--data",
        data_dir,
        "--recent",
        2,
        "--save",
        tmp_path / "n",
    )
    assert pq.read_table(tmp_path / "n")["n"].to_pylist() == [2]


def test_panels_show_live_service_output(spark, command, tmp_path):
    JsonFeed(spark, tmp_path / "events").land(make_event(0, "ACHAT"))
    path_args = "--events", tmp_path / "events", "--output", tmp_path / "output"
    assert "User — Paris" not in command("panels", *path_args)
    command("live", *path_args, "--drain", "--window", 10, "--slide", 10)
    stdout = command("panels", *path_args)
    assert "User — Paris" in stdout
    assert stdout.partition("action counts")[2].count("ACHAT") == 1


@pytest.mark.parametrize(
    "words, complaint",
    [
        ("run action_mix --data d --cutoff 2026-01-01", "takes no --cutoff"),
        ("live --events e --output o --slide 90", "slide"),
    ],
)
def test_invalid_options_exit_with_clear_error(command, words, complaint):
    with pytest.raises(SystemExit, match=complaint):
        command(*words.split())
