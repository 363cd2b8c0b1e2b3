"""Tests for atomic multi-table publishing, upserts and storage formats."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, explode, lit, raise_error, xxhash64

from marketgraph.schema import EDGE_COLUMNS, VERTEX_COLUMNS, Graph
from marketgraph.storage import versions
from marketgraph.storage.folder import Folder
from marketgraph.storage.formats import CSV
from marketgraph.storage.graphs import GraphExports
from marketgraph.storage.upserts import UpsertTable
from marketgraph.storage.versions import POINTER, VersionedTables, publish_tables
from tests.support.marketplace import EDGE_CASE_TEXTS, make_df
from tests.support.tables import assert_same_rows, rows_of

TABLE_SCHEMAS = {"left": "id bigint", "right": "id bigint"}


def make_table_pair(spark, value):
    return dict.fromkeys(TABLE_SCHEMAS, spark.range(value, value + 1))


def test_partially_written_version_is_not_visible(spark, folder):
    store = VersionedTables(folder, TABLE_SCHEMAS)
    store.publish(make_table_pair(spark, 1))
    failing_df = spark.range(1).filter(raise_error("out of luck").isNull())
    with pytest.raises(PySparkException, match="out of luck"):
        store.publish({"left": spark.range(5), "right": failing_df})

    reader = VersionedTables(folder, TABLE_SCHEMAS)
    assert reader.latest().number == 0
    assert rows_of(reader.read_all("left")) == [(1,)]
    assert reader.publish(make_table_pair(spark, 2)).number == 1
    assert sorted(rows_of(reader.read_all("left"))) == [(1,), (2,)]


def test_republishing_version_overwrites_it(spark, folder):
    store = VersionedTables(folder, TABLE_SCHEMAS)
    for value, version_number in ((1, 4), (2, 9), (3, 4)):
        store.publish(make_table_pair(spark, value), version_number, {"value": value})
    assert sorted(rows_of(store.read_all("right"))) == [(2,), (3,)]
    assert store.latest(before=9).notes == {"value": 3}


def test_retire_preserves_versions_from_previous_runs(spark, folder):
    VersionedTables(folder, TABLE_SCHEMAS).publish(make_table_pair(spark, 0))
    store = VersionedTables(folder, TABLE_SCHEMAS)
    for value in (1, 2):
        store.publish(make_table_pair(spark, value))
    store.retire(before=2)
    assert [version.number for version in store.newest_first()] == [2, 0]


def test_graph_is_empty_before_first_export(folder):
    graph = GraphExports(folder / "not yet").current()
    assert graph.vertices.isEmpty() and graph.edges.isEmpty()


def test_upsert_keeps_latest_value_per_key_across_compactions(spark, folder):
    schema = "key string, value int"
    table = UpsertTable(folder, schema, ["key"], compact_after=2)
    expected = {}
    for value, keys in enumerate([["a", None], ["b"], [None], ["a"], [], ["c", "b"]]):
        keys_df = spark.range(1).select(
            explode(lit(keys).cast("array<string>")).alias("key")
        )
        table.upsert(keys_df.withColumn("value", lit(value)))
        expected.update(dict.fromkeys(keys, value))
    assert_same_rows(
        rows_of(UpsertTable(folder, schema, ["key"]).current()), expected.items()
    )
    assert len(set(folder.names()) - {POINTER}) < 6


def test_upsert_keeps_highest_sequence_number_within_one_write(spark, folder):
    table = UpsertTable(folder, "key bigint, id bigint", ["key"])
    updates_df = spark.range(5).withColumn("key", col("id") % 2)
    table.upsert_in_turns(updates_df, col("id"), 5)
    assert_same_rows(rows_of(table.current()), [(0, 4), (1, 3)])
    table.compact()
    assert spark.read.parquet(*table.current().inputFiles()).count() == 2
    table.upsert(updates_df.filter("id = 0"))
    assert_same_rows(rows_of(table.current()), [(0, 0), (1, 3)])


def test_small_upserts_do_not_rewrite_large_base_files(spark, folder):
    table = UpsertTable(folder, "id bigint, value bigint", ["id"], compact_after=2)
    table.upsert(spark.range(50_000).withColumn("value", xxhash64("id")))
    base_files = set(table.current().inputFiles())
    for value in range(6):
        table.upsert(spark.range(10).withColumn("value", lit(value).cast("bigint")))
    assert base_files < set(table.current().inputFiles())
    assert (
        table.current().count() == 50_000
        and table.current().filter("value = 5").count() == 10
    )


def test_compaction_bounds_number_of_export_paths_read(spark, folder, monkeypatch):
    monkeypatch.setattr(versions, "MAX_VERSIONS", 3)
    monkeypatch.delattr(Folder, "names")
    exports = GraphExports(folder)
    for version_number in range(14):
        df = spark.range(1).select(
            lit(str(version_number)), lit(""), lit(None).cast("string")
        )
        exports.publish(Graph(df.toDF(*VERTEX_COLUMNS), df.toDF(*EDGE_COLUMNS)))
        exports.fold()

    reader = GraphExports(folder)
    assert_same_rows(
        rows_of(reader.combined().edges), [(str(n), "", None) for n in range(14)]
    )
    assert (
        len({Path(file).parent for file in reader.combined().edges.inputFiles()}) <= 3
    )
    assert len(list(Path(folder.path).iterdir())) <= 7
    assert rows_of(reader.current().vertices) == [("13", "", None)]

    current_dir = Path(
        folder.path, json.loads(Path(folder.path, POINTER).read_text())["current"]
    )
    assert any(
        '13,"",' in part.read_text() for part in current_dir.glob("graph_edges/*.csv")
    )
    with pytest.raises(ValueError, match="folded"):
        exports.publish(reader.current(), 2)


def test_csv_round_trip_preserves_strings_and_distinguishes_null_from_empty(
    spark, folder
):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        '""',
        "\r",
        "id",
        "\\N",
        "\0",
        "\t",
        "\ufeff",
        "x" * 100_000,
    ]
    source_df = make_df(
        spark, [(1, a, b, a) for a in texts for b in texts], "snapshot_vertices"
    )
    loaded_df = publish_tables(folder, {"rows": source_df}, CSV)["rows"]
    assert_same_rows(rows_of(loaded_df), rows_of(source_df))
