"""Streaming jobs for graph construction, edge expiry and incremental connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    explode,
    lit,
    max_by,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from marketgraph.algorithms.components import components, connected_components
from marketgraph.balanced.skew import first_per_group, skew_join
from marketgraph.functions.times import DAY, plus_seconds
from marketgraph.operators import graph
from marketgraph.schema import EDGE_COLUMNS, EDGE_SCHEMA, Graph
from marketgraph.sources.replay import BATCH_NUMBER, Replay
from marketgraph.storage.folder import Folder
from marketgraph.storage.graphs import GraphExports
from marketgraph.storage.scratch import cached, materialize, scratch_scope
from marketgraph.storage.versions import Version, VersionedTables
from marketgraph.streaming.carried import HighWaterMark, IncrementalStateJob, StepResult
from marketgraph.streaming.job import StreamJob, for_each_batch

_LINK_COLUMNS = ("user_id", "product_id", "seller_id", "action_type")


class GraphExport(StreamJob):
    """Publishes each batch's graph as CSV. The latest export is the dashboard's current graph.

    Batches without vertices are skipped, so invalid input never replaces the last valid graph.
    Exports are versioned by batch ID, so a reprocessed batch overwrites its previous output.
    """

    columns = ("event_time", "user_city", "product_cat", *_LINK_COLUMNS)

    def __init__(self, folder: Folder, checkpoint: Folder | None = None) -> None:
        super().__init__(folder, checkpoint)
        self.exports = GraphExports(folder)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # Without a checkpoint, batch IDs restart at 0 and existing exports would shadow new ones.
        if not self.checkpoint.names() and not self.exports.is_empty():
            raise ValueError(
                f"{self.folder.path} has exports but no checkpoint; use a new folder"
            )
        if BATCH_NUMBER in stream.columns:
            return for_each_batch(
                stream.select(BATCH_NUMBER, *self.columns), self.export_batches
            )
        return for_each_batch(stream.select(*self.columns), self.export_batch)

    def catch_up(self, replay: Replay) -> DataFrame:
        """Publish the same exports as :meth:`run_replay`, processing multiple batches per trigger."""
        self.run(replay.land_numbered(), replay.pacing)
        return self.result()

    def export_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Publish the graph for a single batch."""
        with cached(batch):
            if not graph.extract_vertex_ids(batch).isEmpty():
                self.exports.publish(graph.build_graph(batch), batch_id)
        self.exports.fold()

    def export_batches(self, batches: DataFrame, _trigger_id: int) -> None:
        """Publish a graph for each numbered batch in a trigger."""
        with cached(batches):
            non_empty = (
                graph.extract_vertex_ids(batches, BATCH_NUMBER)
                .select(BATCH_NUMBER)
                .distinct()
            )
            graphs = graph.build_graph(batches, [BATCH_NUMBER])
            self.exports.publish_each(
                graphs, BATCH_NUMBER, [row[0] for row in non_empty.collect()]
            )
        self.exports.fold()

    def cumulative(self) -> Graph:
        """Merge all published batches into one graph with deduplicated vertices and weighted edges."""
        combined = self.exports.combined()
        vertices = first_per_group(
            combined.vertices, ["id"], ["type", desc_nulls_last("label")]
        )
        return Graph(vertices, graph.aggregate_weighted_edges(combined.edges))

    def result(self) -> DataFrame:
        """Return the cumulative graph as one table, where ``kind`` is either vertex or edge."""
        full_graph = self.cumulative()
        vertices = full_graph.vertices.withColumns({"kind": lit("vertex"), "n": lit(1)})
        edges = full_graph.edges.withColumnsRenamed({"src": "id", "edge_count": "n"})
        rows = vertices.unionByName(edges, allowMissingColumns=True).fillna(
            {"kind": "edge"}
        )
        return rows.select("kind", "id", "dst", "relationship", "type", "label", "n")


class RecentGraph(IncrementalStateJob):
    """Maintains the edges seen within the last ``ttl_seconds``.

    Each batch writes only its own edges, and compaction drops expired ones. Expiry is relative to
    the latest arrival time, so one producer's clock skew cannot expire other producers' edges.
    """

    columns = ("arrived_at", "event_time", *_LINK_COLUMNS)
    clock_column = "arrived_at"

    def __init__(self, folder: Folder, ttl_seconds: int = DAY) -> None:
        super().__init__(folder, f"{EDGE_SCHEMA}, last_seen timestamp")
        self._span = ttl_seconds

    def step(
        self, state: DataFrame, batch: DataFrame, high_water_mark: HighWaterMark
    ) -> StepResult:
        edges = graph.extract_edge_occurrences(
            batch, col("event_time").alias("last_seen")
        )
        return StepResult(self.condense(edges, high_water_mark.now))

    def condense(self, entries: DataFrame, as_of: Column) -> DataFrame:
        return (
            entries.filter(col("last_seen") > plus_seconds(as_of, -self._span))
            .groupBy(*EDGE_COLUMNS)
            .agg(F.max("last_seen").alias("last_seen"))
        )

    def result(self) -> DataFrame:
        return self.state()


class ComponentTracker(IncrementalStateJob):
    """Maintains connected components incrementally, without reprocessing earlier events.

    The endpoints of each batch's edges are first mapped to their existing component roots. Most
    edges are internal to a component and drop out, so connected components only has to run on the
    remaining contracted graph.

    The state is a union-find structure. Every vertex points to its component's ``root``, whose row
    holds the component's minimum ID as ``name``, and its ``size``. Merges use union by size: the
    largest component keeps its root, so only members of the smaller ones are rewritten. The latest
    row for a vertex is the one with the largest size.
    """

    columns = _LINK_COLUMNS
    _SCHEMA = (
        "id string, old_component_id string, root string, name string, size bigint"
    )

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder, self._SCHEMA)
        self._stored = VersionedTables(folder / "stored", {"components": self._SCHEMA})

    def start_from(self, stored_edges: DataFrame) -> None:
        """Bootstrap the components from the historical graph, unless already initialized."""
        if self._stored.latest() is None:
            with scratch_scope():
                membership = components(graph.to_undirected(stored_edges)).toDF(
                    "id", "name", "size"
                )
                name = col("name")
                initial_state = membership.withColumns(
                    {"old_component_id": name, "root": name}
                )
                self._stored.publish({"components": initial_state})

    def step(
        self, state: DataFrame, batch: DataFrame, high_water_mark: HighWaterMark
    ) -> StepResult:
        def lookup_state(ids: DataFrame) -> DataFrame:
            return self.condense(
                state.join(ids, "id", "left_semi"), high_water_mark.now
            )

        edges = materialize(graph.links(batch))
        n_edges = edges.count()
        endpoints = edges.select(explode(array("a", "b")).alias("id")).distinct()
        roots = materialize(lookup_state(endpoints).select("id", "root"))
        for endpoint_col, root_col in (("a", "src"), ("b", "dst")):
            edges = skew_join(
                edges, roots.toDF(endpoint_col, root_col), endpoint_col, "left"
            )
            edges = edges.withColumn(root_col, coalesce(root_col, endpoint_col))
        merges = connected_components(graph.to_undirected(edges), n_edges).toDF(
            "id", "component_id"
        )

        old_roots = merges.join(lookup_state(merges), "id", "left").fillna({"size": 1})
        merged = old_roots.groupBy("component_id").agg(
            max_by("id", struct("size", "id")).alias("root"),
            F.min(coalesce("name", "id")).alias("name"),
            F.sum("size").alias("size"),
        )
        root_updates = materialize(
            skew_join(old_roots.drop("root", "name", "size"), merged, "component_id")
        )
        is_non_root = col("id") != col("root")
        root_mapping = root_updates.filter(is_non_root).select(
            col("id").alias("former"), "root", "name", "size"
        )
        members = (
            state.filter(is_non_root)
            .withColumnRenamed("root", "former")
            .drop("name", "size")
        )
        member_updates = skew_join(members, root_mapping, "former")
        return StepResult(
            root_updates.unionByName(member_updates, allowMissingColumns=True)
        )

    def condense(self, entries: DataFrame, as_of: Column) -> DataFrame:
        return first_per_group(entries, ["id"], [desc("size")])

    def result(self) -> DataFrame:
        """Return each vertex's current component and its ``old_component_id`` in the stored graph."""
        entries = self.state()
        component_ids = entries.filter("id = root").select(
            "root", col("name").alias("component_id")
        )
        return skew_join(entries, component_ids, "root").select(
            "id", "old_component_id", "component_id"
        )

    def _state_of(self, versions: list[Version]) -> DataFrame:
        return super()._state_of(versions).union(self._stored.read_all("components"))
