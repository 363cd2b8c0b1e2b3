"""Publish graphs as the vertex and edge CSV tables that the dashboard loads."""

from collections.abc import Iterable

from marketgraph.schema import EDGE_SCHEMA, VERTEX_SCHEMA, Graph
from marketgraph.storage.folder import Folder
from marketgraph.storage.formats import CSV
from marketgraph.storage.versions import VersionedTables


class GraphExports:
    """Versioned CSV exports of a graph. Readers always get vertices and edges from the same export.

    The ``current`` key in the ``_CURRENT`` JSON file names the latest export's folder.
    """

    def __init__(self, folder: Folder) -> None:
        schemas = {"graph_vertices": VERTEX_SCHEMA, "graph_edges": EDGE_SCHEMA}
        self._store = VersionedTables(folder, schemas, CSV)

    def publish(self, graph: Graph, version_number: int | None = None) -> None:
        """Export a graph as the next version, or in place of export ``version_number``."""
        self._store.publish(
            {"graph_vertices": graph.vertices, "graph_edges": graph.edges},
            version_number,
        )

    def publish_each(
        self, graphs: Graph, version_column: str, version_numbers: Iterable[int]
    ) -> None:
        """Export graphs split by ``version_column``, skipping numbers up to the latest export."""
        tables = {"graph_vertices": graphs.vertices, "graph_edges": graphs.edges}
        self._store.publish_each(tables, version_column, version_numbers)

    def fold(self) -> None:
        """Compact older exports into Parquet to limit how many :meth:`combined` has to read."""
        self._store.fold()

    def retire(self, before: int) -> None:
        """Delete the exports numbered below ``before`` that this instance published."""
        self._store.retire(before)

    def is_empty(self) -> bool:
        """Return whether nothing has been exported yet."""
        return self._store.latest() is None

    def current(self) -> Graph:
        """Return the latest export, or an empty graph if there is none."""
        version = self._store.latest()
        return Graph(
            self._store.read("graph_vertices", version),
            self._store.read("graph_edges", version),
        )

    def combined(self) -> Graph:
        """Return the union of all exports, without deduplication."""
        versions = self._store.newest_first()
        return Graph(
            self._store.read_all("graph_vertices", versions),
            self._store.read_all("graph_edges", versions),
        )
