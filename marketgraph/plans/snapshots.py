"""Maintenance jobs for the graph snapshots of past micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketgraph.functions.events import all_not_null
from marketgraph.operators import snapshots
from marketgraph.sources import tables
from marketgraph.sources.replay import FILE_ORDER, Replay, workspace
from marketgraph.storage.formats import CSV
from marketgraph.storage.scratch import materialize, resolve_output_folder
from marketgraph.storage.versions import publish_tables
from marketgraph.streaming.dashboard import CurrentGraph


def graph_csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all snapshots as CSV and return the rows read back from the export.

    ``kind`` marks each row as a vertex or an edge. The round trip is lossless: nulls stay distinct
    from empty strings, and quotes, whitespace and line breaks are preserved.
    """
    graph = tables.snapshots(spark, data_dir)
    graph_tables = {"vertices": graph.vertices, "edges": graph.edges}
    reloaded = publish_tables(
        resolve_output_folder(spark, output_dir) / "snapshots_csv", graph_tables, CSV
    )
    vertices = reloaded["vertices"].select(lit("vertex").alias("kind"), "*")
    edges = reloaded["edges"].select(lit("edge").alias("kind"), "*")
    return vertices.unionByName(edges, allowMissingColumns=True)


def valid_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored edges whose endpoints both exist in the same snapshot.

    These are the edges that can be rendered; ``dangling_edges`` returns the rest.
    """
    return snapshots.filter_valid_edges(
        tables.snapshots(spark, data_dir), snapshots.SNAPSHOT_SCOPE
    )


def dangling_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored edges that cannot be rendered because their snapshot lacks an endpoint.

    ``src_missing`` and ``dst_missing`` flag the missing endpoint. Such edges indicate that a
    snapshot's vertex and edge tables were truncated or come from different batches.
    """
    return snapshots.find_dangling_edges(
        tables.snapshots(spark, data_dir), snapshots.SNAPSHOT_SCOPE
    )


def snapshot_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each snapshot's size and referential integrity.

    A snapshot is ``sound`` if it has vertices, each with a unique id, and no dangling edges.
    ``n_isolated`` counts the vertices with no incident edges.
    """
    return snapshots.check_integrity(tables.snapshots(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive snapshots into an edge changelog that a viewer can apply in order.

    ``delta`` indicates whether the snapshot added or removed the edge. All edges of the first
    snapshot count as added.
    """
    return snapshots.diff_snapshot_edges(tables.snapshot_edges(spark, data_dir))


def compact_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all snapshots into one cumulative graph, publish it, and return its weighted edges.

    Each vertex comes from the latest snapshot that contains it. An edge is kept if its relationship
    and both endpoints are known, along with its count and its first and last snapshot ids.
    """
    cumulative_graph = snapshots.build_cumulative_graph(
        tables.snapshots(spark, data_dir)
    )
    graph_tables = {
        "vertices": cumulative_graph.vertices,
        "edges": cumulative_graph.edges,
    }
    return publish_tables(
        resolve_output_folder(spark, output_dir) / "cumulative_graph", graph_tables
    )["edges"]


def repair_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair incomplete snapshots by restoring missing edge endpoints; return those vertices.

    The repaired vertices and edges are published together, so the dashboard no longer drops any
    edges. Edges with a null endpoint cannot be repaired and are quarantined.
    """
    graph = tables.snapshots(spark, data_dir)
    restored_vertices = materialize(snapshots.restore_missing_vertices(graph))
    repaired_tables = {
        "snapshot_vertices": graph.vertices.unionByName(
            restored_vertices.drop("from_snapshot_id")
        ),
        "snapshot_edges": graph.edges.filter(all_not_null("src", "dst")),
        "quarantine": graph.edges.filter(~all_not_null("src", "dst")),
    }
    publish_tables(
        resolve_output_folder(spark, output_dir) / "repaired", repaired_tables
    )
    return restored_vertices


def publish_current_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest complete graph export at a stable path and return the version history.

    External readers follow the pointer file ``graph/_CURRENT``. An export with a missing or
    truncated file, or with no vertices, never replaces the current one.
    """
    job = CurrentGraph(resolve_output_folder(spark, output_dir))
    with workspace(spark, output_dir) as work_dir:
        return job.run_replay(
            Replay(work_dir, data_dir, "export_files", FILE_ORDER, job.columns)
        )


GRAPH_CSV_ROUNDTRIP_SQL = """
SELECT 'vertex' AS kind, * FROM snapshot_vertices
UNION ALL BY NAME
SELECT 'edge' AS kind, * FROM snapshot_edges
"""

_CHECKED = """checked AS (
    SELECT *,
        NOT EXISTS (FROM snapshot_vertices v WHERE v.snapshot_id = e.snapshot_id AND id = src)
            AS src_missing,
        NOT EXISTS (FROM snapshot_vertices v WHERE v.snapshot_id = e.snapshot_id AND id = dst)
            AS dst_missing
    FROM snapshot_edges e)"""

VALID_EDGES_SQL = f"""
WITH {_CHECKED}
SELECT snapshot_id, src, dst, relationship FROM checked WHERE NOT (src_missing OR dst_missing)
"""

DANGLING_EDGES_SQL = (
    f"WITH {_CHECKED} SELECT * FROM checked WHERE src_missing OR dst_missing"
)

SNAPSHOT_INTEGRITY_SQL = f"""
WITH {_CHECKED},
ends AS (SELECT DISTINCT snapshot_id, unnest([src, dst]) AS id, true AS used FROM snapshot_edges),
vertex_sizes AS (
    SELECT snapshot_id, count(*) AS n_rows, count(DISTINCT id) AS ids,
        count(DISTINCT id) FILTER (used IS NULL) AS isolated
    FROM snapshot_vertices LEFT JOIN ends USING (snapshot_id, id) GROUP BY snapshot_id),
edge_sizes AS (
    SELECT snapshot_id, count(*) AS edges,
        count(*) FILTER (NOT (src_missing OR dst_missing)) AS good
    FROM checked GROUP BY snapshot_id)
SELECT snapshot_id, coalesce(n_rows, 0) AS n_vertices, coalesce(ids, 0) AS n_ids,
    coalesce(edges, 0) AS n_edges, coalesce(good, 0) AS n_valid_edges,
    coalesce(isolated, 0) AS n_isolated,
    n_vertices > 0 AND n_vertices = n_ids AND n_edges = n_valid_edges AS sound
FROM vertex_sizes FULL JOIN edge_sizes USING (snapshot_id)
"""

SNAPSHOT_CHANGES_SQL = """
WITH own AS (SELECT * FROM snapshot_edges WHERE src || dst || relationship IS NOT NULL),
successors AS (
    SELECT snapshot_id, lead(snapshot_id) OVER (ORDER BY snapshot_id) AS successor
    FROM snapshot_edges GROUP BY snapshot_id),
inherited AS (
    SELECT successor, src, dst, relationship FROM own JOIN successors USING (snapshot_id)
    WHERE successor IS NOT NULL)
SELECT *, 'added' AS delta FROM (FROM own EXCEPT FROM inherited)
UNION ALL
SELECT *, 'removed' FROM (FROM inherited EXCEPT FROM own)
"""

COMPACT_SNAPSHOTS_SQL = """
SELECT src, dst, relationship, if(relationship = 'PROPOSE', 1, count(*)) AS edge_count,
    min(snapshot_id) AS first_snapshot_id, max(snapshot_id) AS last_snapshot_id
FROM snapshot_edges
WHERE relationship IN ('VUES', 'AIME', 'ACHAT', 'PROPOSE')
    AND src IN (SELECT id FROM snapshot_vertices) AND dst IN (SELECT id FROM snapshot_vertices)
GROUP BY src, dst, relationship
"""

REPAIR_SNAPSHOTS_SQL = """
WITH ends AS (
    SELECT snapshot_id, dst AS id, 'Product' AS role FROM snapshot_edges
    UNION ALL
    SELECT snapshot_id, src, if(relationship = 'PROPOSE', 'Seller', 'User') FROM snapshot_edges),
missing AS (
    SELECT snapshot_id, id, min(role) AS role
    FROM ends ANTI JOIN snapshot_vertices USING (snapshot_id, id)
    WHERE id IS NOT NULL GROUP BY ALL)
SELECT m.snapshot_id, m.id, if(v.id IS NULL, role, v.type) AS type,
    if(v.id IS NULL AND role = 'Seller', m.id, v.label) AS label, v.snapshot_id AS from_snapshot_id
FROM missing m LEFT JOIN snapshot_vertices v ON v.id = m.id AND v.snapshot_id < m.snapshot_id
QUALIFY row_number() OVER (
    PARTITION BY m.snapshot_id, m.id
    ORDER BY v.snapshot_id DESC, v.type NULLS LAST, v.label DESC NULLS LAST) = 1
"""

PUBLISH_CURRENT_GRAPH_SQL = r"""
WITH halves AS (
    SELECT export_id, file_name, {'at': epoch_us(modified_at), 'id': file_id} AS place,
        regexp_extract_all(content, '("[^"]*")*[^,\r\n]*(,("[^"]*")*[^,\r\n]*)*') AS records,
        greatest(len([r FOR r IN records IF r <> '']) - 1, 0) AS n,
        ends_with(content, chr(10)) AS is_whole
    FROM export_files
    QUALIFY row_number() OVER (PARTITION BY export_id, file_name ORDER BY place) = 1),
pairs AS (
    SELECT export_id, greatest(v.place, e.place) AS later, v.n AS n_vertices, e.n AS n_edges
    FROM halves v JOIN halves e USING (export_id)
    WHERE v.file_name = 'graph_vertices.csv' AND e.file_name = 'graph_edges.csv'
        AND v.is_whole AND e.is_whole AND v.n > 0)
SELECT export_id, row_number() OVER (ORDER BY later) AS version,
    make_timestamp(later.at) AS current_from,
    make_timestamp(lead(later.at) OVER (ORDER BY later)) AS current_to, n_vertices, n_edges
FROM pairs
"""
