"""Build the property graph from the full history, compute its metrics and maintain its labels."""

from pyspark.sql import DataFrame, SparkSession

from marketgraph.operators import batch_graphs, graph, graph_reports, labels, snapshots
from marketgraph.plans.sql_parts import (
    ARCS_CTE,
    EDGES_CTE,
    FEED_CTE,
    VERTEX_OCCURRENCES_CTE,
    VERTICES_CTE,
)
from marketgraph.schema import VERTEX_SCHEMA, Graph
from marketgraph.settings import Pacing
from marketgraph.sources.tables import feed_events, snapshot_vertices
from marketgraph.storage.graphs import GraphExports
from marketgraph.storage.scratch import materialize, resolve_output_folder
from marketgraph.storage.upserts import UpsertTable
from marketgraph.storage.versions import publish_table, publish_tables


def graph_vertices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the vertex table: every user, product and seller with its latest label.

    Returns the written table. ``label`` is the city for users, the category for products and the
    id for sellers. An id that appears in several fields is deduplicated to one vertex.
    """
    vertices = graph.vertices(feed_events(spark, data_dir))
    return publish_table(
        resolve_output_folder(spark, output_dir) / "vertices", vertices
    )


def graph_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the edge table of user actions and seller offers.

    Returns the written table, the union of ``user_edges`` and ``seller_edges``.
    """
    edges = graph.edges(feed_events(spark, data_dir))
    return publish_table(resolve_output_folder(spark, output_dir) / "edges", edges)


def user_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one user-to-product edge per view, like and purchase.

    Each edge's ``relationship`` is the action type.
    """
    return graph.user_edges(feed_events(spark, data_dir))


def seller_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one edge per distinct seller-product pair.

    Any event with both ids implies an offer, even if its action is unknown.
    """
    return graph.seller_edges(feed_events(spark, data_dir))


def replay_batch_graphs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Rebuild and write the live job's graph for each micro-batch, and return the graph sizes.

    This reconstructs past dashboard states without rerunning the stream. Batches default to ten
    files. The tables are keyed by ``batch_no``, and the latest graph is also exported as the
    current one.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    deliveries = feed_events(spark, data_dir).drop("price")
    batched_events = materialize(
        batch_graphs.assign_batches(deliveries, pacing.files_per_batch)
    )
    graphs = batch_graphs.build_batch_graphs(batched_events)
    tables = {"vertices": graphs.vertices, "edges": graphs.edges}
    published_graphs = Graph(**publish_tables(output_folder / "batch_graphs", tables))
    GraphExports(output_folder / "graph").publish(
        batch_graphs.get_latest_graph(published_graphs)
    )
    return batch_graphs.compute_batch_sizes(batched_events, published_graphs)


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree, out-degree and neighbour count of every vertex.

    Degrees count edges (traffic); ``n_neighbours`` counts distinct adjacent vertices (reach).
    """
    return graph_reports.compute_degrees(feed_events(spark, data_dir))


def graph_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices and distinct edges added to the graph each day.

    One row per day, with first-seen counts and running totals for capacity planning.
    """
    return graph_reports.compute_daily_growth(feed_events(spark, data_dir))


def user_seller_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate user-product-seller paths by user and seller.

    Interactions with a product are attributed to every seller offering it, so each row measures
    potential demand: the products linking the pair, and their view, like and purchase counts.
    """
    return graph_reports.aggregate_user_seller_paths(feed_events(spark, data_dir))


def vertex_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with conflicting types or labels that vertex deduplication would discard.

    Each row counts an id's distinct types, distinct labels and occurrences. Multiple types suggest
    an id in the wrong field; multiple labels suggest a changed value or a misspelling.
    """
    return labels.find_vertex_conflicts(feed_events(spark, data_dir))


def vertex_label_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of user cities and product categories.

    Returns the written table, with one row per label ``version`` for point-in-time joins with past
    events. The current version has a null ``valid_to``.
    """
    history = labels.build_label_history(feed_events(spark, data_dir))
    return publish_table(
        resolve_output_folder(spark, output_dir) / "label_history", history
    )


def upsert_vertices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert vertices from newer events into the stored table, seeding it from snapshots if empty.

    Returns every vertex with its ``outcome``: inserted, updated or unchanged. Only inserted and
    updated rows are written, so the job is idempotent.
    """
    table = UpsertTable(
        resolve_output_folder(spark, output_dir) / "stored_vertices",
        VERTEX_SCHEMA,
        ["id"],
    )
    if table.current().isEmpty():
        table.upsert(
            snapshots.get_latest_snapshot_vertices(snapshot_vertices(spark, data_dir))
        )
    return labels.merge_vertices(table, feed_events(spark, data_dir))


GRAPH_VERTICES_SQL = f"WITH {FEED_CTE}, {VERTICES_CTE} SELECT * FROM vertices"

GRAPH_EDGES_SQL = f"WITH {FEED_CTE}, {EDGES_CTE} SELECT * FROM edges"

USER_EDGES_SQL = f"{GRAPH_EDGES_SQL} WHERE relationship <> 'PROPOSE'"

SELLER_EDGES_SQL = f"{GRAPH_EDGES_SQL} WHERE relationship = 'PROPOSE'"

REPLAY_BATCH_GRAPHS_SQL = """
WITH batched AS (
    SELECT *, (row_number() OVER (ORDER BY arrived_at, delivery_id) - 1) // 10 AS batch_no
    FROM feed_events)
SELECT batch_no, first(delivery_id ORDER BY arrived_at, delivery_id) AS first_delivery_id,
    list_unique(flatten(list([user_id, product_id, seller_id])))::BIGINT AS n_vertices,
    count(user_id || product_id) FILTER (action_type IN ('VUES', 'AIME', 'ACHAT')) AS n_user_edges,
    count(DISTINCT (seller_id, product_id))
        FILTER (seller_id IS NOT NULL AND product_id IS NOT NULL) AS n_propose_edges
FROM batched GROUP BY batch_no HAVING n_vertices > 0
"""

VERTEX_DEGREES_SQL = f"""
WITH {FEED_CTE}, {ARCS_CTE}
SELECT id,
    (SELECT count(*) FROM edges WHERE dst = v.id) AS in_degree,
    (SELECT count(*) FROM edges WHERE src = v.id) AS out_degree,
    (SELECT count(*) FROM arcs WHERE arcs.id = v.id) AS n_neighbours
FROM vertices v
"""

GRAPH_DAILY_GROWTH_SQL = f"""
WITH {FEED_CTE}, {VERTEX_OCCURRENCES_CTE}, {EDGES_CTE},
firsts AS (
    SELECT min(event_time) AS seen, 'vertex' AS kind FROM sightings GROUP BY id
    UNION ALL SELECT min(event_time), 'edge' FROM supports GROUP BY src, dst, relationship
    UNION ALL SELECT event_time, 'event' FROM feed),
days AS (
    SELECT seen::DATE AS event_day, count(*) FILTER (kind = 'vertex') AS new_vertices,
        count(*) FILTER (kind = 'edge') AS new_edges
    FROM firsts WHERE seen IS NOT NULL GROUP BY ALL)
SELECT *, (sum(new_vertices) OVER (ORDER BY event_day))::BIGINT AS total_vertices,
    (sum(new_edges) OVER (ORDER BY event_day))::BIGINT AS total_edges
FROM days
"""

USER_SELLER_PATHS_SQL = f"""
WITH {FEED_CTE}, {EDGES_CTE}
SELECT u.src AS user_id, s.src AS seller_id, count(DISTINCT dst) AS n_products,
    count(*) FILTER (u.relationship = 'VUES') AS n_views,
    count(*) FILTER (u.relationship = 'AIME') AS n_likes,
    count(*) FILTER (u.relationship = 'ACHAT') AS n_purchases
FROM edges u JOIN edges s USING (dst)
WHERE u.relationship <> 'PROPOSE' AND s.relationship = 'PROPOSE' GROUP BY ALL
"""

VERTEX_CONFLICTS_SQL = f"""
WITH {FEED_CTE}, {VERTEX_OCCURRENCES_CTE}
SELECT id, count(DISTINCT type)::INT AS n_types, count(DISTINCT label) AS n_labels,
    count(*) AS n_offers
FROM sightings GROUP BY id HAVING n_types > 1 OR n_labels > 1
"""

VERTEX_LABEL_HISTORY_SQL = f"""
WITH {FEED_CTE}, {VERTEX_OCCURRENCES_CTE},
marked AS (
    SELECT *, label IS DISTINCT FROM lag(label)
        OVER (PARTITION BY type, id ORDER BY event_time, delivery_id) AS changed
    FROM sightings WHERE type <> 'Seller' AND label IS NOT NULL AND event_time IS NOT NULL),
numbered AS (
    SELECT *, (count(*) FILTER (changed)
        OVER (PARTITION BY type, id ORDER BY event_time, delivery_id))::INT AS version
    FROM marked)
SELECT type, id, version, label, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY type, id ORDER BY version) AS valid_to,
    count(*) AS n_events
FROM numbered GROUP BY type, id, version, label
"""

UPSERT_VERTICES_SQL = f"""
WITH {FEED_CTE}, {VERTICES_CTE},
kept AS (
    SELECT id, type, label FROM snapshot_vertices WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY snapshot_id DESC, type NULLS LAST, label DESC NULLS LAST) = 1)
SELECT v.*,
    CASE WHEN k.id IS NULL THEN 'inserted'
        WHEN v.type IS DISTINCT FROM k.type OR v.label IS DISTINCT FROM k.label THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM vertices v LEFT JOIN kept k ON k.id = v.id
UNION ALL
SELECT *, 'unchanged' FROM kept ANTI JOIN vertices USING (id)
"""
