"""Dashboard panels and subgraphs small enough to render."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from marketgraph.operators import dashboard, excerpts, graph
from marketgraph.operators.dashboard import RECENT_LIMIT
from marketgraph.plans.sql_parts import EDGES_CTE, FEED_CTE, VERTICES_CTE
from marketgraph.schema import VERTEX_COLUMNS
from marketgraph.sources.exports import decode_exports
from marketgraph.sources.replay import FILE_ORDER, Replay, workspace
from marketgraph.sources.tables import event_files, feed_events, read_for_parsing
from marketgraph.storage.graphs import GraphExports
from marketgraph.storage.scratch import materialize, resolve_output_folder
from marketgraph.streaming.dashboard import RefreshLoop


def dashboard_graph_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each archived CSV export and return its styled nodes and renderable edges.

    Rows of ``kind`` node and edge have a ``color``, a ``title`` and the export's size for the
    caption. An export missing its vertex or edge output is still being written and is skipped.
    """
    return dashboard.build_graph_panels(
        decode_exports(read_for_parsing(spark, data_dir, "export_files"))
    )


def dashboard_recent_activity(
    spark: SparkSession, data_dir: str, recent: int = RECENT_LIMIT
) -> DataFrame:
    """Count events by action and purchases by category in the latest event files.

    One row per ``panel`` (actions or purchases) and ``item``, with its count and rank. Malformed
    files are skipped so that one bad file cannot blank the panels. ``recent`` sets the number of
    files (default 100).
    """
    latest_events = dashboard.decode_latest_files(event_files(spark, data_dir), recent)
    return dashboard.build_activity_panels(latest_events)


def dashboard_refresh_loop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recent: int = RECENT_LIMIT,
    refresh_seconds: int = 5,
) -> DataFrame:
    """Publish the dashboard sidebar and legend every ``refresh_seconds`` as files arrive.

    One row per refresh, ``panel`` and ``item``, counted over the latest ``recent`` files as of that
    refresh. Intervals with no new files are skipped.
    """
    job = RefreshLoop(resolve_output_folder(spark, output_dir), recent, refresh_seconds)
    with workspace(spark, output_dir) as folder:
        return job.run_replay(
            Replay(folder, data_dir, "event_files", FILE_ORDER, job.columns)
        )


def recent_events(
    spark: SparkSession, data_dir: str, recent: int = RECENT_LIMIT
) -> DataFrame:
    """Return the latest ``recent`` events by arrival time (default 100).

    Rows keep all delivery columns, with the latest at ``position`` 1. Deliveries whose event fields
    are all null are excluded.
    """
    return dashboard.recent_events(feed_events(spark, data_dir), recent)


def recent_action_counts(
    spark: SparkSession, data_dir: str, recent: int = RECENT_LIMIT
) -> DataFrame:
    """Build both activity panels from the latest ``recent`` deliveries in the event history.

    The output schema matches ``dashboard_recent_activity``, which reads raw files instead.
    """
    return dashboard.build_activity_panels(recent_events(spark, data_dir, recent))


def vertex_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a display colour and tooltip to every vertex in the full graph.

    Returns the vertex table with the columns ``color`` and ``title`` added.
    """
    vertices = graph.vertices(feed_events(spark, data_dir))
    return vertices.select(*VERTEX_COLUMNS, *dashboard.vertex_style())


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices and edges in the full graph.

    Returns one row with ``n_vertices`` and ``n_edges`` for the graph panel's caption.
    """
    return graph.compute_graph_size(feed_events(spark, data_dir))


def busiest_subgraph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the top 20 products by activity, each with its top five users and top five sellers.

    The full graph is too large to render. Each returned row links a user or seller (``src``) to a
    product (``dst``), weighted by event count.
    """
    events = feed_events(spark, data_dir)
    links = materialize(excerpts.get_top_product_links(events))
    edges = links.withColumn("relationship", explode("relationships"))
    exports = GraphExports(resolve_output_folder(spark, output_dir) / "graph")
    exports.publish(excerpts.build_subgraph(edges, events))
    return links.drop("relationships")


def sample_display_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a deterministic stratified sample of 250 edges per relationship for display.

    Returns the sampled edges, each with ``n_population``, the total edge count of its stratum.
    """
    events = feed_events(spark, data_dir)
    sampled_edges = materialize(excerpts.sample_edges(events))
    exports = GraphExports(resolve_output_folder(spark, output_dir) / "graph")
    exports.publish(excerpts.build_subgraph(sampled_edges, events))
    return sampled_edges


DASHBOARD_RECENT_ACTIVITY_SQL = r"""
WITH newest AS (
    SELECT if(json_valid(content) AND regexp_matches(content, '^\s*\{'), content, NULL) AS doc
    FROM event_files WHERE ends_with(file_name, '.json')
    ORDER BY modified_at DESC, file_id DESC LIMIT 100),
items AS (
    SELECT 'actions' AS panel, doc ->> 'action_type' AS item FROM newest
    UNION ALL
    SELECT 'purchases', doc ->> 'product_cat' FROM newest WHERE (doc ->> 'action_type') = 'ACHAT')
SELECT panel, item, count(*) AS n,
    (row_number() OVER (PARTITION BY panel ORDER BY count(*) DESC, item))::INT AS position
FROM items WHERE item IS NOT NULL GROUP BY panel, item
"""

DASHBOARD_REFRESH_LOOP_SQL = r"""
WITH files AS (
    SELECT if(json_valid(content) AND regexp_matches(content, '^\s*\{'), content, NULL) AS doc,
        time_bucket(INTERVAL 5 SECOND, make_timestamp(epoch_us(modified_at))) AS interval_start,
        row_number() OVER (ORDER BY modified_at, file_id) AS number
    FROM event_files WHERE ends_with(file_name, '.json')),
refreshes AS (
    SELECT interval_start + INTERVAL 5 SECOND AS refresh_at, max(number) AS last
    FROM files GROUP BY ALL),
items AS (
    SELECT number, 'actions' AS panel, doc ->> 'action_type' AS item FROM files
    UNION ALL
    SELECT number, 'purchases', doc ->> 'product_cat' FROM files
    WHERE (doc ->> 'action_type') = 'ACHAT')
SELECT refresh_at, panel, item, count(*) AS n
FROM refreshes JOIN items ON number BETWEEN last - 99 AND last WHERE item IS NOT NULL GROUP BY ALL
"""

RECENT_EVENTS_SQL = f"""
WITH {FEED_CTE}
SELECT delivery_id,
    (row_number() OVER (ORDER BY arrived_at DESC, delivery_id DESC))::INT AS position,
    * EXCLUDE (delivery_id)
FROM feed
WHERE event_time IS NOT NULL OR price IS NOT NULL
    OR coalesce(user_id, user_city, product_id, product_cat, seller_id, action_type) IS NOT NULL
QUALIFY position <= 100
"""

RECENT_ACTION_COUNTS_SQL = f"""
WITH recent AS ({RECENT_EVENTS_SQL}),
items AS (
    SELECT 'actions' AS panel, action_type AS item FROM recent
    UNION ALL SELECT 'purchases', product_cat FROM recent WHERE action_type = 'ACHAT')
SELECT panel, item, count(*) AS n,
    (row_number() OVER (PARTITION BY panel ORDER BY count(*) DESC, item))::INT AS position
FROM items WHERE item IS NOT NULL GROUP BY panel, item
"""

VERTEX_DISPLAY_SQL = f"""
WITH {FEED_CTE}, {VERTICES_CTE}
SELECT *,
    CASE type WHEN 'User' THEN '#4C9BE8' WHEN 'Seller' THEN '#5EBD7A' WHEN 'Product' THEN '#F4A442'
    END AS color,
    concat(type, ' — ', label) AS title
FROM vertices
"""

GRAPH_COUNTS_SQL = f"""
WITH {FEED_CTE}, {VERTICES_CTE}, {EDGES_CTE}
SELECT (SELECT count(*) FROM vertices) AS n_vertices, (SELECT count(*) FROM edges) AS n_edges
"""

BUSIEST_SUBGRAPH_SQL = f"""
WITH {FEED_CTE}, {EDGES_CTE},
busiest AS (
    SELECT dst FROM supports WHERE relationship <> 'PROPOSE'
    GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 20)
SELECT dst, if(relationship = 'PROPOSE', 'Seller', 'User') AS src_type, src, count(*) AS n_events
FROM supports JOIN busiest USING (dst) GROUP BY dst, src_type, src
QUALIFY row_number() OVER (PARTITION BY dst, src_type ORDER BY n_events DESC, src) <= 5
"""
