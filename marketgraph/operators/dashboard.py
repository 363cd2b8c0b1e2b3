"""Build the tables that back the dashboard panels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    row_number,
    stack,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
)

from marketgraph.balanced.skew import skew_join, top_per_group
from marketgraph.functions.events import has_any_event_field, is_action, all_not_null
from marketgraph.operators.snapshots import filter_valid_edges
from marketgraph.schema import PRODUCT, PURCHASE, SELLER, USER, Graph
from marketgraph.sources.landing import decode_events

# Color palette for the graph panel.
VERTEX_COLORS = {USER: "#4C9BE8", SELLER: "#5EBD7A", PRODUCT: "#F4A442"}
OTHER_VERTEX_COLOR = "#AAA"
EDGE_COLOR = "#666666"

# Number of recent events covered by the side panels.
RECENT_LIMIT = 100


def vertex_style() -> list[Column]:
    """Return column expressions for a vertex's type-based ``color`` and hover ``title``."""
    palette = create_map(
        *(lit(text) for entry in VERTEX_COLORS.items() for text in entry)
    )
    color = coalesce(try_element_at(palette, "type"), lit(OTHER_VERTEX_COLOR))
    title = concat_ws(" — ", coalesce("type", lit("")), coalesce("label", lit("")))
    return [color.alias("color"), title.alias("title")]


def build_legend(spark: SparkSession) -> DataFrame:
    """Return the ``color`` for each vertex ``type``."""
    entries = (lit(text) for entry in VERTEX_COLORS.items() for text in entry)
    return spark.range(1).select(explode(create_map(*entries)).alias("type", "color"))


def count_graph_rows(graph: Graph, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count vertex and edge rows, including dangling edges."""
    return (
        graph.vertices.select(*group_cols, lit(True).alias("is_vertex"))
        .unionByName(graph.edges.select(*group_cols, lit(False).alias("is_vertex")))
        .groupBy(*group_cols)
        .agg(
            count_if("is_vertex").alias("n_vertices"),
            count_if(~col("is_vertex")).alias("n_edges"),
        )
    )


def build_graph_view(graph: Graph, group_cols: Sequence[str] = ()) -> DataFrame:
    """Build the styled nodes and edges for the graph panel, excluding dangling edges."""
    nodes = graph.vertices.filter(all_not_null("id")).select(
        *group_cols, lit("node"), "id", lit(None).cast("string"), *vertex_style()
    )
    edges = filter_valid_edges(graph, group_cols).select(
        *group_cols, lit("edge"), "src", "dst", lit(EDGE_COLOR), "relationship"
    )
    return nodes.union(edges).toDF(*group_cols, "kind", "id", "dst", "color", "title")


def build_graph_panels(exports: Graph) -> DataFrame:
    """Build the graph view for each ``export_id``, with its vertex and edge counts on every row."""
    group_cols = ["export_id"]
    return skew_join(
        build_graph_view(exports, group_cols),
        count_graph_rows(exports, group_cols),
        group_cols,
    )


def recent_events(deliveries: DataFrame, limit: int = RECENT_LIMIT) -> DataFrame:
    """Return the most recently delivered non-empty events; ``position`` 1 is the newest."""
    newest_first = [desc("arrived_at"), desc("delivery_id")]
    is_recent = _recency_filter(
        deliveries.filter(all_not_null("action_type")), "arrived_at", limit
    )
    recent_events = (
        deliveries.filter(is_recent & has_any_event_field())
        .orderBy(*newest_first)
        .limit(limit)
    )
    other_cols = (name for name in deliveries.columns if name != "delivery_id")
    return top_per_group(recent_events, [], newest_first, limit).select(
        "delivery_id", "position", *other_cols
    )


def decode_latest_files(files: DataFrame, limit: int = RECENT_LIMIT) -> DataFrame:
    """Decode the latest ``*.json`` files into events, skipping any that are not one JSON object."""
    files = files.filter(col("file_name").endswith(".json"))
    latest_files = (
        files.filter(_recency_filter(files, "modified_at", limit))
        .orderBy(desc("modified_at"), desc("file_id"))
        .limit(limit)
    )
    return decode_events(latest_files, "content").filter(~col("malformed"))


def count_activity(events: DataFrame, *group_cols: str) -> DataFrame:
    """Count events per action and purchases per category, as (panel, item, n) rows."""
    purchase_category = when(is_action(PURCHASE), col("product_cat"))
    items = stack(
        lit(2), lit("actions"), "action_type", lit("purchases"), purchase_category
    )
    return (
        events.select(*group_cols, items.alias("panel", "item"))
        .filter(all_not_null("item"))
        .groupBy(*group_cols, "panel", "item")
        .agg(count("*").alias("n"))
    )


def build_activity_panels(recent_events: DataFrame) -> DataFrame:
    """Apply :func:`count_activity` to a small set of events and rank the items in each panel."""
    rank_window = Window.partitionBy("panel").orderBy(desc("n"), "item")
    return count_activity(recent_events).withColumn(
        "position", row_number().over(rank_window)
    )


def _recency_filter(df: DataFrame, time_col: str, limit: int) -> Column:
    """Return a predicate that excludes rows older than the latest ``limit`` rows of ``df``.

    Finding the cutoff scans little more than ``time_col``, and lets the full scan skip old files.
    """
    timestamps = df.select(time_col).orderBy(desc(time_col)).limit(limit)
    n_rows, cutoff_micros = timestamps.agg(
        count("*"), unix_micros(F.min(time_col))
    ).first()
    return (
        col(time_col) >= timestamp_micros(lit(cutoff_micros))
        if n_rows == limit
        else lit(True)
    )
