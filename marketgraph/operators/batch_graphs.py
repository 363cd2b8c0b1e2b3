"""Rebuild the streaming job's per-micro-batch graphs in a single batch job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor

from marketgraph.balanced.running import with_row_number
from marketgraph.balanced.skew import first_per_group
from marketgraph.operators import graph
from marketgraph.schema import OFFER, Graph


def assign_batches(deliveries: DataFrame, batch_size: int) -> DataFrame:
    """Add a zero-based ``batch_no`` in arrival order; ``opens_batch`` flags each batch's first row."""
    numbered = with_row_number(deliveries, [], ["arrived_at", "delivery_id"], "_row")
    row_index = col("_row") - 1
    return numbered.withColumns(
        {
            "batch_no": floor(row_index / batch_size),
            "opens_batch": row_index % batch_size == 0,
        }
    ).drop("_row")


def build_batch_graphs(batched_events: DataFrame) -> Graph:
    """Build a separate graph for each ``batch_no`` using only that batch's events."""
    # Batches are small with few duplicate ids, so events are cheaper to shuffle than vertices.
    occurrences = graph.extract_vertex_occurrences(
        batched_events.repartition("batch_no"), "batch_no", "event_time"
    )
    vertices = first_per_group(
        occurrences, ["batch_no", "id"], graph.newest_first("event_time")
    )
    return Graph(vertices.drop("event_time"), graph.edges(batched_events, ["batch_no"]))


def compute_batch_sizes(batched_events: DataFrame, graphs: Graph) -> DataFrame:
    """Return the first delivery id and the vertex and edge counts of each batch with vertices."""
    first_deliveries = batched_events.filter("opens_batch").select(
        "batch_no", "delivery_id"
    )
    is_offer = col("relationship") == OFFER
    return (
        first_deliveries.unionByName(graphs.vertices, allowMissingColumns=True)
        .unionByName(graphs.edges, allowMissingColumns=True)
        .groupBy("batch_no")
        .agg(
            F.min("delivery_id").alias("first_delivery_id"),
            count("type").alias("n_vertices"),
            count_if(~is_offer).alias("n_user_edges"),
            count_if(is_offer).alias("n_propose_edges"),
        )
        .filter(col("n_vertices") > 0)
    )


def get_latest_graph(graphs: Graph) -> Graph:
    """Return the graph of the latest batch with at least one vertex."""
    latest_batch_no = graphs.vertices.agg(F.max("batch_no")).first()[0]
    is_latest_batch = col("batch_no") == latest_batch_no
    return Graph(
        graphs.vertices.filter(is_latest_batch), graphs.edges.filter(is_latest_batch)
    )
