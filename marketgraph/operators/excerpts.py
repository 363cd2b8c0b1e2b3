"""Extract subgraphs that are small enough to visualize."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    broadcast,
    col,
    count,
    desc,
    explode,
    when,
    xxhash64,
)

from marketgraph.balanced.skew import top_per_group
from marketgraph.functions.events import is_interaction
from marketgraph.operators import graph
from marketgraph.schema import ACTIONS, EDGE_COLUMNS, OFFER, SELLER, USER, Graph


def get_top_product_links(
    events: DataFrame, n_products: int = 20, n_neighbours: int = 5
) -> DataFrame:
    """Return the top products (``dst``) with their most active users and sellers (``src``).

    Products are ranked by interaction count. ``relationships`` lists the edge types in each row.
    """
    interaction_counts = events.filter(is_interaction()).groupBy("product_id").count()
    top_products = interaction_counts.orderBy(desc("count"), "product_id").limit(
        n_products
    )
    src_type = when(col("relationship") == OFFER, SELLER).otherwise(USER)
    edge_types = (
        when(bool_or(col("relationship") == edge_type), edge_type)
        for edge_type in (*ACTIONS, OFFER)
    )
    relationships = array_compact(array(*edge_types)).alias("relationships")
    neighbours = (
        graph.extract_edge_occurrences(
            events.join(broadcast(top_products), "product_id", "left_semi")
        )
        .groupBy("dst", src_type.alias("src_type"), "src")
        .agg(count("*").alias("n_events"), relationships)
    )
    sort_order = [desc("n_events"), "src"]
    return top_per_group(
        neighbours, ["dst", "src_type"], sort_order, n_neighbours
    ).drop("position")


def sample_edges(events: DataFrame, per_relationship: int = 250) -> DataFrame:
    """Sample distinct edges uniformly per relationship, adding the total as ``n_population``.

    The edges with the smallest hashes are selected, so the sample depends only on the edge set.
    """
    edges = graph.extract_edge_occurrences(events).select(*EDGE_COLUMNS).distinct()
    hash_order = [xxhash64(*EDGE_COLUMNS), "src", "dst"]
    sample = top_per_group(edges, ["relationship"], hash_order, per_relationship)
    # Safe to broadcast: one row for each of the four relationships.
    population_counts = broadcast(
        edges.groupBy("relationship").agg(count("*").alias("n_population"))
    )
    return sample.join(population_counts, "relationship").select(
        *EDGE_COLUMNS, "n_population"
    )


def build_subgraph(subgraph_edges: DataFrame, events: DataFrame) -> Graph:
    """Build a graph from the given edges and their endpoint vertices."""
    endpoint_ids = subgraph_edges.select(explode(array("src", "dst")).alias("id"))
    occurrences = graph.extract_vertex_occurrences(events, "event_time").join(
        endpoint_ids, "id", "left_semi"
    )
    return Graph(graph.get_latest_vertices(occurrences, "event_time"), subgraph_edges)
