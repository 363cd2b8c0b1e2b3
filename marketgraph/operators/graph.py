"""Build a property graph of users, products and sellers from events.

All three vertex types share one id space. User actions produce one user-to-product edge per event;
offers produce one seller-to-product edge per distinct pair.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    explode,
    greatest,
    inline,
    least,
    lit,
    stack,
    struct,
    when,
)

from marketgraph.balanced.skew import first_per_group
from marketgraph.functions.events import is_action, is_interaction, all_not_null
from marketgraph.schema import (
    ACTIONS,
    EDGE_COLUMNS,
    OFFER,
    PRODUCT,
    SELLER,
    USER,
    VERTEX_COLUMNS,
    Graph,
)

# Maps each vertex type to the event fields that hold its id and label.
VERTEX_FIELDS = {
    USER: ("user_id", "user_city"),
    PRODUCT: ("product_id", "product_cat"),
    SELLER: ("seller_id", "seller_id"),
}


def extract_vertex_occurrences(
    events: DataFrame,
    *extra_cols: Column | str,
    types: Sequence[str] = tuple(VERTEX_FIELDS)
) -> DataFrame:
    """One row (id, type, label) per non-null id of each event, in a single pass."""

    def build_vertex_struct(vertex_type: str) -> Column:
        id_field, label_field = VERTEX_FIELDS[vertex_type]
        return struct(col(id_field), lit(vertex_type), col(label_field)).cast(
            "struct<id: string, type: string, label: string>"
        )

    return events.select(
        *extra_cols, inline(array(*map(build_vertex_struct, types)))
    ).filter(all_not_null("id"))


def extract_edge_occurrences(events: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """One row (src, dst, relationship) per edge that each event supports, in a single pass.

    An event supports its seller's offer whatever its action is.
    """
    acting_user_id = when(is_action(*ACTIONS), col("user_id"))
    sources = stack(lit(2), acting_user_id, "action_type", "seller_id", lit(OFFER))
    occurrences = events.select(
        *extra_cols,
        col("product_id").alias("dst"),
        sources.alias("src", "relationship")
    )
    return occurrences.filter(all_not_null("src", "dst"))


def newest_first(recency_col: str) -> list[Column]:
    """Return the sort order used to deduplicate vertices, by ``recency_col`` descending.

    Ties are broken by type ascending, then label descending. Nulls always sort last.
    """
    return [
        desc_nulls_last(recency_col),
        asc_nulls_last("type"),
        desc_nulls_last("label"),
    ]


def get_latest_vertices(
    occurrences: DataFrame, recency_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate vertex occurrences by id, keeping the first in :func:`newest_first` order."""
    variants = occurrences.groupBy(*group_cols, *VERTEX_COLUMNS).agg(
        F.max(recency_col).alias(recency_col)
    )
    return first_per_group(
        variants, [*group_cols, "id"], newest_first(recency_col)
    ).drop(recency_col)


def vertices(events: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Build the vertex table, taking each id's type and label from its latest event."""
    return get_latest_vertices(
        extract_vertex_occurrences(events, *group_cols, "event_time"),
        "event_time",
        group_cols,
    )


def user_edges(events: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Build a user-to-product edge for every view, like and purchase, keeping duplicates."""
    interactions = events.filter(is_interaction()).select(
        *group_cols, "user_id", "product_id", "action_type"
    )
    return interactions.toDF(*group_cols, *EDGE_COLUMNS)


def get_distinct_offers(events: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the distinct non-null (seller_id, product_id) pairs in ``events``."""
    offer_keys = ("seller_id", "product_id")
    return (
        events.filter(all_not_null(*offer_keys))
        .select(*group_cols, *offer_keys)
        .distinct()
    )


def seller_edges(events: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Build one edge from each seller to each product they offer."""
    return (
        get_distinct_offers(events, group_cols)
        .select("*", lit(OFFER))
        .toDF(*group_cols, *EDGE_COLUMNS)
    )


def edges(events: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Build the edge table, separately for each group if ``group_cols`` is given.

    Only offer edges are shuffled; the far more numerous action edges are not.
    """
    return user_edges(events, group_cols).unionByName(seller_edges(events, group_cols))


def build_graph(events: DataFrame, group_cols: Sequence[str] = ()) -> Graph:
    """Build the graph of ``events``, separately for each group if ``group_cols`` is given."""
    return Graph(vertices(events, group_cols), edges(events, group_cols))


def compute_graph_size(events: DataFrame) -> DataFrame:
    """Compute ``n_vertices`` and ``n_edges`` for the graph of ``events`` without resolving labels."""
    n_vertices = extract_vertex_ids(events).agg(count_distinct("id")).scalar()
    n_edges = edges(events).agg(count("*").alias("n_edges"))
    return n_edges.select(n_vertices.alias("n_vertices"), "n_edges")


def aggregate_weighted_edges(edge_rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per distinct edge with its ``edge_count``, always 1 for offers."""
    edge_count = when(col("relationship") == OFFER, 1).otherwise(count("*"))
    return edge_rows.groupBy(*EDGE_COLUMNS).agg(
        edge_count.alias("edge_count"), *aggregates
    )


def to_undirected(edge_rows: DataFrame) -> DataFrame:
    """Convert directed edges to distinct undirected edges (a, b) with a < b, dropping self-loops."""
    endpoints = least("src", "dst").alias("a"), greatest("src", "dst").alias("b")
    return edge_rows.filter(col("src") != col("dst")).select(*endpoints).distinct()


def links(events: DataFrame) -> DataFrame:
    """Return the undirected edges (a, b) of the interaction graph."""
    return to_undirected(extract_edge_occurrences(events))


def build_links_with_self_loops(events: DataFrame) -> DataFrame:
    """Return :func:`links` plus a self-loop for each id that an event contains but does not link.

    Every vertex then appears as an endpoint, so one pass over the events yields the whole graph.
    """
    target_product_id = when(is_action(*ACTIONS), col("product_id"))
    pairs = stack(
        lit(2), "user_id", target_product_id, "seller_id", "product_id"
    ).alias("x", "y")
    endpoints = least("x", "y").alias("a"), greatest("x", "y").alias("b")
    return events.select(pairs).select(*endpoints).filter(all_not_null("a")).distinct()


def extract_vertex_ids(events: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Extract one row per non-null vertex ``id`` in each event, without reading labels."""
    ids = array(*(id_field for id_field, _ in VERTEX_FIELDS.values()))
    return events.select(*extra_cols, explode(ids).alias("id")).filter(
        all_not_null("id")
    )
