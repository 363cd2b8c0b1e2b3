"""Integrity checks, diffs and merging for the graph snapshots of past micro-batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    spark_partition_id,
    stack,
    struct,
    when,
    zeroifnull,
)

from marketgraph.balanced.running import max_before, next_row, with_running_aggregates
from marketgraph.balanced.skew import first_per_group, salted_join, skew_join
from marketgraph.functions.events import all_not_null
from marketgraph.operators.graph import (
    newest_first,
    get_latest_vertices,
    aggregate_weighted_edges,
)
from marketgraph.schema import (
    ACTIONS,
    EDGE_COLUMNS,
    OFFER,
    PRODUCT,
    SELLER,
    USER,
    Graph,
)
from marketgraph.storage.scratch import materialize

SNAPSHOT_SCOPE = ("snapshot_id",)


def flag_missing_endpoints(graph: Graph, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``src_missing`` and ``dst_missing`` flags for endpoints with no vertex in their scope."""
    ids = (
        graph.vertices.filter(all_not_null("id"))
        .select(*scope, col("id").alias("_end"))
        .distinct()
    )
    vertex_lookup = ids.withColumn("_known", lit(True))
    edges = graph.edges
    for endpoint in ("src", "dst"):
        keyed_edges, skew_reference = (
            df.withColumn("_end", col(endpoint)) for df in (edges, graph.edges)
        )
        edges = (
            salted_join(
                keyed_edges,
                vertex_lookup,
                [*scope, "_end"],
                _edge_salt(),
                "left",
                skew_reference,
            )
            .withColumn(f"{endpoint}_missing", col("_known").isNull())
            .drop("_end", "_known")
        )
    return edges


def _edge_salt() -> Column:
    # Include the partition id because nothing else distinguishes duplicate edges.
    return struct("src", "dst", spark_partition_id())


def _is_dangling() -> Column:
    return col("src_missing") | col("dst_missing")


def filter_valid_edges(graph: Graph, scope: Sequence[str] = ()) -> DataFrame:
    """Return the edges whose endpoints both exist as vertices."""
    return (
        flag_missing_endpoints(graph, scope)
        .filter(~_is_dangling())
        .select(*graph.edges.columns)
    )


def find_dangling_edges(graph: Graph, scope: Sequence[str] = ()) -> DataFrame:
    """Return the edges that reference a missing vertex, with a flag for each endpoint."""
    return flag_missing_endpoints(graph, scope).filter(_is_dangling())


def check_integrity(snapshots: Graph) -> DataFrame:
    """Report vertex and edge counts and an integrity flag for each snapshot.

    A snapshot is ``sound`` if it is non-empty, with unique non-null ids and no dangling edges.
    """
    endpoints = snapshots.edges.select(
        "snapshot_id", explode(array("src", "dst")).alias("id")
    )
    ids = (
        snapshots.vertices.select("snapshot_id", "id", lit(True).alias("is_vertex"))
        .unionByName(endpoints.withColumn("is_vertex", lit(False)))
        .groupBy("snapshot_id", "id")
        .agg(
            count_if("is_vertex").alias("n_rows"), bool_and("is_vertex").alias("unused")
        )
    )
    edges = flag_missing_endpoints(snapshots, SNAPSHOT_SCOPE).select(
        "snapshot_id", (~_is_dangling()).alias("valid")
    )
    is_vertex_id = all_not_null("id") & (col("n_rows") > 0)
    counts = (
        ids.unionByName(edges, allowMissingColumns=True)
        .groupBy("snapshot_id")
        .agg(
            zeroifnull(F.sum("n_rows")).alias("n_vertices"),
            count_if(is_vertex_id).alias("n_ids"),
            count("valid").alias("n_edges"),
            count_if("valid").alias("n_valid_edges"),
            count_if(is_vertex_id & col("unused")).alias("n_isolated"),
        )
    )
    has_unique_ids = (col("n_vertices") > 0) & (col("n_vertices") == col("n_ids"))
    return counts.withColumn(
        "sound", has_unique_ids & (col("n_edges") == col("n_valid_edges"))
    )


def diff_snapshot_edges(snapshot_edges: DataFrame) -> DataFrame:
    """Return the distinct edges ``added`` and ``removed`` between consecutive snapshots.

    Each edge is emitted as added in its own snapshot and as removed in the next. An edge with both
    entries in the same snapshot is unchanged and is filtered out.
    """
    snapshot_ids = materialize(snapshot_edges.select("snapshot_id").distinct())
    successors = with_running_aggregates(
        snapshot_ids, [], ["snapshot_id"], successor=next_row("snapshot_id")
    )
    entries = stack(lit(2), "snapshot_id", lit(True), "successor", lit(False))
    non_null_edges = snapshot_edges.filter(all_not_null(*EDGE_COLUMNS))
    return (
        salted_join(non_null_edges, successors, SNAPSHOT_SCOPE, _edge_salt())
        .select(*EDGE_COLUMNS, entries.alias("snapshot_id", "is_own"))
        .filter(all_not_null("snapshot_id"))
        .groupBy("snapshot_id", *EDGE_COLUMNS)
        .agg(bool_or("is_own").alias("now"), bool_or(~col("is_own")).alias("before"))
        .filter(col("now") != col("before"))
        .withColumn("delta", when(col("now"), "added").otherwise("removed"))
        .drop("now", "before")
    )


def restore_missing_vertices(snapshots: Graph) -> DataFrame:
    """Reconstruct the vertices that are missing from a snapshot but referenced by its edges.

    Type and label come from the latest earlier snapshot containing the id, ``from_snapshot_id``.
    If there is none, the type is inferred from the id's role in the current snapshot's edges.
    """
    is_offer = col("relationship").eqNullSafe(OFFER)
    endpoints = stack(lit(2), "dst", lit(True), lit(False), "src", lit(False), is_offer)
    inferred_type = (
        when(bool_or("is_dst"), PRODUCT).when(bool_or("offers"), SELLER).otherwise(USER)
    )
    keys = ["snapshot_id", "id"]
    missing = materialize(
        snapshots.edges.select("snapshot_id", endpoints.alias("id", "is_dst", "offers"))
        .filter(all_not_null("id"))
        .groupBy(*keys)
        .agg(inferred_type.alias("role"))
        .join(snapshots.vertices.select(*keys).distinct(), keys, "left_anti")
    )
    occurrences = skew_join(
        snapshots.vertices, missing.select("id").distinct(), "id", "left_semi"
    )
    deduplicated = first_per_group(occurrences, keys, newest_first("snapshot_id"))
    vertex_history = deduplicated.select(
        *keys, struct("snapshot_id", "type", "label").alias("row")
    )
    timeline = materialize(
        missing.unionByName(vertex_history, allowMissingColumns=True)
    )

    fallback_label = when(col("role") == SELLER, col("id"))
    has_prior_version = all_not_null("last")
    return (
        with_running_aggregates(
            timeline, ["id"], ["snapshot_id"], last=max_before("row")
        )
        .filter(all_not_null("role"))
        .select(
            *keys,
            when(has_prior_version, col("last.type"))
            .otherwise(col("role"))
            .alias("type"),
            when(has_prior_version, col("last.label"))
            .otherwise(fallback_label)
            .alias("label"),
            col("last.snapshot_id").alias("from_snapshot_id"),
        )
    )


def get_latest_snapshot_vertices(snapshot_vertices: DataFrame) -> DataFrame:
    """Deduplicate vertices by id, keeping the row from each id's latest snapshot."""
    return get_latest_vertices(
        snapshot_vertices.filter(all_not_null("id")), "snapshot_id"
    )


def build_cumulative_graph(snapshots: Graph) -> Graph:
    """Merge all snapshots into one graph of latest vertices and weighted, non-dangling edges."""
    vertices = materialize(get_latest_snapshot_vertices(snapshots.vertices))
    edges = aggregate_weighted_edges(
        snapshots.edges.filter(col("relationship").isin(*ACTIONS, OFFER)),
        F.min("snapshot_id").alias("first_snapshot_id"),
        F.max("snapshot_id").alias("last_snapshot_id"),
    )
    return Graph(vertices, filter_valid_edges(Graph(vertices, materialize(edges))))
