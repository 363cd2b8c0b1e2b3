"""Triangle enumeration and clustering coefficients for undirected graphs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    try_divide,
    when,
    zeroifnull,
)

from marketgraph.balanced.skew import multiplying_join, skew_join
from marketgraph.storage.scratch import materialize


def _degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(explode(array("a", "b")).alias("id"))
    return endpoints.groupBy("id").agg(count("*").alias("n_neighbours"))


def find_triangles(edges: DataFrame) -> DataFrame:
    """Return each triangle once as vertices (x, y, z), given distinct edges (a, b) with a < b.

    Edges are oriented towards their higher-degree endpoint. A triangle is then a path x, y, z
    closed by an edge from x to z (Schank and Wagner, 2005). With m edges, the out-degree is at most
    sqrt(2m) for any vertex and close to zero for hubs, so there are few such paths.
    """
    degrees = _degrees(edges)
    edges_with_degrees = edges.select("a", "b")
    for end in ("a", "b"):
        edges_with_degrees = skew_join(
            edges_with_degrees, degrees.toDF(end, f"degree_{end}"), end
        )
    a_is_lower = col("degree_a") <= col("degree_b")
    oriented = materialize(
        edges_with_degrees.select(
            when(a_is_lower, col("a")).otherwise(col("b")).alias("x"),
            when(a_is_lower, col("b")).otherwise(col("a")).alias("y"),
        )
    )
    paths = multiplying_join(oriented, oriented.toDF("y", "z"), ["y"])
    return skew_join(paths, oriented.toDF("x", "z"), ["x", "z"], "left_semi").select(
        "x", "y", "z"
    )


def clustering(edges: DataFrame) -> DataFrame:
    """Return the degree, triangle count and clustering coefficient of each non-isolated vertex."""
    corners = find_triangles(edges).select(explode(array("x", "y", "z")).alias("id"))
    n_triangles = zeroifnull("count")
    max_triangles = col("n_neighbours") / 2 * (col("n_neighbours") - 1)
    return (
        _degrees(edges)
        .join(corners.groupBy("id").count(), "id", "left")
        .select(
            "id",
            "n_neighbours",
            n_triangles.alias("n_triangles"),
            zeroifnull(try_divide(n_triangles, max_triangles)).alias("clustering"),
        )
    )
