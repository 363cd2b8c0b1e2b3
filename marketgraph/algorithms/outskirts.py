"""Finish a traversal locally on a graph's sparse periphery, avoiding one iteration per vertex.

What remains after a long traversal, such as chains attached to the dense core, usually splits into
small components. These are traversed to completion in parallel tasks. A component too large for one
task is left to the distributed traversal, which retries each time its iteration count doubles.
"""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from marketgraph.algorithms.components import connected_components
from marketgraph.algorithms.network import both_ways
from marketgraph.balanced.skew import skew_join
from marketgraph.storage.scratch import materialize, release

# A traversal that ends within this many iterations is cheaper than computing the components.
FIRST_ATTEMPT_STEPS = 16

PIECE_ARCS = 500_000

# Maps a component's arcs (id, neighbour) and vertex rows to its result rows.
TraversalFn = Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]


def traverse_small_components(
    edges: DataFrame,
    vertices: DataFrame,
    is_start: Column,
    traverse: TraversalFn,
    schema: StructType,
) -> DataFrame:
    """Apply ``traverse`` to each component with a start vertex and at most ``PIECE_ARCS`` arcs."""
    edges = materialize(edges)
    components = connected_components(edges, edges.count())
    arcs, vertex_rows = (
        skew_join(df, components.toDF("id", "piece"), "id")
        for df in (both_ways(edges), vertices)
    )
    small_components = arcs.groupBy("piece").count().where(col("count") <= PIECE_ARCS)
    start_components = vertex_rows.where(is_start).select("piece").distinct()
    eligible = materialize(
        start_components.join(small_components, "piece", "left_semi")
    )
    arcs, vertex_rows = (
        skew_join(df, eligible.toDF("piece"), "piece") for df in (arcs, vertex_rows)
    )
    cogrouped = arcs.groupBy("piece").cogroup(vertex_rows.groupBy("piece"))
    result = materialize(cogrouped.applyInPandas(traverse, schema))
    for table in (edges, components, eligible):
        release(table)
    return result
