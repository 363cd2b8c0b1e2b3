"""PageRank and personalized PageRank."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, try_divide, zeroifnull

from marketgraph.algorithms.network import Network
from marketgraph.storage.scratch import checkpoint


def pagerank(
    network: Network, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Compute each vertex's PageRank ``score`` to a relative ``tolerance``. Scores sum to 1.

    Up to scaling, the scores solve x = 1 + damping * P x, where P distributes a vertex's value
    evenly among its neighbours. On an undirected graph P has real eigenvalues, so Chebyshev
    acceleration applies and needs under a third of the steps of power iteration. Iteration stops
    once a proven error bound is within the tolerance.
    """
    degree = col("degree")
    value = col("value")
    previous = col("previous")
    # The initial estimate has the exact total mass, and every iteration preserves it.
    propagated_mass = network.n_linked * damping / (1 - damping)
    total_mass = network.n_vertices + propagated_mass
    initial_value = 1 + degree * (propagated_mass / max(network.n_arcs, 1))
    state = network.vertices.withColumns(
        {"value": initial_value, "previous": initial_value}
    )

    weight = 1.0
    for step in count():
        contribs = state.select(
            "id", "degree", try_divide(value, degree).alias("share")
        )
        state = checkpoint(
            state.unionByName(network.send(contribs), allowMissingColumns=True)
            .groupBy("id")
            .agg(
                *(F.max(name).alias(name) for name in ("degree", "value", "previous")),
                (1 + damping * zeroifnull(F.sum("share"))).alias("image"),
            )
        )
        if _error_bound(state, damping, tolerance / 2) <= tolerance:
            return state.select("id", (col("image") / total_mass).alias("score"))
        extrapolated = previous + weight * (col("image") - previous)
        state = state.select(
            "id", "degree", extrapolated.alias("value"), value.alias("previous")
        )
        weight = 1 / (1 - damping**2 * (weight / 4 if step else 1 / 2))


def _error_bound(state: DataFrame, damping: float, intercept: float) -> float:
    """Return an upper bound on the relative error of every updated value (``image``).

    Each residual is bounded by intercept + slope * degree. Propagated through the equation, the
    constant term contributes an error of at most intercept times the true value, and the degree
    term at most slope * degree / (1 - damping).
    """
    residual = F.abs(col("image") - col("value"))
    slope, degree_per_value = state.agg(
        F.max(try_divide(residual - intercept, col("degree"))),
        F.max(col("degree") / greatest("image", lit(1.0))),
    ).first()
    rel_error = max(slope or 0.0, 0.0) * (degree_per_value or 0.0) / (1 - damping)
    return (intercept + rel_error) / (1 - rel_error) if rel_error < 1 else float("inf")


def personalized_pagerank(
    network: Network, source: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return the distribution of a random walk with restart from ``source`` after ``steps`` steps.

    ``source`` has at most one row, an ``id``. The result contains only vertices with a positive
    probability, given as ``score``.
    """
    initial_state = network.vertices.join(broadcast(source.limit(1)), "id", "left_semi")
    initial_state = checkpoint(initial_state.withColumn("score", lit(1.0)))
    source_row = initial_state.first()
    state = initial_state
    # If the source has neighbours, the walk can never reach a dangling vertex.
    for _ in range(steps if source_row and source_row.degree else 0):
        contribs = state.withColumn("score", damping * col("score") / col("degree"))
        restart = initial_state.select("id", lit(1 - damping).alias("score"))
        state = checkpoint(
            network.vertices.unionByName(
                network.send(contribs), allowMissingColumns=True
            )
            .unionByName(restart, allowMissingColumns=True)
            .groupBy("id")
            .agg(F.max("degree").alias("degree"), F.sum("score").alias("score"))
            .filter(col("score").isNotNull())
        )
    source_id = lit(source_row.id if source_row else None).cast("string")
    return state.select("id", source_id.alias("source_id"), "score")
