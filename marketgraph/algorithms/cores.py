"""Compute the k-core of a graph by iterative peeling."""

from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from marketgraph.algorithms import outskirts
from marketgraph.algorithms.frontier import BucketedArcs
from marketgraph.algorithms.network import both_ways
from marketgraph.balanced.skew import skew_join
from marketgraph.storage.scratch import materialize


class _PeelResult(NamedTuple):
    """The remaining degrees after peeling ``n_layers`` layers, and whether peeling converged."""

    counts: DataFrame
    n_layers: int
    is_settled: bool


def k_core(edges: DataFrame, min_neighbours: int = 5) -> DataFrame:
    """Return the vertices of the largest subgraph whose degrees are all >= ``min_neighbours``.

    Each layer removes all vertices below the threshold and decrements their neighbours' degrees,
    until none are left to remove. A layer reads only the buckets of the vertices being removed and
    writes only the vertices that have lost a neighbour so far. Once the rows written exceed the
    size of the graph, it is rewritten without the removed vertices. Long removal cascades through
    sparse regions are processed locally within tasks.
    """
    edges = materialize(edges)
    arcs = both_ways(edges)
    counts = degrees = materialize(arcs.groupBy("id").agg(count("*").alias("n_left")))
    n_layers = 0
    attempt_at = outskirts.FIRST_ATTEMPT_STEPS
    while not (
        peeled := _peel_layers(arcs, counts, min_neighbours, attempt_at - n_layers)
    ).is_settled:
        counts = peeled.counts
        n_layers = n_layers + peeled.n_layers
        if n_layers == attempt_at:
            counts = _apply_removal_cascades(edges, counts, min_neighbours)
            attempt_at = 2 * attempt_at
        arcs = skew_join(both_ways(edges), counts, "id", "left_semi")
    core = peeled.counts.toDF("id", "core_neighbours")
    return core.join(degrees.toDF("id", "n_neighbours"), "id")


def _apply_removal_cascades(edges: DataFrame, counts: DataFrame, k: int) -> DataFrame:
    """Zero the count of each vertex that a cascade among low-degree vertices is certain to remove.

    Removing a vertex deletes fewer than ``k`` edges, so the vertices of a long cascade have an
    average degree below ``2 * k``. Only vertices below that degree are considered.
    """
    candidates = counts.where(col("n_left") < 2 * k)
    for end in ("a", "b"):
        edges = skew_join(edges, candidates.select("id").toDF(end), end, "left_semi")

    def run_cascade(arcs: pd.DataFrame, vertices: pd.DataFrame) -> pd.DataFrame:
        neighbours = arcs.groupby("id")["neighbour"].agg(list).to_dict()
        degrees = dict(zip(vertices["id"], vertices["n_left"]))
        to_remove = [vertex for vertex in degrees if degrees[vertex] < k]
        for vertex in to_remove:
            for neighbour in neighbours[vertex]:
                degrees[neighbour] -= 1
                if degrees[neighbour] == k - 1:
                    to_remove.append(neighbour)
        return pd.DataFrame({"id": to_remove, "n_left": 0})

    removed = outskirts.traverse_small_components(
        edges, candidates, col("n_left") < k, run_cascade, counts.schema
    )
    return materialize(
        counts.join(removed, "id", "left_anti").union(removed), replacing=removed
    )


def _peel_layers(
    arcs: DataFrame, counts: DataFrame, k: int, max_layers: int
) -> _PeelResult:
    """Peel up to ``max_layers`` layers, stopping on convergence or when the row budget runs out.

    A vertex with ``n_left`` below ``k`` is pending removal: its neighbours' degrees have not been
    decremented yet.
    """
    below_k = col("n_left") < k
    (row_budget,) = counts.agg(zeroifnull(F.sum("n_left"))).first()
    retained = counts.where(~below_k).toDF("neighbour", "n_before")
    bucketed_arcs = BucketedArcs(skew_join(arcs, retained, "neighbour"), row_budget)

    seeds = counts.where(below_k).withColumns(
        {"n_before": col("n_left"), "leaves": lit(True)}
    )
    layer = bucketed_arcs.watch(seeds, col("leaves"))
    affected, n_layers = materialize(layer.rows), 0
    while layer.buckets() and row_budget >= 0 and n_layers < max_layers:
        removed_arcs = bucketed_arcs.leaving(
            affected.where("leaves").select("id"), layer.buckets()
        )
        layer = bucketed_arcs.watch(
            _decrement_degrees(affected, removed_arcs, k), col("leaves")
        )
        affected = materialize(layer.rows, replacing=affected)
        row_budget = row_budget - layer.n_rows()
        n_layers = n_layers + 1
    bucketed_arcs.remove()

    updated = affected.where(~below_k | col("leaves")).select("id", "n_left")
    remaining = counts.join(affected, "id", "left_anti").union(updated)
    return _PeelResult(
        materialize(remaining, replacing=affected), n_layers, not layer.buckets()
    )


def _decrement_degrees(
    affected: DataFrame, removed_arcs: DataFrame, k: int
) -> DataFrame:
    """Apply one layer's decrements. ``leaves`` flags the vertices that just fell below ``k``."""
    previous = affected.select(
        "id", "n_before", col("n_before") - col("n_left"), lit(0)
    )
    decrements = removed_arcs.select("neighbour", "n_before", lit(0), lit(1))
    old_degree = col("n_before") - F.sum("n_earlier")
    new_degree = old_degree - F.sum("n_fresh")
    return (
        previous.union(decrements)
        .toDF("id", "n_before", "n_earlier", "n_fresh")
        .groupBy("id", "n_before")
        .agg(
            new_degree.alias("n_left"),
            ((old_degree >= k) & (new_degree < k)).alias("leaves"),
        )
    )
