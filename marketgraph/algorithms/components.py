"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every task finds the components of its local edges and picks the vertex with the
lowest hash as the root of each. A vertex assigned to several roots creates edges between them,
which form the next iteration's graph. The graph shrinks by a constant factor regardless of its
diameter, so few iterations are needed and each is cheaper than the last. A hub's edges are spread
across tasks like any others. The small remaining graph is solved in one final step.
"""

import math
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, xxhash64

from marketgraph.balanced.skew import skew_join
from marketgraph.storage.scratch import materialize

# Number of Arrow batches of edges that a task processes at once. Bounds its memory usage.
BATCHES_AT_A_TIME = 200

# At or below this edge count, distributing the work is not worth the extra iterations.
LAST_STEP_LINKS = 200_000

_Batches = Iterator[pa.RecordBatch]


def components(edges: DataFrame, n_edges: float = math.inf) -> DataFrame:
    """Return the component of every vertex ``id`` in the edges (a, b), including self-loops.

    ``component_id`` is the component's lowest id and ``component_size`` is its vertex count.
    """
    labels = connected_components(edges, n_edges)
    component_stats = labels.groupBy("name").agg(
        F.min("id").alias("component_id"), count("*").alias("component_size")
    )
    return skew_join(labels, component_stats, "name").select(
        "id", "component_id", "component_size"
    )


def connected_components(edges: DataFrame, n_edges: float = math.inf) -> DataFrame:
    """Map every ``id`` to ``name``, the representative vertex of its component.

    Passing an upper bound on the edge count as ``n_edges`` saves iterations on small graphs.
    """
    mappings = []
    while n_edges > LAST_STEP_LINKS:
        merged = materialize(_merge_local_roots(edges, seed=len(mappings)))
        mappings.append(merged.filter(col("root") == col("name")).select("id", "name"))
        pending = merged.filter(col("root") != col("name"))
        edges = pending.select("root", "name").toDF("a", "b").distinct()
        n_edges = pending.count()
    if n_edges or not mappings:
        mappings.append(
            materialize(
                _find_local_roots(edges.repartition(1), 0, None).toDF("id", "name")
            )
        )

    # Compose the mappings in reverse order, starting with the last and smallest.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = skew_join(mapping, labels.toDF("name", "later"), "name", "left")
        relabelled = joined.select("id", coalesce("later", "name").alias("name"))
        labels = materialize(relabelled, replacing=labels)
    return labels


def _merge_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Return the distinct (``id``, ``root``) pairs, with each id's lowest root as ``name``."""
    # Rebalancing co-locates a vertex's edges but splits oversized partitions.
    roots = _find_local_roots(
        edges.select("a", "b").hint("rebalance", "a"), seed, BATCHES_AT_A_TIME
    )
    # An id has at most one root per chunk of edges, regardless of its degree.
    min_root = F.min("root").over(Window.partitionBy("id"))
    return roots.repartition("id").distinct().withColumn("name", min_root)


def _find_local_roots(
    edges: DataFrame, seed: int, batches_per_chunk: int | None
) -> DataFrame:
    hash_cols = {f"lot_{end}": xxhash64(end, lit(str(seed))) for end in ("a", "b")}
    id_type = edges.schema["a"].dataType.simpleString()
    hashed = edges.select("a", "b").withColumns(hash_cols)
    return hashed.mapInArrow(
        _make_root_finder(batches_per_chunk), f"id {id_type}, root {id_type}"
    )


def _make_root_finder(batches_per_chunk: int | None) -> Callable[[_Batches], _Batches]:
    """Build the ``mapInArrow`` function as a closure, so executors don't need this package."""

    def union_find(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        parent = np.arange(size)
        while (unmerged := a != b).any():
            a, b = a[unmerged], b[unmerged]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while ((grandparent := parent[parent]) != parent).any():
                parent = grandparent
            a, b = parent[a], parent[b]
        return parent

    def find_roots(batches: _Batches) -> _Batches:
        while chunk := list(islice(batches, batches_per_chunk)):
            edges = pa.Table.from_batches(chunk)
            endpoints = pa.concat_arrays(
                edges["a"].chunks + edges["b"].chunks
            ).dictionary_encode()
            codes = endpoints.indices.to_numpy()
            hashes = np.empty(len(endpoints.dictionary), np.int64)
            hashes[codes] = np.concatenate([edges["lot_a"], edges["lot_b"]])
            hash_order = np.argsort(hashes)
            roots = union_find(len(hashes), *np.split(np.argsort(hash_order)[codes], 2))
            ids = endpoints.dictionary.take(hash_order)
            yield pa.record_batch({"id": ids, "root": ids.take(roots)})

    return find_roots
