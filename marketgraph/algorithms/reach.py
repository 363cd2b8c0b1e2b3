"""Shortest path lengths and neighbourhood size estimates."""

from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    xxhash64,
)

from marketgraph.algorithms import outskirts
from marketgraph.algorithms.blocks import open_blocks
from marketgraph.algorithms.frontier import BucketedArcs
from marketgraph.algorithms.network import Network, both_ways
from marketgraph.balanced.skew import skew_join
from marketgraph.storage.scratch import checkpoint, materialize, create_scratch_folder

# 2**9 HyperLogLog registers: about 300 bytes per vertex, with a standard error of 4.6%.
_SKETCH_BITS = 9

# Up to this arc count, send one sketch per arc. Above it, the block layout is more efficient.
PLAIN_SKETCH_ARCS = 1_000_000

_NEXT_HOP_EXPRS = ("landmark_id", "neighbour", "hops + 1")


def shortest_path_lengths(edges: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Return the distance in ``hops`` from each landmark ``id`` to every reachable vertex.

    Runs a breadth-first search from all landmarks at once, reading only the frontier's arc buckets
    at each hop. In an undirected graph, edges only connect the same or adjacent BFS levels, so a
    hop never reads older levels. The periphery of a deep graph is traversed locally within tasks.
    """
    spark = landmarks.sparkSession
    edges = materialize(edges)
    arcs = BucketedArcs(both_ways(edges), 2 * edges.count())
    levels_dir = create_scratch_folder(spark, "levels")
    discovered = landmarks.select(
        col("id").alias("landmark_id"), "id", lit(0).alias("hops")
    )
    reader = spark.read.schema(discovered.schema)
    prev_frontier = discovered.limit(0)
    attempt_at = outskirts.FIRST_ATTEMPT_STEPS
    for hops in count():
        level = arcs.watch(discovered, lit(True))
        level.rows.write.parquet((levels_dir / str(hops)).path)
        if not level.buckets():
            arcs.remove()
            return reader.parquet((levels_dir / "*").path)
        frontier = reader.parquet((levels_dir / str(hops)).path)
        if hops == attempt_at:
            visited = reader.parquet((levels_dir / "*").path).where(col("hops") != hops)
            resolved = _small_component_distances(
                edges, visited, frontier.union(prev_frontier), hops
            )
            resolved.where(col("hops") > hops).write.parquet(
                (levels_dir / f"beyond-{hops}").path
            )
            frontier = materialize(frontier.exceptAll(resolved), replacing=resolved)
            attempt_at *= 2
        discovered = (
            frontier.union(prev_frontier)
            .union(arcs.leaving(frontier, level.buckets()).selectExpr(*_NEXT_HOP_EXPRS))
            .groupBy("landmark_id", "id")
            .agg(F.min("hops").alias("hops"))
            .where(col("hops") > hops)
        )
        prev_frontier = frontier


def _small_component_distances(
    edges: DataFrame, visited: DataFrame, boundary: DataFrame, hops: int
) -> DataFrame:
    """Return all distances of at least ``hops`` in the small components still to be explored.

    ``boundary`` holds the last two BFS levels. Vertices already ``visited`` by every active search
    are pruned, since no shortest path from a frontier goes back through them.
    """
    is_frontier = col("hops") == hops
    active_landmarks = boundary.where(is_frontier).select("landmark_id").distinct()
    visits = (
        skew_join(visited, active_landmarks, "landmark_id", "left_semi")
        .groupBy("id")
        .count()
    )
    visited_by_all = visits.where(col("count") == active_landmarks.count()).select("id")
    for end in ("a", "b"):
        edges = skew_join(edges, visited_by_all.toDF(end), end, "left_anti")

    def run_bfs(arcs: pd.DataFrame, known_distances: pd.DataFrame) -> pd.DataFrame:
        neighbours = arcs.groupby("id")["neighbour"].agg(list).to_dict()
        rows = []
        for landmark_id, levels in known_distances.groupby("landmark_id"):
            distance = dict(zip(levels["id"], levels["hops"]))
            queue = [vertex for vertex in distance if distance[vertex] == hops]
            for vertex in queue:
                unvisited = [
                    other for other in neighbours[vertex] if other not in distance
                ]
                discovered = dict.fromkeys(unvisited, distance[vertex] + 1)
                distance.update(discovered)
                queue.extend(discovered)
            rows += ((landmark_id, vertex, distance[vertex]) for vertex in queue)
        return pd.DataFrame(rows, columns=["landmark_id", "id", "hops"])

    return outskirts.traverse_small_components(
        edges, boundary, is_frontier, run_bfs, boundary.schema
    )


def estimate_neighbourhood_sizes(network: Network) -> DataFrame:
    """Estimate the number of vertices ``within_2`` and ``within_3`` hops of each, including itself.

    Each vertex holds a fixed-size sketch of its neighbourhood and merges in its neighbours'
    sketches once per hop (Boldi, Rosa and Vigna, "HyperANF", 2011). Estimates can vary within the
    sketch error depending on the merge order, and therefore on how the graph is partitioned.
    """
    if network.n_arcs > PLAIN_SKETCH_ARCS:
        return _estimate_sizes_by_block(network)
    self_loops = network.vertices.withColumn("neighbour", col("id"))
    sketch = hll_sketch_agg(xxhash64("neighbour"), _SKETCH_BITS).alias("sketch")
    sketches = (
        self_loops.unionByName(network.arcs, allowMissingColumns=True)
        .groupBy("id")
        .agg(sketch, F.max("degree").alias("degree"))
    )
    size_cols: list[str] = []
    for name in ("within_2", "within_3"):
        sketches = checkpoint(sketches)
        messages = network.send(sketches.select("id", "degree", "sketch"))
        passthrough_aggs = (
            F.max(column).alias(column) for column in ("degree", *size_cols)
        )
        lower_bounds = col("degree") + 1, *size_cols
        sketches = (
            sketches.unionByName(messages, allowMissingColumns=True)
            .groupBy("id")
            .agg(hll_union_agg("sketch").alias("sketch"), *passthrough_aggs)
            .withColumn(name, greatest(hll_sketch_estimate("sketch"), *lower_bounds))
        )
        size_cols.append(name)
    return materialize(sketches.select("id", *size_cols))


def _estimate_sizes_by_block(network: Network) -> DataFrame:
    def build_sketch(vertex: Column) -> Column:
        return hll_sketch_agg(xxhash64(vertex), _SKETCH_BITS)

    def merge_sketches(gathered: DataFrame) -> DataFrame:
        for sketch_col in ("from_lighter", "from_heavier"):
            merged = coalesce(hll_union("sketch", sketch_col), "sketch")
            gathered = gathered.withColumn("sketch", merged).drop(sketch_col)
        return gathered

    with open_blocks(network) as blocks:
        initial = blocks.vertices.groupBy("block", "id").agg(
            build_sketch(col("id")).alias("sketch")
        )
        one_hop = blocks.gather_ids(build_sketch, hll_union_agg)
        sketches = merge_sketches(one_hop.join(initial.hint("merge"), ["block", "id"]))
        lower_bound = col("degree") + 1
        for name in ("within_2", "within_3"):
            sketches = merge_sketches(blocks.gather(sketches, "sketch", hll_union_agg))
            size = greatest(hll_sketch_estimate("sketch"), lower_bound)
            sketches, lower_bound = sketches.withColumn(name, size), col(name)
        return materialize(sketches.select("id", "within_2", "within_3"))
