"""A graph layout for repeatedly passing small messages from every vertex to its neighbours.

Arcs are partitioned into *blocks* by receiver, and senders are hashed into small *groups*. In each
iteration, a group sends each block one message: arrays of the values that the block needs. The
array order is precomputed, so messages carry no ids and each value reaches a block at most once.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from marketgraph.algorithms.network import SHARDS_PER_TASK, arcs_per_task, both_ways
from marketgraph.storage.scratch import cached, materialize

GROUP_VERTICES = 4_000


@dataclass(frozen=True)
class RoutingTables:
    """Arcs partitioned by receiver, and the indices each block reads from each sender group."""

    has_hubs: bool
    _arcs: DataFrame
    _routes: DataFrame
    _n_blocks: int
    _n_groups: int

    def deliver(self, values: DataFrame) -> DataFrame:
        """Send each vertex's values to its neighbours and to itself (flagged as ``own``).

        ``values`` must have one row per vertex. Each result row holds the receiver's ``id``, its
        other columns and the edge columns. The result is partitioned by ``block``, so grouping by
        ``block`` and ``id`` needs no shuffle. Only a ``hub``, a vertex with too many arcs for one
        task, has rows in several blocks.
        """
        value_cols = [name for name in values.columns if name != "id"]

        def build_message(route: Column) -> Column:
            payload = transform(route["places"], lambda index: get("rows", index))
            return struct(route["block"].alias("block"), payload.alias("rows"))

        messages = (
            values.withColumn("_group", _vertex_group("id", self._n_groups))
            .repartition(self._n_blocks, "_group")
            .groupBy("_group")
            .agg(sort_array(collect_list(struct("id", *value_cols))).alias("rows"))
            .join(self._routes.hint("merge"), "_group")
            .select("_group", inline(transform("routes", build_message)))
            .select(
                "block",
                "_group",
                *(col("rows")[name].alias(name) for name in value_cols),
            )
            .repartitionById(self._n_blocks, "block")
        )
        joined = self._arcs.join(messages.hint("merge"), ["block", "_group"])
        unpacked = {name: get(name, col("_slot")) for name in value_cols}
        return joined.withColumns(unpacked).drop("_group", "_slot")


@contextmanager
def open_inboxes(vertices: DataFrame, links: DataFrame) -> Iterator[RoutingTables]:
    """Yield cached routing tables for materialized vertices (id) and their edges (a, b)."""
    arcs = both_ways(links).filter("id != neighbour")
    n_vertices = vertices.count()
    n_arcs = 2 * links.count() + n_vertices
    task_arcs = arcs_per_task(links.sparkSession, n_arcs)
    n_blocks = max(1, math.ceil(n_arcs / task_arcs))
    n_groups = max(math.ceil(n_vertices / GROUP_VERTICES), SHARDS_PER_TASK * n_blocks)

    n_shards = ceil(count("*") * SHARDS_PER_TASK / task_arcs)
    shard_counts = arcs.groupBy("id").agg(
        least(n_shards, lit(n_blocks)).alias("_n_shards")
    )
    hubs = (
        materialize(shard_counts.filter("_n_shards > 1"))
        if n_blocks > 1
        else shard_counts.limit(0)
    )

    def assign_blocks(df: DataFrame, shard: Column) -> DataFrame:
        joined = df.join(broadcast(hubs), "id", "left").fillna({"_n_shards": 1})
        block = pmod(F.hash("id") + col("_shard"), lit(n_blocks)).cast("int")
        new_cols = {"block": block, "hub": col("_n_shards") > 1}
        return (
            joined.withColumn("_shard", shard)
            .withColumns(new_cols)
            .drop("_shard", "_n_shards")
        )

    # A self-loop in each of a vertex's blocks supplies its columns and later receives its values.
    self_loops = assign_blocks(
        vertices, explode(sequence(lit(0), col("_n_shards") - 1))
    )
    by_receiver = Window.partitionBy("block", "id")
    block_arcs = (
        assign_blocks(arcs, pmod(xxhash64("id", "neighbour"), col("_n_shards")))
        .unionByName(
            self_loops.withColumn("neighbour", col("id")), allowMissingColumns=True
        )
        .repartitionById(n_blocks, "block")
        .withColumns(
            {
                name: F.max(name).over(by_receiver)
                for name in vertices.drop("id").columns
            }
        )
        .withColumns(
            {
                "own": expr("id = neighbour"),
                "_group": _vertex_group("neighbour", n_groups),
            }
        )
        .withColumn("_slot", _sender_index("block", "_group"))
        .sortWithinPartitions("block", "_group")
    )
    routes = (
        block_arcs.select("block", "_group", "neighbour")
        .distinct()
        .repartition(n_blocks, "_group")
        .withColumn("place", _sender_index("_group"))
        .groupBy("_group", "block")
        .agg(sort_array(collect_list("place")).alias("places"))
        .groupBy("_group")
        .agg(collect_list(struct("block", "places")).alias("routes"))
    )
    with cached(block_arcs, fill=True), cached(routes, fill=True):
        yield RoutingTables(
            not hubs.isEmpty(), block_arcs.drop("neighbour"), routes, n_blocks, n_groups
        )


def _vertex_group(vertex_col: str, n_groups: int) -> Column:
    return pmod(xxhash64(vertex_col), lit(n_groups))


def _sender_index(*partition_cols: str) -> Column:
    return (
        dense_rank().over(Window.partitionBy(*partition_cols).orderBy("neighbour")) - 1
    )
