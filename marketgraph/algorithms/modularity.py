"""Hierarchical community detection with a parallel Louvain method (Blondel et al., 2008).

At each level, vertices repeatedly move to the neighbouring community with the highest modularity
gain. Each community is then contracted into one vertex, and the next level runs on that graph.

A vertex's *strength* is its total edge weight, and a community's *volume* is the total strength of
its members. Ids are replaced by 64-bit hashes, which Spark can aggregate without sorting. A hash
collision would only put the two ids in the same community.
"""

import math
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    get,
    greatest,
    lead,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from marketgraph.algorithms.inboxes import RoutingTables, open_inboxes
from marketgraph.algorithms.network import both_ways
from marketgraph.balanced.skew import skew_join
from marketgraph.storage.scratch import materialize, release

_SHARE_MOVING_DOWN = 0.6
_IDLE_SWEEPS = 2

# Maximum offset added to a gain to break ties deterministically.
_TIE_BREAK = 1e-7


@dataclass(frozen=True)
class _Level:
    """One level's ``community`` assignments (``members``) and the resulting contracted graph."""

    members: DataFrame
    nodes: DataFrame
    links: DataFrame
    modularity: float


def community_hierarchy(edges: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Return community assignments with one row per vertex and ``level``, from 1 (finest).

    A community is identified by its lowest id and is fully contained in ``parent_id`` at the next
    level. ``modularity`` scores the level's whole partition. Sweeps and levels continue until they
    improve it by less than ``tolerance``. A self-loop in ``edges`` only declares its vertex.
    """
    edges = materialize(edges)
    weight = (col("a") != col("b")).cast("bigint")
    hashed = edges.select(xxhash64("a"), xxhash64("b"), weight).toDF("a", "b", "weight")
    nodes = materialize(
        both_ways(hashed).groupBy("id").agg(F.sum("weight").alias("strength"))
    )
    total = nodes.agg(F.sum("strength")).first()[0] or 1

    levels = [_build_next_level(nodes, hashed, total, tolerance)]
    while not levels[-1].links.isEmpty():
        level = _build_next_level(levels[-1].nodes, levels[-1].links, total, tolerance)
        if level.modularity < levels[-1].modularity + tolerance:
            break
        levels.append(level)
    return _build_memberships(both_ways(edges).select("id").distinct(), levels)


def _optimize_modularity(
    nodes: DataFrame, edges: DataFrame, total: int, tolerance: float
) -> DataFrame:
    """Run sweeps until modularity stops improving and return the best partition found.

    Each sweep scores the partition it starts from. Moves are simultaneous and partly randomised,
    so a single sweep without improvement does not imply convergence.
    """
    members = best = nodes.withColumn("community", col("id"))
    best_score, n_stalled = -math.inf, 0
    with open_inboxes(nodes, edges) as routing:
        for sweep in count():
            updated = materialize(_run_sweep(routing, members, total, sweep))
            score, n_active = updated.agg(
                zeroifnull(F.sum("fit")), count_if("restless")
            ).first()
            n_stalled = 0 if score >= best_score + tolerance else n_stalled + 1
            if score > best_score:
                members, best, best_score = best, members, score
            release(members)
            members = updated
            if not n_active or n_stalled == _IDLE_SWEEPS:
                release(updated)
                return best


def _build_next_level(
    nodes: DataFrame, edges: DataFrame, total: int, tolerance: float
) -> _Level:
    members = _optimize_modularity(nodes, edges, total, tolerance)
    contracted_nodes = materialize(_community_volumes(members).toDF("id", "strength"))
    labels = members.select("id", "community")
    contracted_edges = materialize(
        skew_join(
            skew_join(edges, labels.toDF("a", "x"), "a"), labels.toDF("b", "y"), "b"
        )
        .filter(col("x") != col("y"))
        .groupBy(least("x", "y").alias("a"), greatest("x", "y").alias("b"))
        .agg(F.sum("weight").alias("weight"))
    )
    cut_weight = contracted_edges.agg(zeroifnull(F.sum("weight"))).first()[0]
    expected_fraction = contracted_nodes.agg(
        F.sum((col("strength") / total) ** 2)
    ).first()[0]
    modularity = (
        1 - 2 * cut_weight / total - expected_fraction if expected_fraction else 0.0
    )
    return _Level(members, contracted_nodes, contracted_edges, round(modularity, 9))


def _community_volumes(members: DataFrame) -> DataFrame:
    return members.groupBy("community").agg(F.sum("strength").alias("volume"))


def _run_sweep(
    routing: RoutingTables, members: DataFrame, total: int, sweep: int
) -> DataFrame:
    """Return the assignments after one sweep. Non-hubs are updated per block, without a shuffle."""
    values = skew_join(
        members.select("id", "community"), _community_volumes(members), "community"
    )
    messages = routing.deliver(values.withColumnRenamed("community", "target"))
    updated = _move_vertices(
        messages.filter(~col("hub")), ["block"], total, sweep
    ).drop("block")
    if routing.has_hubs:
        return updated.union(_move_vertices(messages.filter("hub"), [], total, sweep))
    return updated


def _weights_to_communities(messages: DataFrame, scope: list[str]) -> DataFrame:
    """Sum the edge ``weight`` per vertex and ``target`` community (its own or a neighbour's)."""
    return messages.groupBy(*scope, "id", "strength", "target", "volume").agg(
        zeroifnull(F.sum("weight")).alias("weight"), F.max("own").alias("stays")
    )


def _move_vertices(
    messages: DataFrame, scope: list[str], total: int, sweep: int
) -> DataFrame:
    """Move all vertices to their best communities simultaneously.

    To keep neighbours from swapping communities indefinitely, a move to a smaller community is
    accepted only at random, and never in the first sweep. A move to a larger one is always made.

    ``fit`` is a vertex's contribution to modularity before the move, excluding its internal edges.
    ``restless`` flags vertices for which a better community was available.
    """
    is_current = col("stays")
    other_volume = col("volume") - when(is_current, col("strength")).otherwise(0)
    gain = col("weight") - col("strength") * (other_volume / total)
    score = gain + _TIE_BREAK * when(is_current, 1).otherwise(
        _deterministic_uniform("target", sweep)
    )
    contribution = col("weight") - col("strength") * (col("volume") / total)

    community_cols = ("volume", "target")
    best = struct(*(max_by(name, "merit").alias(name) for name in community_cols))
    current = struct(
        *(F.max(when(is_current, col(name))).alias(name) for name in community_cols)
    )
    should_move = (best > current) | (
        _deterministic_uniform("id", sweep) < (_SHARE_MOVING_DOWN if sweep else 0)
    )
    return (
        _weights_to_communities(messages, scope)
        .withColumn("merit", score)
        .groupBy(*scope, "id", "strength")
        .agg(
            when(should_move, best).otherwise(current)["target"].alias("community"),
            (F.sum(when(is_current, contribution)) / total).alias("fit"),
            (best != current).alias("restless"),
        )
    )


def _deterministic_uniform(column: str, sweep: int) -> Column:
    """Return a pseudo-random number in [0, 1) that is deterministic for a given value and sweep."""
    return pmod(xxhash64(column, lit(f"{column} {sweep}")), 1 << 32) / (1 << 32)


def _build_memberships(ids: DataFrame, levels: list[_Level]) -> DataFrame:
    paths = ids.select("id", xxhash64("id").alias("node"), array().alias("path"))
    for level in levels:
        labels = level.members.select(col("id").alias("node"), "community")
        updates = {"node": col("community"), "path": concat("path", array("community"))}
        paths = skew_join(paths, labels, "node").withColumns(updates).drop("community")

    memberships = materialize(paths).select(
        "id", posexplode("path").alias("index", "community")
    )
    community_stats = memberships.groupBy("index", "community").agg(
        F.min("id").alias("community_id"), F.count("*").alias("community_size")
    )
    return skew_join(memberships, community_stats, ["index", "community"]).select(
        "id",
        (col("index") + 1).alias("level"),
        "community_id",
        lead("community_id")
        .over(Window.partitionBy("id").orderBy("index"))
        .alias("parent_id"),
        "community_size",
        get(lit([level.modularity for level in levels]), "index").alias("modularity"),
    )
