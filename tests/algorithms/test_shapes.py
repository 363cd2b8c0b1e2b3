"""Tests for graph algorithms on difficult topologies: long chains, hubs and planted communities."""

import random
import re
from itertools import combinations, count, pairwise

import pytest

from marketgraph.algorithms import components, cores, modularity, outskirts, reach
from marketgraph.algorithms.frontier import BucketedArcs
from marketgraph.session import scoped_conf
from marketgraph.storage.scratch import get_application_folder
from tests.support import by_hand
from tests.support.tables import rows_of


def make_edges_df(spark, edges):
    return spark.createDataFrame(list(edges), "a string, b string")


@pytest.fixture
def steps(monkeypatch):
    """Record each BFS hop or peeling round, and first try the ``outskirts`` shortcut after two."""
    calls, original_leaving = [], BucketedArcs.leaving
    monkeypatch.setattr(
        BucketedArcs,
        "leaving",
        lambda *args: calls.append(args) or original_leaving(*args),
    )
    monkeypatch.setattr(outskirts, "FIRST_ATTEMPT_STEPS", 2)
    return calls


def make_path_edges(root: str, prefix: str, length: int) -> list[tuple[str, str]]:
    return list(pairwise([root, *(f"{prefix}{n}" for n in range(length))]))


def reference_hop_distances(edges, landmark: str) -> list[tuple]:
    rows, visited, frontier = [], set(), {landmark}
    for hops in count():
        rows += ((landmark, vertex, hops) for vertex in frontier)
        visited |= frontier
        frontier = {
            vertex for edge in edges if frontier.intersection(edge) for vertex in edge
        } - visited
        if not frontier:
            return rows


def test_components_merges_long_chain_split_across_tasks(spark, monkeypatch):
    rng = random.Random(0)
    edges = [(f"chain{n:04}", f"chain{n + 1:04}") for n in range(1_500)]
    edges += [("hub", f"spoke{n}") for n in range(900)]
    edges += [(f"v{rng.randrange(700)}", f"v{rng.randrange(700)}") for _ in range(400)]
    rng.shuffle(edges)
    expected = {a: a for a, _ in edges} | by_hand.connected_components(
        by_hand.build_adjacency(edges)
    )

    monkeypatch.setattr(components, "BATCHES_AT_A_TIME", 2)
    monkeypatch.setattr(components, "LAST_STEP_LINKS", 20)
    with scoped_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        rows = rows_of(components.components(make_edges_df(spark, edges)))
    assert sorted(row[:2] for row in rows) == sorted(expected.items())
    assert {row.component_size for row in rows if row.id.startswith("chain")} == {1_501}


def test_modularity_finds_cliques_connected_by_bridge_edges(spark):
    cliques = [[f"{letter}{n}" for n in range(7)] for letter in "abcdef"]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)]
    edges += [(left[0], right[1]) for left, right in zip(cliques, cliques[1:])]
    rows = rows_of(modularity.community_hierarchy(make_edges_df(spark, edges)))
    top_level = max(row.level for row in rows)
    communities = {row.id: row.community_id for row in rows if row.level == top_level}
    assert communities == {member: clique[0] for clique in cliques for member in clique}


def test_k_core_prunes_long_tail_and_cleans_up_intermediate_results(spark):
    core_edges = [("a", "b"), ("b", "c"), ("a", "c"), ("a", "t0")]
    tail_edges = [(f"t{n}", f"t{n + 1}") for n in range(20)]
    n_before = len(get_application_folder(spark).names())
    actual = rows_of(
        cores.k_core(make_edges_df(spark, core_edges + tail_edges), min_neighbours=2)
    )
    assert sorted(actual) == [("a", 2, 3), ("b", 2, 2), ("c", 2, 2)]
    assert len(get_application_folder(spark).names()) < n_before + 10


@pytest.mark.parametrize(
    ("length", "piece_arcs", "n_steps"), [(600, 10_000, 3), (14, 22, 9)]
)
def test_shortest_paths_avoid_one_iteration_per_hop(
    spark, monkeypatch, steps, length, piece_arcs, n_steps
):
    monkeypatch.setattr(outskirts, "PIECE_ARCS", piece_arcs)
    ring = [*make_path_edges("b", "ring", 7), ("ring6", "c")]
    edges = [
        *combinations("abcd", 2),
        *make_path_edges("a", "long", length),
        *make_path_edges("d", "short", 5),
    ]
    edges += [*ring, *make_path_edges("apart", "island", 6), ("never", "reached")]
    landmarks = ["a", "c", "short0", "apart"]
    actual = reach.shortest_path_lengths(
        make_edges_df(spark, edges), spark.createDataFrame(zip(landmarks), ["id"])
    )
    assert sorted(rows_of(actual)) == sorted(
        row
        for landmark in landmarks
        for row in reference_hop_distances(edges, landmark)
    )
    assert len(steps) == n_steps


@pytest.mark.parametrize(("length", "piece_arcs"), [(2_000, 100_000), (6, 1)])
def test_k_core_cascade_avoids_one_iteration_per_vertex(
    spark, monkeypatch, steps, length, piece_arcs
):
    monkeypatch.setattr(outskirts, "PIECE_ARCS", piece_arcs)
    clique = [f"c{n}" for n in range(7)]
    chain = [*clique[:4], *(f"t{n}" for n in range(length))]
    edges = [
        (chain[n - offset], chain[n])
        for n in range(4, len(chain))
        for offset in range(1, 5)
    ]
    actual = cores.k_core(make_edges_df(spark, [*combinations(clique, 2), *edges]))
    assert sorted(rows_of(actual)) == list(zip(clique, [6] * 7, [7, 8, 9, 10, 6, 6, 6]))
    assert len(steps) <= 6
