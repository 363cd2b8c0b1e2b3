"""Tests for building graph vertices and edges from events."""

import pytest

from marketgraph.operators import dashboard, graph
from marketgraph.schema import Graph
from tests.support.marketplace import make_event, make_df
from tests.support.tables import assert_same_rows, rows_of

USER = ("usr_1", "User", "Paris")
PRODUCT = ("prod_1", "Product", "Mode")
SELLER = ("sel_1", "Seller", "sel_1")
VIEW = ("usr_1", "prod_1", "VUES")
OFFER = ("sel_1", "prod_1", "PROPOSE")

CASES = {
    "unknown action": ([make_event(action="VOUT")], [USER, PRODUCT, SELLER], [OFFER]),
    "no action": ([make_event(action=None)], [USER, PRODUCT, SELLER], [OFFER]),
    "no user": ([make_event(user_id=None)], [PRODUCT, SELLER], [OFFER]),
    "no product": ([make_event(product_id=None)], [USER, SELLER], []),
    "no time": ([make_event(None)], [USER, PRODUCT, SELLER], [VIEW, OFFER]),
    "repeats": ([make_event()] * 3, [USER, PRODUCT, SELLER], [VIEW] * 3 + [OFFER]),
    "latest label wins": (
        [
            make_event(5),
            make_event(0, user_city="Toul"),
            make_event(None, user_city="Vichy"),
        ],
        [USER, PRODUCT, SELLER],
        [VIEW] * 3 + [OFFER],
    ),
    "one id in two fields": (
        [make_event(user_id="prod_1")],
        [PRODUCT, SELLER],
        [("prod_1", "prod_1", "VUES"), OFFER],
    ),
}


@pytest.mark.parametrize("events, vertices, edges", CASES.values(), ids=CASES)
def test_builds_expected_vertices_and_edges(spark, events, vertices, edges):
    event_graph = graph.build_graph(make_df(spark, events))
    assert_same_rows(rows_of(event_graph.vertices), vertices)
    assert_same_rows(rows_of(event_graph.edges), edges)


def test_graph_rejects_missing_required_column(spark):
    empty_graph = graph.build_graph(make_df(spark, []))
    with pytest.raises(ValueError, match="dst"):
        Graph(empty_graph.vertices, empty_graph.edges.drop("dst"))


def test_graph_view_styles_unknown_types_and_drops_dangling_edges(spark):
    vertices_df = make_df(
        spark, [(0, *USER), (0, "prod_1", None, None)], "snapshot_vertices"
    )
    edges_df = make_df(spark, [(0, *VIEW), (0, *OFFER)], "snapshot_edges")
    expected = [
        ("node", "usr_1", None, "#4C9BE8", "User — Paris"),
        ("node", "prod_1", None, "#AAA", " — "),
        ("edge", "usr_1", "prod_1", "#666666", "VUES"),
    ]
    assert_same_rows(
        rows_of(dashboard.build_graph_view(Graph(vertices_df, edges_df))), expected
    )
