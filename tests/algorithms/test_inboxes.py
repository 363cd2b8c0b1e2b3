"""Tests that all neighbour values are delivered, batched rather than as one row per edge."""

from itertools import combinations

from marketgraph.algorithms import modularity
from marketgraph.storage.scratch import materialize
from tests.support.tables import rows_of
from tests.support.traffic import shuffled


def test_each_iteration_shuffles_fewer_rows_than_edges(spark, tmp_path, monkeypatch):
    cliques = [[f"{letter}{n:02}" for n in range(50)] for letter in "abc"]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)]
    shuffle_metrics = []

    def materialize_with_metrics(df):
        if "restless" not in df.columns:
            return materialize(df)
        with shuffled(spark, tmp_path) as metrics:
            shuffle_metrics.append(metrics)
            return materialize(df)

    monkeypatch.setattr(modularity, "materialize", materialize_with_metrics)
    rows = rows_of(
        modularity.community_hierarchy(spark.createDataFrame(edges, ["a", "b"]))
    )
    communities = {row.id: row.community_id for row in rows if row.parent_id is None}
    assert communities == {member: clique[0] for clique in cliques for member in clique}
    assert 0 < max(metrics["rows"] for metrics in shuffle_metrics) < len(edges) / 2
