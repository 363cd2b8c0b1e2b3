"""Tests that no single task emits most of a hot key's rows in a many-to-many join."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from marketgraph.algorithms import triangles
from marketgraph.balanced import overlap, partners, skew
from marketgraph.models import collusion
from marketgraph.operators import baskets
from marketgraph.session import scoped_conf
from tests.support.marketplace import make_event, make_df

# Every user buys every product, so every id is a key that fans out in some join.
EVENTS = [
    make_event(0, "ACHAT", user_id=f"usr_{user}", product_id=f"prod_{product}")
    for user in range(30)
    for product in range(30)
]


@pytest.mark.parametrize(
    "job, module, key",
    [
        (baskets.also_bought, baskets, "a"),
        (baskets.purchase_rules, baskets, "rarest"),
        (baskets.product_triangles, triangles, "y"),
        (collusion.collusion_rings, collusion, "a"),
        (baskets.shared_purchase_pairs, overlap, "prober"),
        (baskets.similar_products, partners, "token"),
    ],
)
def test_hottest_key_is_distributed_across_partitions(
    spark, monkeypatch, job, module, key
):
    max_partition_shares = []

    def join_with_metrics(left, right, on, how="inner"):
        joined = skew.multiplying_join(left, right, on, how)
        partition_counts = joined.groupBy(key, spark_partition_id()).count()
        key_stats = (
            partition_counts.groupBy(key)
            .agg(F.sum("count"), F.max("count"))
            .drop(key)
            .collect()
        )
        total_rows, max_partition_rows = max(key_stats)
        max_partition_shares.append(max_partition_rows / total_rows)
        return joined

    monkeypatch.setattr(skew, "SMALL_GROUP_ROWS", 4)
    monkeypatch.setattr(module, "multiplying_join", join_with_metrics)
    with scoped_conf(spark, {"spark.sql.shuffle.partitions": "8"}):
        job(make_df(spark, EVENTS))
    assert max_partition_shares and max(max_partition_shares) <= 0.5
