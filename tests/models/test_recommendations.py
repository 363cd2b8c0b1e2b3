"""Tests that the recommender sizes its partitions by candidate count."""

from marketgraph.models import recommendations
from tests.support.marketplace import make_event, make_df
from tests.support.plans import get_partition_sizes
from tests.support.tables import rows_of


def test_candidates_per_partition_are_bounded(spark, monkeypatch):
    views = [
        (f"usr_{user}", f"prod_{user * n % 61}")
        for user in range(300)
        for n in range(1, 5)
    ]
    events_df = make_df(
        spark, [make_event(user_id=user, product_id=product) for user, product in views]
    )
    expected = sorted(rows_of(recommendations.recommend(events_df)))
    partition_sizes = []
    original_top_per_group = recommendations.top_per_group

    def spy_top_per_group(candidates_df, *args):
        partition_sizes.extend(get_partition_sizes(candidates_df))
        return original_top_per_group(candidates_df, *args)

    monkeypatch.setattr(recommendations, "TASK_CANDIDATES", 200)
    monkeypatch.setattr(recommendations, "top_per_group", spy_top_per_group)
    assert sorted(rows_of(recommendations.recommend(events_df))) == expected
    assert len(expected) == 3_000 and max(partition_sizes) <= 200
