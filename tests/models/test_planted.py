"""Tests for detecting synthetic abusive accounts injected into normal traffic."""

import random

from marketgraph.models.anomalies import score_account_anomalies
from marketgraph.models.collusion import collusion_rings
from tests.support.marketplace import make_event, make_df
from tests.support.tables import rows_of

SECONDS_PER_DAY = 86_400


def make_baseline_events():
    rng = random.Random(0)
    return [
        make_event(
            rng.uniform(0, 14 * SECONDS_PER_DAY),
            rng.choices(["VUES", "AIME", "ACHAT"], [7, 2, 1])[0],
            user_id=f"usr_{user}",
            product_id=f"prod_{(product := rng.randrange(300))}",
            seller_id=f"sel_{product % 30}",
        )
        for user in range(200)
        for _ in range(rng.randrange(3, 30))
    ]


def test_crawler_and_like_farm_have_highest_anomaly_scores(spark):
    crawler_events = [
        make_event(n / 5, user_id="crawler", product_id=f"prod_{n}") for n in range(250)
    ]
    like_farm_events = [
        make_event(n * 9_000, "AIME", user_id="farm", product_id=f"prod_{n}")
        for n in range(40)
    ]
    scores_df = score_account_anomalies(
        make_df(spark, make_baseline_events() + crawler_events + like_farm_events)
    )
    first, second = rows_of(
        scores_df.filter("type = 'User'").orderBy(-scores_df.score).limit(2)
    )
    assert (first.id, first.reason) == ("crawler", "peak_minute")
    assert (second.id, second.reason) == ("farm", "likes")


def test_flags_collusion_ring_but_not_traffic_spike_or_shared_interests(spark):
    def make_like_events(user_prefix, n_users, products, seconds_apart):
        return [
            make_event(
                day * SECONDS_PER_DAY + n * seconds_apart,
                "AIME",
                user_id=f"{user_prefix}{n}",
                product_id=product,
            )
            for n in range(n_users)
            for day, product in enumerate(products)
        ]

    ring_events = make_like_events("ring", 5, "abcd", 600)
    spike_events = make_like_events("usr_", 200, "efg", 1)
    fan_events = make_like_events("fan", 5, "hijklm", SECONDS_PER_DAY / 2)
    rows = rows_of(
        collusion_rings(
            make_df(
                spark,
                make_baseline_events()[:50] + ring_events + spike_events + fan_events,
            )
        )
    )
    assert sorted(row[:4] for row in rows) == [
        ("ring0", 5, f"ring{n}", 4) for n in range(5)
    ]
