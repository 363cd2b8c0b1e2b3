"""Tests for file backlog metrics and invalid event repair, using synthetic events."""

import random
from collections import Counter

from marketgraph.operators import arrivals, quality
from marketgraph.settings import Pacing
from tests.support.marketplace import PRICE_BANDS, at, make_event, make_df
from tests.support.tables import assert_same_rows, rows_of


def test_backlog_matches_per_trigger_simulation(spark):
    rng = random.Random(0)
    files_by_minute = Counter(
        {rng.randrange(3_000): rng.choice([1, 1, 2, 300]) for _ in range(60)}
    )
    backlog = 0
    n_files = Counter()
    peak_backlog = Counter()
    for minute in range(3_000):
        backlog += files_by_minute[minute]
        if files_by_minute[minute]:
            hour = at(minute // 60 * 3_600)
            n_files[hour] += files_by_minute[minute]
            peak_backlog[hour] = max(peak_backlog[hour], backlog)
        backlog = max(0, backlog - 3)

    deliveries_df = make_df(
        spark, [make_event(minute * 60 + 59) for minute in files_by_minute.elements()]
    )
    actual_df = arrivals.compute_backlog(
        deliveries_df, Pacing(files_per_batch=3, trigger_seconds=60)
    )
    expected = [
        (hour, n, peak_backlog[hour], (peak_backlog[hour] - 1) // 3 * 60)
        for hour, n in n_files.items()
    ]
    assert_same_rows(rows_of(actual_df), expected)


def test_repairs_only_formatting_errors(spark):
    valid_event = make_event(product_cat="Électronique")
    repairable = [
        {"user_id": " USR_1"},
        {"product_id": "1"},
        {"action_type": "vues "},
        {"product_cat": "électronique "},
    ]
    unrepairable = [
        {"user_id": "sel_1"},
        {"action_type": "VOUT"},
        {"product_cat": "Electronique"},
    ]
    unrepairable += [{"seller_id": ""}, {"user_id": "1", "price": 2.0}]
    events_df = make_df(
        spark,
        [valid_event | overrides for overrides in (*repairable, *unrepairable, {})],
    )
    repaired_df = quality.repair_invalid_events(
        events_df, make_df(spark, PRICE_BANDS, "price_bands")
    )
    assert_same_rows(
        rows_of(repaired_df),
        [
            (n, *valid_event.values(), *overrides)
            for n, overrides in enumerate(repairable)
        ],
    )
