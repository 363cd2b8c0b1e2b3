"""Tests that evaluation data does not leak into model predictions."""

from datetime import timezone

import pytest

from marketgraph.models import forecast, listings, propensity
from tests.support.by_hand import CUTOFF
from tests.support.marketplace import (
    PRICE_BANDS,
    make_edge_case_tables,
    make_df,
    write_tables,
)
from tests.support.tables import Tables, assert_same_rows, rows_of

EVENTS = make_edge_case_tables()["feed_events"]
UTC_CUTOFF = CUTOFF.replace(tzinfo=timezone.utc)


def is_at_or_after_cutoff(row):
    return row["event_time"] is not None and row["event_time"] >= CUTOFF


def test_purchases_after_cutoff_do_not_affect_propensity(spark):
    filtered_events = [
        row
        for row in EVENTS
        if not (is_at_or_after_cutoff(row) and row["action_type"] == "ACHAT")
    ]
    full_result, filtered_result = (
        rows_of(
            propensity.predict_purchase_propensity(
                make_df(spark, rows), UTC_CUTOFF
            ).drop("bought")
        )
        for rows in (EVENTS, filtered_events)
    )
    assert len({row.probability for row in full_result}) > 10
    assert_same_rows(full_result, filtered_result)


def test_events_after_cutoff_do_not_affect_forecast(spark):
    full_result, filtered_result = (
        rows_of(
            forecast.forecast_action_counts(make_df(spark, rows), UTC_CUTOFF).drop(
                "n_events"
            )
        )
        for rows in (EVENTS, [row for row in EVENTS if not is_at_or_after_cutoff(row)])
    )
    assert any(row.forecast for row in full_result)
    assert_same_rows(full_result, filtered_result)


def test_events_after_cutoff_do_not_affect_recommendations(spark, tmp_path):
    filtered_events = [row for row in EVENTS if not is_at_or_after_cutoff(row)]
    full_result, filtered_result = (
        Tables(spark, write_tables(tmp_path / name, feed_events=rows)).run(
            "recommend_products"
        )
        for name, rows in (("all", EVENTS), ("earlier", filtered_events))
    )
    assert full_result and len(filtered_events) < len(EVENTS)
    assert_same_rows(rows_of(full_result), rows_of(filtered_result))


@pytest.mark.parametrize(
    "model, change",
    [
        (listings.fair_prices, {"price": 777.0}),
        (listings.infer_categories, {"product_cat": None}),
    ],
)
def test_product_prediction_ignores_its_own_label(spark, model, change):
    modified_events = [
        {**row, **change} if row["product_id"] == "prod_3" else row for row in EVENTS
    ]
    valid_indices = [
        index for index, row in enumerate(EVENTS) if 0 < (row["price"] or 0) < 1e9
    ]

    def get_prediction(rows):
        predictions_df = model(
            make_df(spark, [rows[i] for i in valid_indices]),
            make_df(spark, PRICE_BANDS, "price_bands"),
        )
        return predictions_df.filter("product_id = 'prod_3'").first()

    before = get_prediction(EVENTS)
    after = get_prediction(modified_events)
    assert before[-2] != after[-2]
    assert before[-1] == after[-1]
